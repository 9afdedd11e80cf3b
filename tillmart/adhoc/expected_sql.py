"""Expected results of the ad-hoc SQL jobs, as DuckDB SQL over the input tables."""

from tillmart.plans.expected_sql import (
    MARTS_FROM_EARLY_FILES,
    MARTS_FROM_FILES,
    REVENUE_BY_REGION,
)
from tillmart.sql_fragments import JOIN_REGION, COMPLETED_ORDERS

LARGE_ORDERS = f"""
SELECT order_id, customer_id, region, quantity * unit_price AS order_value, avg_order_value
FROM {COMPLETED_ORDERS} {JOIN_REGION} JOIN ({REVENUE_BY_REGION}) USING (region)
WHERE order_value > 10 * avg_order_value
"""

MARTS_BY_STAGE = f"""
SELECT unnest(['first_run', 'stopped']) AS stage, * FROM ({MARTS_FROM_EARLY_FILES})
UNION ALL SELECT 'retried', * FROM ({MARTS_FROM_FILES})
"""
