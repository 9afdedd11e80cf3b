"""DuckDB reference queries that compute each streaming job's expected final output from the input tables."""

from tillmart.changes.expected_sql import LATEST_ORDER_STATES
from tillmart.plans.expected_sql import MONTHLY_TREND
from tillmart.sql_fragments import build_csv_query

TYPED_ORDERS_BY_FILE = build_csv_query("order", extra="file_name,")

MONTHLY_TREND_OF_FEED = f"WITH raw_orders AS ({LATEST_ORDER_STATES}) {MONTHLY_TREND}"

HOURLY_ACTIVITY = """
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, status, count(*) AS update_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0) AS total_value
FROM (SELECT DISTINCT * FROM order_updates)
WHERE epoch_us(received_at) - epoch_us(changed_at) <= 24 * 3600e6
GROUP BY ALL
"""

SETTLEMENT_OUTCOMES = """
WITH pending AS (
    SELECT order_id, min(changed_at) AS pending_at, epoch_us(min(changed_at)) + 72 * 3600000000 AS deadline
    FROM order_updates WHERE status = 'pending' AND order_id <> '' GROUP BY order_id
), settlements AS (
    SELECT order_id, status, changed_at AS settled_at FROM order_updates JOIN pending USING (order_id)
    WHERE status IN ('completed', 'cancelled') AND changed_at >= pending_at AND epoch_us(changed_at) <= deadline
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id DESC) = 1
)
SELECT order_id, pending_at,
       coalesce(status, if((SELECT epoch_us(max(changed_at)) FROM order_updates) > deadline, 'overdue', 'open'))
           AS outcome,
       settled_at, (epoch_us(settled_at) - epoch_us(pending_at)) // 1000000 AS wait_seconds
FROM pending LEFT JOIN settlements USING (order_id)
"""

PRODUCT_LEADERBOARD = """
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY completed_orders DESC, product_id)::INT AS place,
       product_id, completed_orders
FROM (
    SELECT to_timestamp((floor(epoch(changed_at) / 21600) - back) * 21600) AS period_start, product_id,
           count(DISTINCT order_id) AS completed_orders
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM order_updates)
    WHERE status = 'completed' AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
"""
