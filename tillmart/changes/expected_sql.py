"""Expected results of the change feed jobs, as DuckDB SQL over the input tables."""

from tillmart.plans.expected_sql import STACKED_MARTS
from tillmart.sql_fragments import MONTH, PURCHASES, REVENUE

LATEST_ORDER_STATES = """
SELECT order_id, customer_id, product_id, quantity, unit_price, order_date, status, update_id
FROM order_updates WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

MERGED_ORDERS = f"""
SELECT *, NULL::BIGINT AS update_id FROM raw_orders ANTI JOIN ({LATEST_ORDER_STATES}) USING (order_id)
UNION ALL ({LATEST_ORDER_STATES})
"""

MARTS_OF_MERGED_ORDERS = f"WITH merged AS ({MERGED_ORDERS}) FROM (WITH raw_orders AS (FROM merged) {STACKED_MARTS})"

REGION_HISTORY = """
WITH states AS (
    SELECT customer_id, NULL::TIMESTAMPTZ AS valid_from, min(region) AS region FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT customer_id, changed_at, arg_max_null(region, update_id) FROM customer_updates GROUP BY ALL
), moves AS (
    SELECT * FROM states WHERE customer_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR region IS DISTINCT FROM lag(region) OVER in_time
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, region, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

REVENUE_BY_REGION_AT_ORDER_TIME = f"""
SELECT region, {MONTH} AS month, count(order_id) AS total_orders, {REVENUE}::DOUBLE AS revenue
FROM {PURCHASES} JOIN ({REGION_HISTORY}) USING (customer_id)
WHERE (valid_from IS NULL OR epoch_us(valid_from) <= epoch_us(order_date))
  AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(order_date))
GROUP BY ALL
"""

REGION_CHANGES = f"""
SELECT strftime(make_timestamp(epoch_us(later.valid_from)), '%Y-%m') AS month, earlier.region AS from_region,
       later.region AS to_region, count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM ({REGION_HISTORY}) AS earlier JOIN ({REGION_HISTORY}) AS later USING (customer_id)
WHERE later.version = earlier.version + 1
GROUP BY ALL
"""

STATUS_TRANSITIONS = """
SELECT from_status, status AS to_status, count(*) AS changes, avg(wait) AS mean_seconds, max(wait) AS max_seconds
FROM (
    SELECT status, lag(status) OVER in_time AS from_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_time)) // 1000000 AS wait
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_id <> '')
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
WHERE wait IS NOT NULL GROUP BY ALL
"""

DELIVERY_LAGS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
           count(*) AS updates, sum(deliveries - 1)::BIGINT AS redeliveries,
           quantile_cont(wait, 0.5) AS p50_seconds, quantile_cont(wait, 0.9) AS p90_seconds,
           quantile_cont(wait, 0.99) AS p99_seconds, max(wait) AS max_seconds
    FROM (
        SELECT update_id, received_at, ((epoch_us(received_at) - epoch_us(changed_at)) // 1000000)::DOUBLE AS wait,
               count(*) AS deliveries
        FROM {feed} GROUP BY ALL
    )
    GROUP BY ALL
    """ for feed in ("order_updates", "customer_updates"))

ACCOUNTS_AFTER_ERASURE = """
WITH accounts AS (
    SELECT *, signup_date >= '2024-07-01' OR changed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS is_recent
    FROM (
        SELECT 'raw_customers' AS source_table, * FROM raw_customers
        UNION ALL BY NAME SELECT 'customer_updates' AS source_table, * FROM customer_updates
    )
), active AS (
    SELECT customer_id FROM accounts WHERE is_recent
    UNION SELECT customer_id FROM raw_orders WHERE order_date >= '2024-07-01'
    UNION SELECT customer_id FROM order_updates WHERE order_date >= '2024-07-01'
)
SELECT source_table, update_id, customer_id, if(erased, NULL, name) AS name, if(erased, NULL, email) AS email,
       region, signup_date, erased
FROM (SELECT *, (is_recent OR customer_id IN (FROM active)) IS NOT TRUE AS erased FROM accounts)
"""
