"""DuckDB reference queries that compute each report job's expected output from the input tables."""

from tillmart.plans.expected_sql import REVENUE_BY_PRODUCT, REVENUE_BY_REGION
from tillmart.sql_fragments import (
    JOIN_PRODUCT,
    JOIN_REGION,
    MONTH,
    PURCHASES,
    REVENUE,
    REVENUE_OR_ZERO,
    COMPLETED_ORDERS,
    VALUE,
)

_MONTH_START = "date_trunc('month', order_date)::DATE"
_DATED_SALES = f"(FROM {COMPLETED_ORDERS} WHERE order_date IS NOT NULL)"
_SIGNUPS = """(
    SELECT customer_id, min(signup_date) AS signup FROM raw_customers
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY ALL
)"""

SALES_TOTALS = f"""
SELECT count(order_id) AS total_orders, count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units_sold,
       {REVENUE}::DOUBLE AS total_revenue, round(avg({VALUE})::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {COMPLETED_ORDERS}
"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (
           ORDER BY total_revenue DESC NULLS LAST, product_id, product_name NULLS FIRST, category NULLS FIRST
       )::INT AS place, *
FROM ({REVENUE_BY_PRODUCT})
QUALIFY place <= 10
"""

REGION_SHARES = f"""
SELECT region, total_orders, total_revenue,
       total_revenue / nullif(sum(total_revenue::DECIMAL(28, 2)) OVER (), 0) AS revenue_share,
       total_orders / nullif(sum(total_orders) OVER (), 0) AS order_share,
       CASE WHEN total_revenue IS NOT NULL THEN rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT END
           AS revenue_rank
FROM ({REVENUE_BY_REGION})
"""

TOP_PRODUCTS_PER_REGION = f"""
SELECT region, month, row_number() OVER (PARTITION BY region, month ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, units_sold, revenue
FROM (
    SELECT region, {MONTH} AS month, product_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           {REVENUE_OR_ZERO}::DOUBLE AS revenue
    FROM {_DATED_SALES} {JOIN_REGION} WHERE product_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 5
"""

REVENUE_CUBE = f"""
SELECT grouping(region, category, month)::INT AS grouping_level, region, category, month,
       count(order_id) AS total_orders, count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units_sold,
       {REVENUE}::DOUBLE AS revenue
FROM (SELECT *, {MONTH} AS month FROM {COMPLETED_ORDERS}) {JOIN_REGION} {JOIN_PRODUCT}
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0
"""

ORDER_VALUE_PERCENTILES = f"""
SELECT region, count(*) AS value_count, quantile_cont(worth, 0.25) AS p25, quantile_cont(worth, 0.5) AS p50,
       quantile_cont(worth, 0.75) AS p75, quantile_cont(worth, 0.9) AS p90, quantile_cont(worth, 0.99) AS p99
FROM (SELECT region, quantity * unit_price AS worth FROM {COMPLETED_ORDERS} {JOIN_REGION})
WHERE worth IS NOT NULL
GROUP BY ALL
"""

MONTH_OVER_MONTH = f"""
WITH months AS (
    SELECT {_MONTH_START} AS first_day, count(order_id) AS orders, {REVENUE} AS revenue FROM {_DATED_SALES} GROUP BY ALL
)
SELECT strftime(this.first_day, '%Y-%m') AS month, this.orders AS total_orders, this.revenue::DOUBLE AS total_revenue,
       earlier.revenue::DOUBLE AS previous_revenue, (this.revenue - earlier.revenue)::DOUBLE AS revenue_change,
       revenue_change / nullif(previous_revenue, 0) AS growth_rate
FROM months AS this LEFT JOIN months AS earlier ON earlier.first_day + INTERVAL 1 MONTH = this.first_day
"""

REGION_YEAR_TO_DATE = f"""
WITH months AS (
    SELECT region, {_MONTH_START} AS first_day, {REVENUE_OR_ZERO} AS amount FROM {_DATED_SALES} {JOIN_REGION}
    GROUP BY ALL
)
SELECT this.region, strftime(this.first_day, '%Y-%m') AS month, this.amount::DOUBLE AS revenue,
       sum(this.amount) OVER (PARTITION BY this.region, year(this.first_day) ORDER BY this.first_day)::DOUBLE
           AS ytd_revenue,
       earlier.amount::DOUBLE AS prior_year_revenue,
       (revenue - prior_year_revenue) / nullif(prior_year_revenue, 0) AS yoy_growth
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.region IS NOT DISTINCT FROM this.region AND earlier.first_day + INTERVAL 1 YEAR = this.first_day
"""

ROLLING_PRODUCT_REVENUE = f"""
SELECT product_id, order_date, order_rows, round(amount, 2)::DOUBLE AS revenue,
       round(sum(amount) OVER (days RANGE INTERVAL 6 DAYS PRECEDING), 2)::DOUBLE AS revenue_7d,
       round(sum(amount) OVER (days RANGE INTERVAL 27 DAYS PRECEDING), 2)::DOUBLE AS revenue_28d
FROM (
    SELECT product_id, order_date, count(*) AS order_rows, coalesce(sum({VALUE}), 0) AS amount
    FROM {_DATED_SALES} WHERE product_id IS NOT NULL GROUP BY ALL
)
WINDOW days AS (PARTITION BY product_id ORDER BY order_date)
"""

UNUSUAL_DAYS = f"""
WITH daily AS (
    SELECT region, order_date, {REVENUE_OR_ZERO} * 100 AS cents FROM {_DATED_SALES} {JOIN_REGION} GROUP BY ALL
), calendar AS (
    SELECT region,
           unnest(generate_series(DATE '2024-01-01' - 56, DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT DISTINCT region FROM daily)
), compared AS (
    SELECT calendar.*, coalesce(cents, 0)::DOUBLE AS taken,
           median(coalesce(cents, 0)::DOUBLE) OVER (
               PARTITION BY calendar.region, dayofweek(calendar.order_date) ORDER BY calendar.order_date
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
           ) AS usual
    FROM calendar
    LEFT JOIN daily ON daily.region IS NOT DISTINCT FROM calendar.region AND daily.order_date = calendar.order_date
)
SELECT region, order_date, taken / 100 AS revenue, usual / 100 AS baseline,
       if(taken > usual, 'high', 'low') AS direction
FROM compared
WHERE order_date >= DATE '2024-01-01' AND usual > 0 AND (taken > 2 * usual OR 2 * taken < usual)
"""

LARGEST_MOVERS = f"""
WITH segments AS (
    SELECT {_MONTH_START} AS first_day, region, category, {REVENUE_OR_ZERO} AS amount
    FROM {_DATED_SALES} {JOIN_REGION} {JOIN_PRODUCT} GROUP BY ALL
), paired AS (
    SELECT first_day, region, category, sum(this) AS this, sum(earlier) AS earlier
    FROM (
        SELECT first_day, region, category, amount AS this, 0 AS earlier FROM segments
        UNION ALL SELECT (first_day + INTERVAL 1 MONTH)::DATE, region, category, 0, amount FROM segments
    )
    WHERE first_day IN (SELECT first_day FROM segments)
      AND first_day IN (SELECT (first_day + INTERVAL 1 MONTH)::DATE FROM segments)
    GROUP BY ALL
)
SELECT strftime(first_day, '%Y-%m') AS month,
       row_number() OVER (
           PARTITION BY first_day ORDER BY abs(this - earlier) DESC, region NULLS FIRST, category NULLS FIRST
       )::INT AS place,
       region, category, this::DOUBLE AS revenue, earlier::DOUBLE AS previous_revenue,
       (this - earlier)::DOUBLE AS revenue_change
FROM paired
QUALIFY place <= 3
"""

PRICE_AND_VOLUME_EFFECTS = f"""
WITH months AS (
    SELECT product_id, {_MONTH_START} AS first_day, sum(quantity) AS units, ({REVENUE} * 100)::HUGEINT AS cents
    FROM {_DATED_SALES} WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0 GROUP BY ALL
), paired AS (
    SELECT this.*, earlier.units AS earlier_units, earlier.cents AS earlier_cents,
           (this.units - earlier.units) * earlier.cents AS numerator,
           sign(numerator) * ((2 * abs(numerator) + earlier.units) // (2 * earlier.units)) AS volume
    FROM months AS this
    JOIN months AS earlier
        ON earlier.product_id = this.product_id AND earlier.first_day + INTERVAL 1 MONTH = this.first_day
)
SELECT product_id, strftime(first_day, '%Y-%m') AS month, units::BIGINT AS units,
       earlier_units::BIGINT AS previous_units, cents / 100 AS revenue, earlier_cents / 100 AS previous_revenue,
       volume / 100 AS volume_effect, (cents - earlier_cents - volume) / 100 AS price_effect
FROM paired
"""

STATUS_BREAKDOWN = f"""
SELECT status, count(*) AS order_rows, count(order_id) AS total_orders, sum(quantity)::BIGINT AS units,
       {REVENUE}::DOUBLE AS total_value, count(*) / sum(count(*)) OVER () AS row_share
FROM raw_orders
GROUP BY status
"""

ORDER_DETAIL = """
SELECT order_id, order_date, status, customer_id, name AS customer_name, region, product_id, product_name, category,
       quantity, raw_orders.unit_price, raw_products.unit_price AS list_price,
       quantity * raw_orders.unit_price AS order_value
FROM raw_orders JOIN raw_customers USING (customer_id) JOIN raw_products USING (product_id)
"""

CANCELLATION_RATES = f"""
SELECT region, category, count(*) AS settled_rows, count(*) FILTER (status = 'cancelled') AS cancelled_rows,
       cancelled_rows / settled_rows AS cancel_rate,
       coalesce(round(sum({VALUE}) FILTER (status = 'cancelled'), 2), 0)::DOUBLE AS lost_value
FROM raw_orders {JOIN_REGION} {JOIN_PRODUCT}
WHERE status IN ('completed', 'cancelled')
GROUP BY region, category
"""

BACKLOG_BY_AGE = f"""
SELECT region,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7'
            WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity * unit_price), 0) AS pending_value, min(order_date) AS oldest_date
FROM (SELECT *, DATE '2025-07-01' - order_date AS age FROM raw_orders WHERE status = 'pending') {JOIN_REGION}
GROUP BY ALL
"""

ACCOUNT_SUMMARIES = f"""
SELECT customer_id, name, region, count(order_id) AS total_orders,
       count(order_id) FILTER (status = 'completed') AS completed_orders,
       coalesce(round(sum({VALUE}) FILTER (status = 'completed'), 2), 0)::DOUBLE AS completed_revenue,
       max(order_date) AS last_order_date
FROM (SELECT customer_id, min(name) AS name, min(region) AS region FROM raw_customers GROUP BY ALL)
LEFT JOIN raw_orders USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
"""

REVENUE_CONCENTRATION = f"""
WITH buyers AS (
    SELECT customer_id, {REVENUE} AS amount FROM {COMPLETED_ORDERS} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(amount) OVER best AS through, sum(amount) OVER () AS overall
    FROM buyers WINDOW best AS (ORDER BY amount DESC, customer_id)
)
SELECT customer_id, amount::DOUBLE AS revenue, place, through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN through - amount < 0.8 * overall THEN 'A' WHEN through - amount < 0.95 * overall THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_rows) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2025-07-01' - max(order_date))::INT AS recency_days, count(*) AS order_rows,
           {REVENUE_OR_ZERO}::DOUBLE AS revenue
    FROM {PURCHASES} WHERE order_date < DATE '2025-07-01' GROUP BY customer_id
)
"""

RUNNING_SPEND = f"""
SELECT customer_id, row_number() OVER history AS order_number, order_id, order_date, order_value,
       round(sum(coalesce({VALUE}, 0)) OVER history, 2)::DOUBLE AS running_spend
FROM (SELECT *, coalesce(quantity * unit_price, 0) AS order_value FROM {PURCHASES})
WINDOW history AS (
    PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST, order_value ROWS UNBOUNDED PRECEDING
)
"""

COHORT_RETENTION = f"""
SELECT cohort_month, date_diff('month', date_trunc('month', signup), {_MONTH_START})::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {REVENUE_OR_ZERO}::DOUBLE AS revenue
FROM (
    SELECT *, strftime(signup, '%Y-%m') AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {_SIGNUPS}
)
JOIN {PURCHASES} USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
"""

BUYER_TYPES = f"""
WITH sales AS (SELECT *, {_MONTH_START} AS first_day FROM {PURCHASES}), kinds AS (
    SELECT *, CASE WHEN lag(first_day) OVER months IS NULL THEN 'new'
                   WHEN lag(first_day) OVER months + INTERVAL 1 MONTH = first_day THEN 'retained'
                   ELSE 'won_back' END AS buyer_type
    FROM (SELECT DISTINCT customer_id, first_day FROM sales)
    WINDOW months AS (PARTITION BY customer_id ORDER BY first_day)
)
SELECT {MONTH} AS month, buyer_type, count(DISTINCT customer_id) AS buyers, count(*) AS order_rows,
       {REVENUE_OR_ZERO}::DOUBLE AS revenue
FROM sales JOIN kinds USING (customer_id, first_day)
GROUP BY ALL
"""

PURCHASE_GAPS = f"""
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap_days, max(gap)::INT AS max_gap_days,
       (DATE '2025-07-01' - max(order_date))::INT AS days_since_last, days_since_last > 2 * mean_gap_days AS overdue
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM {PURCHASES} WHERE order_date < DATE '2025-07-01')
)
GROUP BY customer_id
"""

SIGNUP_CONVERSION = f"""
SELECT strftime(signup, '%Y-%m') AS signup_month, count(*) AS signups, count(waited) AS converted,
       count(*) FILTER (waited <= 30) AS converted_30d, converted / signups AS conversion_rate,
       avg(waited) AS mean_days_to_convert
FROM (
    SELECT signup, min(order_date) FILTER (order_date >= signup) - signup AS waited
    FROM {_SIGNUPS} LEFT JOIN {PURCHASES} USING (customer_id) GROUP BY customer_id, signup
)
GROUP BY signup_month
"""

ACTIVE_BUYERS = f"""
SELECT day, count(DISTINCT customer_id) FILTER (age < 1) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (age < 7) AS buyers_7d, count(DISTINCT customer_id) AS buyers_28d
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM {PURCHASES})
LEFT JOIN (SELECT customer_id, age, order_date + age::INT AS day FROM {PURCHASES}, range(28) AS ages(age)) USING (day)
GROUP BY day
"""

SECOND_PURCHASE_CURVES = f"""
WITH buyers AS (
    SELECT list_sort(list(DISTINCT order_date)) AS bought FROM {PURCHASES}
    WHERE order_date < '2025-07-01' GROUP BY customer_id
), waits AS (
    SELECT strftime(bought[1], '%Y-%m') AS cohort_month, bought[2] IS NOT NULL AS is_back,
           (coalesce(bought[2], DATE '2025-07-01') - bought[1])::INT AS days
    FROM buyers
), steps AS (
    SELECT cohort_month, step.days, count(*) AS observed,
           count(*) FILTER (waits.days = step.days AND is_back) AS returned,
           count(*) FILTER (waits.days = step.days AND NOT is_back) AS still_waiting
    FROM (SELECT DISTINCT cohort_month, days FROM waits) AS step JOIN waits USING (cohort_month)
    WHERE waits.days >= step.days GROUP BY cohort_month, step.days
)
SELECT *, 1 - product(1 - returned / observed) OVER (PARTITION BY cohort_month ORDER BY days) AS returned_share
FROM steps
"""

DEMAND_CLASSIFICATION = f"""
WITH weekly AS (
    SELECT product_id, sum(quantity) AS units, sum({VALUE}) AS value, sum(count(*)) OVER () AS all_weight,
           sum(count(*)) OVER (PARTITION BY date_trunc('week', order_date)) AS weight
    FROM {_DATED_SALES} WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY product_id, date_trunc('week', order_date)
), products AS (
    SELECT product_id, round(sum(value), 2) AS total, sum(units)::BIGINT AS units_sold, count(*) AS selling_weeks,
           sqrt(max(all_weight) * sum(weight * units * units) - sum(weight * units) * sum(weight * units))
               / sum(weight * units) AS variation
    FROM weekly GROUP BY ALL HAVING total > 0
), ranked AS (
    SELECT *, sum(total) OVER (ORDER BY total DESC, product_id) - total AS ahead, sum(total) OVER () AS overall
    FROM products
)
SELECT product_id, total::DOUBLE AS revenue,
       CASE WHEN ahead < 0.8 * overall THEN 'A' WHEN ahead < 0.95 * overall THEN 'B' ELSE 'C' END AS tier,
       units_sold, selling_weeks, variation,
       CASE WHEN variation <= 0.5 THEN 'steady' WHEN variation <= 1 THEN 'variable' ELSE 'erratic' END AS demand
FROM ranked
"""

PRICE_HISTORY = f"""
WITH days AS (
    SELECT product_id, order_date, unit_price, sum(count(*)) OVER (PARTITION BY product_id, order_date) AS order_rows
    FROM {_DATED_SALES} WHERE product_id IS NOT NULL AND unit_price > 0 GROUP BY product_id, order_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run
    FROM days
)
SELECT product_id, unit_price,
       lag(unit_price) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS previous_price,
       min(order_date) AS first_day, max(order_date) AS last_day, count(*) AS selling_days,
       sum(order_rows)::BIGINT AS order_rows
FROM runs GROUP BY product_id, unit_price, run
"""

SALES_GAPS = f"""
WITH sold AS (
    SELECT product_id, order_date, count(*) AS n FROM {COMPLETED_ORDERS}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
), shop AS (
    SELECT order_date, sum(n) AS n FROM sold GROUP BY ALL
), gaps AS (
    SELECT product_id, order_date AS last_sold, sum(n) OVER (PARTITION BY product_id) / sum(n) OVER () AS share,
           lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS resumed_on
    FROM sold
)
SELECT product_id, last_sold, resumed_on, sum(n)::BIGINT AS shop_orders, sum(n) * share AS expected_orders
FROM gaps JOIN shop ON order_date > last_sold AND order_date < coalesce(resumed_on, '9999-01-01')
GROUP BY product_id, last_sold, resumed_on, share HAVING expected_orders >= 7
"""

STOCKOUTS = """
WITH counted AS (
    SELECT product_id, stock_date AS day, min(on_hand) > 0 AS is_stocked FROM depot_stock
    WHERE product_id IS NOT NULL AND stock_date IS NOT NULL AND on_hand IS NOT NULL GROUP BY ALL
), stocked AS (
    SELECT product_id, day, coalesce(sum(quantity * unit_price), 0) AS revenue
    FROM counted LEFT JOIN (
        SELECT *, order_date AS day FROM depot_orders WHERE status = 'completed' AND quantity > 0 AND unit_price > 0
    ) USING (product_id, day)
    WHERE is_stocked GROUP BY ALL
), runs AS (
    SELECT counted.product_id, min(counted.day) AS first_empty, count(*) AS empty_days, stocked.day AS restocked_on
    FROM counted ASOF LEFT JOIN stocked ON counted.product_id = stocked.product_id AND counted.day < stocked.day
    WHERE NOT is_stocked GROUP BY ALL
), lately AS (
    SELECT runs.*, revenue FROM runs LEFT JOIN stocked ON runs.product_id = stocked.product_id AND day < first_empty
    QUALIFY row_number() OVER (PARTITION BY runs.product_id, first_empty ORDER BY day DESC) <= 28
)
SELECT * EXCLUDE revenue, avg(revenue) AS usual_revenue, avg(revenue * empty_days) AS lost_revenue
FROM lately GROUP BY ALL
"""
