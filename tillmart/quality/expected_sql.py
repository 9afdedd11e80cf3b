"""Expected results of the data quality jobs, as DuckDB SQL over the input tables."""

from tillmart.plans.expected_sql import (
    MONTHLY_TREND,
    REVENUE_BY_PRODUCT,
    REVENUE_BY_REGION,
    STACKED_MARTS,
)
from tillmart.quality.values import EXPECTED_DOMAINS
from tillmart.sql_fragments import FIELDS_BY_ENTITY, COMPLETED_ORDERS, VALUE

_COLUMNS = [
    (f"raw_{entity}s", name, dtype)
    for entity, fields in FIELDS_BY_ENTITY.items()
    for name, dtype in fields.items()
]


def _profile_sql(table: str, column: str, dtype: str) -> str:
    number_expr, text_expr = (
        (column, "NULL") if dtype in ("int", "double") else ("NULL", column)
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype.replace("text", "string")}' AS data_type,
           count(*) AS row_count, count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({number_expr})::DOUBLE AS min_number, max({number_expr})::DOUBLE AS max_number,
           min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
    FROM {table}
    """


COLUMN_PROFILES = " UNION ALL ".join(_profile_sql(*column) for column in _COLUMNS)

VALUE_DOMAINS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS column_value, count(*) AS row_count,
           count(*) / sum(count(*)) OVER () AS row_share
    FROM {table} WHERE (SELECT count(DISTINCT {column}) FROM {table}) <= 25 GROUP BY {column}
    """ for table, column, dtype in _COLUMNS if dtype == "text")

REPEATED_ORDER_IDS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT raw_orders) AS versions,
       count(*) FILTER (status = 'completed') AS completed_rows
FROM raw_orders GROUP BY order_id HAVING row_count > 1 OR order_id IS NULL
"""

REPEATED_CUSTOMER_IDS = f"""
SELECT customer_id, row_count, versions, coalesce(round((row_count - 1)::INT * amount, 2), 0)::DOUBLE AS excess_revenue
FROM (
    SELECT customer_id, count(*) AS row_count, count(DISTINCT raw_customers) AS versions FROM raw_customers GROUP BY 1
)
LEFT JOIN (SELECT customer_id, sum({VALUE}) AS amount FROM {COMPLETED_ORDERS} GROUP BY 1) USING (customer_id)
WHERE row_count > 1 OR customer_id IS NULL
"""

REPEATED_PRODUCT_IDS = """
SELECT product_id, count(*) AS row_count, count(DISTINCT raw_products) AS versions,
       count(DISTINCT [product_name, category]) AS descriptions,
       min(unit_price) AS min_list_price, max(unit_price) AS max_list_price
FROM raw_products GROUP BY product_id HAVING row_count > 1 OR product_id IS NULL
"""

ORDERS_WITHOUT_CUSTOMER = """
SELECT *, if(customer_id IS NULL, 'missing', 'unknown') AS reason
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
"""

ORDERS_WITHOUT_PRODUCT = """
SELECT *, if(product_id IS NULL, 'missing', 'unknown') AS reason
FROM raw_orders ANTI JOIN raw_products USING (product_id)
"""

VALUES_OUTSIDE_DOMAINS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count
    FROM {table} WHERE {column} IS NULL OR NOT list_contains({list(allowed)}, {column}) GROUP BY {column}
    """
    for table, columns in EXPECTED_DOMAINS.items()
    for column, allowed in columns.items()
)

MALFORMED_MONTHS = f"""
SELECT month, if(month IS NULL, 'missing', 'malformed') AS reason, total_orders, total_revenue
FROM ({MONTHLY_TREND})
WHERE month IS NULL OR NOT regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
"""

ORDERS_OUTSIDE_YEAR = f"""
SELECT year(order_date)::INT AS order_year, count(*) AS order_rows,
       count(*) FILTER (status = 'completed') AS completed_rows,
       coalesce(round(sum({VALUE}) FILTER (status = 'completed'), 2), 0)::DOUBLE AS completed_revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM raw_orders WHERE order_year IS DISTINCT FROM 2024 GROUP BY ALL
"""


def _mart_total_sql(mart_sql: str) -> str:
    return f"(SELECT coalesce(sum(total_revenue::DECIMAL(28, 2)), 0) FROM ({mart_sql}))"


def _miscounted_revenue_sql(entity: str, multiplier_expr: str) -> str:
    return f"""(
        SELECT coalesce(round(sum({VALUE} * ({multiplier_expr})::INT), 2), 0)::DOUBLE FROM {COMPLETED_ORDERS}
        LEFT JOIN (SELECT {entity}_id, count(*) AS matches FROM raw_{entity}s GROUP BY 1) USING ({entity}_id)
    )"""


MART_RECONCILIATION = f"""
SELECT regions::DOUBLE AS region_total, products::DOUBLE AS product_total, months::DOUBLE AS month_total,
       (regions - months)::DOUBLE AS region_gap, (products - months)::DOUBLE AS product_gap,
       {_miscounted_revenue_sql("customer", "matches IS NULL")} AS region_lost,
       {_miscounted_revenue_sql("customer", "matches - 1")} AS region_doubled,
       {_miscounted_revenue_sql("product", "matches IS NULL")} AS product_lost,
       {_miscounted_revenue_sql("product", "matches - 1")} AS product_doubled
FROM (
    SELECT {_mart_total_sql(REVENUE_BY_REGION)} AS regions, {_mart_total_sql(REVENUE_BY_PRODUCT)} AS products,
           {_mart_total_sql(MONTHLY_TREND)} AS months
)
"""

OFF_LIST_PRICES = """
SELECT order_id, product_id, status, quantity, unit_price, list_price, unit_price - list_price AS price_difference,
       quantity * price_difference AS value_difference, unit_price / nullif(list_price, 0) AS price_ratio
FROM raw_orders JOIN (SELECT product_id, unit_price AS list_price FROM raw_products) USING (product_id)
WHERE unit_price <> list_price
"""

ORDER_VERDICTS = """
SELECT *,
       CASE WHEN coalesce(order_id, '') = '' THEN 'missing_id'
            WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'conflicting_id'
            WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer'
            WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product'
            WHEN (status IN ('completed', 'pending', 'cancelled')) IS NOT TRUE THEN 'bad_status'
            WHEN quantity IS NULL OR unit_price IS NULL OR order_date IS NULL THEN 'missing_value'
            ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
"""

REVENUE_WITH_AND_WITHOUT_FAULTS = f"""
WITH accepted AS (FROM ({ORDER_VERDICTS}) WHERE verdict = 'accepted'),
accounts AS (SELECT customer_id, min(region) AS region FROM raw_customers GROUP BY ALL),
catalogue AS (SELECT DISTINCT product_id, '' AS product_name, '' AS category FROM raw_products),
both_ways AS (
    SELECT mart, group_key, total_revenue::DECIMAL(28, 2) AS reported, NULL AS sound FROM ({STACKED_MARTS})
    UNION ALL
    SELECT mart, group_key, NULL, total_revenue::DECIMAL(28, 2) FROM (
        WITH raw_orders AS (FROM accepted), raw_customers AS (FROM accounts), raw_products AS (FROM catalogue)
        {STACKED_MARTS}
    )
)
SELECT mart, group_key, coalesce(sum(reported), 0)::DOUBLE AS reported_revenue,
       coalesce(sum(sound), 0)::DOUBLE AS sound_revenue,
       (coalesce(sum(reported), 0) - coalesce(sum(sound), 0))::DOUBLE AS overstatement
FROM both_ways GROUP BY ALL
"""

ID_REPAIRS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, unknown_id,
           (SELECT if(count(DISTINCT {key}) = 1, min({key}), NULL) FROM {table}
            WHERE lower(trim({key}, ' ')) = lower(trim(unknown_id, ' '))) AS repaired_id,
           order_rows, completed_revenue
    FROM (
        SELECT {key} AS unknown_id, count(*) AS order_rows,
               coalesce(round(sum({VALUE}) FILTER (status = 'completed'), 2), 0)::DOUBLE AS completed_revenue
        FROM raw_orders ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL
    )
    """
    for table, key in (("raw_customers", "customer_id"), ("raw_products", "product_id"))
)

MONTHLY_DRIFT = " UNION ALL ".join(f"""(
    WITH shares AS (
        SELECT month, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
        FROM (SELECT date_trunc('month', order_date)::DATE AS month, {column}::VARCHAR AS value FROM raw_orders)
        WHERE month IS NOT NULL GROUP BY month, value
    ), earlier AS (
        SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM shares
    ), changes AS (
        SELECT coalesce(shares.month, earlier.month) AS start, coalesce(shares.value, earlier.value) AS mover,
               shares.n, earlier.n AS previous_n, coalesce(shares.share, 0) - coalesce(earlier.share, 0) AS change
        FROM shares FULL JOIN earlier
            ON shares.month = earlier.month AND shares.value IS NOT DISTINCT FROM earlier.value
    )
    SELECT strftime(start, '%Y-%m') AS month, '{column}' AS column_name, sum(n)::BIGINT AS order_rows,
           sum(previous_n)::BIGINT AS previous_rows, sum(abs(change)) / 2 AS shifted_share,
           first(mover ORDER BY abs(change) DESC, mover NULLS FIRST) AS largest_mover,
           first(change ORDER BY abs(change) DESC, mover NULLS FIRST) AS mover_change
    FROM changes GROUP BY start HAVING order_rows > 0 AND previous_rows > 0
    )""" for column in ("status", "product_id", "quantity"))

OUTLYING_ORDERS = """
SELECT *, CASE WHEN quantity > usual_quantity * 100 THEN 'quantity_high'
               WHEN unit_price > usual_price * 5 THEN 'price_high'
               WHEN unit_price * 5 < usual_price THEN 'price_low' END AS reason
FROM raw_orders JOIN (
    SELECT product_id, median(quantity) FILTER (quantity > 0) AS usual_quantity,
           median(unit_price) FILTER (unit_price > 0) AS usual_price
    FROM raw_orders GROUP BY product_id
) USING (product_id)
WHERE reason IS NOT NULL
"""

DOUBLE_SUBMISSIONS = f"""
SELECT customer_id, product_id, order_date, quantity, unit_price, count(DISTINCT order_id) AS order_ids,
       round((order_ids - 1) * {VALUE}, 2)::DOUBLE AS excess_revenue
FROM {COMPLETED_ORDERS} WHERE order_id <> '' AND COLUMNS(*) IS NOT NULL
GROUP BY customer_id, product_id, order_date, quantity, unit_price HAVING order_ids > 1
"""
