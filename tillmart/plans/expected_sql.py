"""Expected results of the pipeline jobs, as DuckDB SQL over the input tables."""

from tillmart.sql_fragments import (
    FIELDS_BY_ENTITY,
    JOIN_PRODUCT,
    JOIN_REGION,
    MONTH,
    REVENUE,
    COMPLETED_ORDERS,
    VALUE,
    build_csv_query,
)

REVENUE_BY_REGION = f"""
SELECT region, count(order_id) AS total_orders, {REVENUE}::DOUBLE AS total_revenue,
       round(avg({VALUE})::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value
FROM {COMPLETED_ORDERS} {JOIN_REGION}
GROUP BY ALL
"""

REVENUE_BY_PRODUCT = f"""
SELECT product_id, product_name, category, sum(quantity)::BIGINT AS units_sold, {REVENUE}::DOUBLE AS total_revenue
FROM {COMPLETED_ORDERS} {JOIN_PRODUCT}
GROUP BY ALL
"""

MONTHLY_TREND = f"""
SELECT {MONTH} AS month, count(order_id) AS total_orders, {REVENUE}::DOUBLE AS total_revenue
FROM {COMPLETED_ORDERS}
GROUP BY ALL
"""

STACKED_MARTS = f"""
SELECT mart, group_key, product_name, category, total_orders, units_sold, total_revenue, avg_order_value
FROM (
    SELECT 'revenue_by_region' AS mart, region AS group_key, * FROM ({REVENUE_BY_REGION})
    UNION ALL BY NAME SELECT 'revenue_by_product' AS mart, product_id AS group_key, * FROM ({REVENUE_BY_PRODUCT})
    UNION ALL BY NAME SELECT 'monthly_trend' AS mart, month AS group_key, * FROM ({MONTHLY_TREND})
)
"""


def _marts_from_files_sql(condition: str) -> str:
    ctes = ", ".join(
        f"raw_{entity}s AS ({build_csv_query(entity)} AND {condition})"
        for entity in FIELDS_BY_ENTITY
    )
    return f"WITH {ctes} {STACKED_MARTS}"


def _summary_sql(marts_query: str) -> str:
    return f"""
    SELECT table_name, '20250115' AS run_stamp, count(mart) AS row_count,
           sum(total_orders)::BIGINT AS total_orders, sum(units_sold)::BIGINT AS units_sold,
           sum(total_revenue::DECIMAL(28, 2))::DOUBLE AS total_revenue
    FROM (VALUES ('revenue_by_region'), ('revenue_by_product'), ('monthly_trend')) AS names(table_name)
    LEFT JOIN ({marts_query}) ON mart = table_name
    GROUP BY table_name
    """


MARTS_FROM_FILES = _marts_from_files_sql("true")
MARTS_FROM_EARLY_FILES = _marts_from_files_sql(
    "landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'"
)

PUBLISHED_MART_SUMMARY = _summary_sql(MARTS_FROM_FILES)

SUMMARY_BEFORE_AND_AFTER_RETRY = f"""
SELECT table_name, early.row_count AS rows_before, early.total_revenue AS revenue_before,
       late.row_count AS rows_after, late.total_revenue AS revenue_after
FROM ({_summary_sql(MARTS_FROM_EARLY_FILES)}) AS early
JOIN ({PUBLISHED_MART_SUMMARY}) AS late USING (table_name)
"""


def _columns_sql(namespace: str, table: str, query: str) -> str:
    return f"""
    SELECT '{namespace}' AS namespace, '{table}' AS table_name, column_name, column_position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
               AS data_type,
           (SELECT count(*) FROM ({query})) AS row_count, filled_count
    FROM (SELECT *, row_number() OVER ()::INT AS column_position FROM (DESCRIBE {query}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query})) ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
        USING (column_name)
    """


PUBLISHED_COLUMNS = " UNION ALL ".join(
    [
        *(
            _columns_sql(namespace, f"{entity}s", f"FROM raw_{entity}s")
            for namespace in ("sales", "sales_raw")
            for entity in FIELDS_BY_ENTITY
        ),
        _columns_sql("sales_processed", "revenue_by_region", REVENUE_BY_REGION),
        _columns_sql("sales_processed", "revenue_by_product", REVENUE_BY_PRODUCT),
        _columns_sql("sales_processed", "monthly_trend", MONTHLY_TREND),
    ]
)

ORDER_FACTS = f"""
SELECT *, {MONTH} AS month, coalesce(status = 'completed', false) AS is_completed,
       quantity * unit_price AS order_value,
       round(order_value::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS rounded_value
FROM raw_orders
"""
