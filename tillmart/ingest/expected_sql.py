"""DuckDB reference queries that compute the expected ingestion job results from the input tables."""

from tillmart.sql_fragments import (
    FIELDS_BY_ENTITY,
    MONTH,
    REVENUE,
    build_csv_query,
    build_cast_expr,
)

TYPED_ORDERS = build_csv_query("order")
TYPED_CUSTOMERS = build_csv_query("customer")
TYPED_PRODUCTS = build_csv_query("product")

_QUOTED_FIELDS = """[
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""
TYPED_CUSTOMERS_QUOTED = build_csv_query("customer", fields=_QUOTED_FIELDS)

_LANDED_SALES = f"(FROM ({build_csv_query('order', extra='landed_at,')}) WHERE status = 'completed')"


def _is_header(entity: str) -> str:
    header = ",".join(FIELDS_BY_ENTITY[entity])
    return f"lower(line_text) IN ('{header}', chr(65279) || '{header}')"


def _is_malformed(position: int, data_type: str) -> str:
    return rf"fields[{position}] NOT IN ('', '\N') AND {build_cast_expr(position, data_type)} IS NULL"


INVALID_ORDER_LINES = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN is_first THEN CASE WHEN NOT {_is_header("order")} THEN 'lost_as_header' END
            WHEN {_is_header("order")} THEN 'repeated_header'
            WHEN len(fields) <> 7 THEN 'field_count'
            WHEN {_is_malformed(4, "int")} THEN 'bad_quantity'
            WHEN {_is_malformed(5, "double")} THEN 'bad_price'
            WHEN {_is_malformed(6, "date")} THEN 'bad_date' END AS reason
FROM (
    SELECT *, string_split(line_text, ',') AS fields, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first
    FROM order_file_lines
)
WHERE trim(line_text, ' ') <> '' AND reason IS NOT NULL
"""


def _build_audit_sql(entity: str) -> str:
    return f"""
    SELECT '{entity}s' AS folder, file_name, landed_at, header_ok, data_lines,
           CASE WHEN data_lines > 0 THEN
               nullif(first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name)
           END AS copy_of
    FROM (
        SELECT file_name, landed_at, arg_min({_is_header(entity)}, line_no) AS header_ok,
               count(*) FILTER (is_data) AS data_lines,
               string_agg(line_text, chr(10) ORDER BY line_no) FILTER (is_data) AS content
        FROM (
            SELECT *, line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line_text, ' ') <> '' AS is_data
            FROM {entity}_file_lines
        )
        GROUP BY ALL
    )
    """


FILE_AUDIT = " UNION ALL ".join(map(_build_audit_sql, FIELDS_BY_ENTITY))

REVENUE_OF_RESENT_FILES = f"""
SELECT {MONTH} AS month, count(order_id) AS total_orders, {REVENUE}::DOUBLE AS total_revenue
FROM ({build_csv_query("order", extra="file_name,")})
WHERE status = 'completed' AND file_name IN (SELECT file_name FROM ({_build_audit_sql("order")}) WHERE copy_of IS NOT NULL)
GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
SELECT {MONTH} AS month,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'early' WHEN delay <= 1 THEN '0-1'
            WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' ELSE '31+' END AS delay_band,
       count(*) AS order_rows, {REVENUE}::DOUBLE AS revenue
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE - order_date AS delay FROM {_LANDED_SALES})
GROUP BY ALL
"""

RESTATED_MONTHS = f"""
WITH earlier AS (
    SELECT {MONTH} AS month, count(order_id) AS orders, {REVENUE} AS revenue FROM {_LANDED_SALES}
    WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL
), later AS (
    SELECT {MONTH} AS month, count(order_id) AS orders, {REVENUE} AS revenue FROM {_LANDED_SALES} GROUP BY ALL
)
SELECT later.month, if(earlier.orders IS NULL, 'added', 'restated') AS change_kind,
       earlier.orders AS old_orders, later.orders AS new_orders,
       earlier.revenue::DOUBLE AS old_revenue, later.revenue::DOUBLE AS new_revenue,
       (coalesce(later.revenue, 0) - coalesce(earlier.revenue, 0))::DOUBLE AS revenue_change
FROM later LEFT JOIN earlier ON earlier.month IS NOT DISTINCT FROM later.month
WHERE earlier.orders IS DISTINCT FROM later.orders OR earlier.revenue IS DISTINCT FROM later.revenue
"""
