"""Shared SQL fragments for the DuckDB reference queries in each package's `expected_sql` module.

Those queries define each job's expected output in simple SQL, using decimal arithmetic and ignoring
scalability. The tests compare every job against its reference query.
"""

VALUE = "(quantity * CAST(unit_price AS DECIMAL(24, 10)))"
REVENUE = f"round(sum({VALUE}), 2)"
REVENUE_OR_ZERO = f"coalesce({REVENUE}, 0)"
MONTH = "strftime(order_date, '%Y-%m')"

COMPLETED_ORDERS = "(FROM raw_orders WHERE status = 'completed')"
PURCHASES = f"(FROM {COMPLETED_ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"
JOIN_REGION = "JOIN (SELECT customer_id, region FROM raw_customers) USING (customer_id)"
JOIN_PRODUCT = "JOIN (SELECT product_id, product_name, category FROM raw_products) USING (product_id)"

_ORDER_FIELDS = {
    "order_id": "text",
    "customer_id": "text",
    "product_id": "text",
    "quantity": "int",
    "unit_price": "double",
    "order_date": "date",
    "status": "text",
}
_CUSTOMER_FIELDS = {
    "customer_id": "text",
    "name": "text",
    "email": "text",
    "region": "text",
    "signup_date": "date",
}
_PRODUCT_FIELDS = {
    "product_id": "text",
    "product_name": "text",
    "unit_price": "double",
    "category": "text",
}
FIELDS_BY_ENTITY = {
    "order": _ORDER_FIELDS,
    "customer": _CUSTOMER_FIELDS,
    "product": _PRODUCT_FIELDS,
}

_TYPE_PATTERNS = {
    "text": ".+",
    "int": "[+-]?[0-9]+",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def build_cast_expr(position: int, sql_type: str) -> str:
    """Build the SQL that casts `fields[position]` to `sql_type`, yielding null for malformed values."""
    raw_expr = rf"nullif(fields[{position}], '\N')"
    return f"CASE WHEN regexp_full_match({raw_expr}, '{_TYPE_PATTERNS[sql_type]}') THEN try_cast({raw_expr} AS {sql_type}) END"


def build_csv_query(
    entity: str, fields: str = "string_split(line_text, ',')", extra: str = ""
) -> str:
    """Build a query that parses the archived 'order', 'customer' or 'product' files into typed rows."""
    columns = [
        f"{build_cast_expr(i, sql_type)} AS {name}"
        for i, (name, sql_type) in enumerate(FIELDS_BY_ENTITY[entity].items(), 1)
    ]
    return f"""
    SELECT {extra} {", ".join(columns)}
    FROM (
        SELECT *, {fields} AS fields FROM {entity}_file_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
    )
    WHERE trim(line_text, ' ') <> ''
    """
