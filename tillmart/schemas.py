"""Table schemas, catalog namespaces and the documented values of categorical columns."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS_SCHEMA = _table(
    order_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    order_date=DateType(),
    status=StringType(),
)
CUSTOMERS_SCHEMA = _table(
    customer_id=StringType(),
    name=StringType(),
    email=StringType(),
    region=StringType(),
    signup_date=DateType(),
)
PRODUCTS_SCHEMA = _table(
    product_id=StringType(),
    product_name=StringType(),
    unit_price=DoubleType(),
    category=StringType(),
)
RAW_TABLE_SCHEMAS = {
    "orders": ORDERS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}

_CDC_METADATA_SCHEMA = _table(
    update_id=LongType(), changed_at=TimestampType(), received_at=TimestampType()
)
ORDER_UPDATES_SCHEMA = StructType(_CDC_METADATA_SCHEMA.fields + ORDERS_SCHEMA.fields)
CUSTOMER_UPDATES_SCHEMA = StructType(
    _CDC_METADATA_SCHEMA.fields + CUSTOMERS_SCHEMA.fields
)

FILE_LINES_SCHEMA = _table(
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
    landed_at=TimestampType(),
)
SQL_REQUESTS_SCHEMA = _table(request_id=LongType(), sql_text=StringType())

DEPOT_ORDERS_SCHEMA = StructType(
    [*_table(order_id=LongType(), product_id=LongType()), *ORDERS_SCHEMA.fields[3:]]
)
DEPOT_STOCK_SCHEMA = _table(
    count_id=LongType(),
    product_id=LongType(),
    stock_date=DateType(),
    on_hand=IntegerType(),
)

RAW_NAMESPACE = "sales"
ANALYST_RAW_NAMESPACE = "sales_raw"
MART_NAMESPACE = "sales_processed"
PUBLISHED_NAMESPACE = "sales_published"

# Documented values of the shop's categorical columns. They are not enforced upstream.
COMPLETED, PENDING, CANCELLED = STATUSES = ("completed", "pending", "cancelled")
REGIONS = ("North", "South", "East", "West")
PRODUCT_NAMES = (
    "Laptop",
    "Monitor",
    "Keyboard",
    "Mouse",
    "Headset",
    "Webcam",
    "Desk Chair",
    "USB Hub",
)
CATEGORIES = ("Electronics",)
