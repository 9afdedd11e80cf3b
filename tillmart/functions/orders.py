"""Order value expressions and filters for the orders that count as sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillmart.functions import money
from tillmart.schemas import COMPLETED


def is_completed() -> Column:
    """Return whether the status is exactly 'completed' (case- and whitespace-sensitive)."""
    return col("status") == COMPLETED


def has_order_id() -> Column:
    """Return whether the order id is non-null and non-empty. Never null."""
    return col("order_id").isNotNull() & (col("order_id") != "")


def order_value() -> Column:
    """Return quantity times unit price, in dollars, or null if either is null."""
    return col("quantity") * col("unit_price")


def order_cents() -> Column:
    """Return the order value in cents, as expected by `money.total`."""
    return col("quantity") * money.to_cents("unit_price")


def filter_completed(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return the completed orders with no nulls in `required_columns`."""
    condition = is_completed()
    for name in required_columns:
        condition &= col(name).isNotNull()
    return orders.filter(condition)
