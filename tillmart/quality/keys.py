"""Key uniqueness and referential integrity checks. Each check returns its violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when, zeroifnull

from tillmart.functions import money
from tillmart.functions.orders import filter_completed, is_completed, order_cents
from tillmart.operators.dimensions import distinct_keys
from tillmart.operators.duplicates import count_row_copies, split_unique_rows
from tillmart.operators.skew import lookup_join


def find_duplicate_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate and null keys; `versions` is 1 when a key's rows are all identical.

    `extra_aggs` are additional aggregates over each key's distinct rows and their `copies` counts.
    """
    return (
        count_row_copies(df)
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            *extra_aggs
        )
        .filter((col("row_count") > 1) | col(key).isNull())
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Return duplicate order ids with the number of completed rows each contributes to the marts."""
    completed_rows = F.sum(when(is_completed(), col("copies")).otherwise(0))
    _, duplicate_candidates = split_unique_rows(orders, "order_id")
    return find_duplicate_keys(
        duplicate_candidates, "order_id", completed_rows.alias("completed_rows")
    )


def find_duplicate_customer_ids(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return duplicate customer ids with the revenue that their join fan-out adds to the region mart."""
    revenue = (
        filter_completed(orders)
        .groupBy("customer_id")
        .agg(money.total(order_cents()).alias("cents"))
    )
    excess = money.to_dollars((col("row_count") - 1) * zeroifnull("cents"))
    duplicates = find_duplicate_keys(customers, "customer_id")
    return duplicates.join(revenue, "customer_id", "left").select(
        *duplicates.columns, excess.alias("excess_revenue")
    )


def find_duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Return duplicate product ids; each of an id's `descriptions` becomes a separate product mart row."""
    return find_duplicate_keys(
        products,
        "product_id",
        count_distinct(struct("product_name", "category")).alias("descriptions"),
        F.min("unit_price").alias("min_list_price"),
        F.max("unit_price").alias("max_list_price"),
    )


def find_orphan_orders(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return orders whose `key` is null ('missing') or not in the dimension ('unknown')."""
    reason = when(col(key).isNull(), "missing").otherwise("unknown")
    unmatched = lookup_join(orders, distinct_keys(dimension, key), key, "left_anti")
    return unmatched.select(*orders.columns, reason.alias("reason"))
