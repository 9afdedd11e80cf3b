"""Joins between orders and the customer and product dimensions.

Dimension keys are not guaranteed unique upstream, so an order counts once per matching dimension
row. Duplicate dimension rows are collapsed into one row with a count, so they multiply a `weight`
instead of fanning out the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillmart.operators.skew import lookup_join


def distinct_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a key."""
    return dimension.select(key).filter(col(key).isNotNull()).distinct()


def deduplicate_by_key(dimension: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per non-null key, with the minimum non-null value of each attribute."""
    non_null = dimension.filter(col(key).isNotNull())
    return non_null.groupBy(key).agg(*(F.min(name).alias(name) for name in attributes))


def count_dimension_rows(dimension: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per non-null key and attribute combination, with its row count in `listings`."""
    non_null = dimension.filter(col(key).isNotNull())
    return non_null.groupBy(key, *attributes).agg(count("*").alias("listings"))


def _join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, attribute: str
) -> DataFrame:
    weight = (
        col("weight") * col("listings") if "weight" in df.columns else col("listings")
    )
    joined = lookup_join(df, count_dimension_rows(dimension, key, attribute), key)
    return joined.withColumn("weight", weight).drop("listings")


def with_region(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `region` and `weight`, dropping rows with a null or unmatched `customer_id`."""
    return _join_dimension(df, customers, "customer_id", "region")


def region_weights(customers: DataFrame) -> DataFrame:
    """Return each customer's `region` and `weight`, for a plain join with rows already aggregated by customer."""
    return count_dimension_rows(customers, "customer_id", "region").withColumnRenamed(
        "listings", "weight"
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `category` and `weight`, dropping rows with a null or unmatched `product_id`."""
    return _join_dimension(df, products, "product_id", "category")


def weighted(amount: Column | str) -> Column:
    """Multiply an amount by its row's `weight`."""
    return (col(amount) if isinstance(amount, str) else amount) * col("weight")
