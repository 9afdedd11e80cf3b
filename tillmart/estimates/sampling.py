"""Reproducible random sampling of orders and sample-based revenue estimation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
    zeroifnull,
)

from tillmart.functions.dates import month_label, month_start
from tillmart.functions.orders import filter_completed, order_value

_RANDOM_BITS = 53


def draw_sample(parquet_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table independently with probability `fraction`, and add its `weight`.

    Selection hashes the seed with the row's file name, index and values. Unlike `DataFrame.sample`, it
    does not depend on how the input files are split. Duplicate rows are still sampled independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the probability must be above 0 and at most 1, not {fraction}"
        )
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", *parquet_df.columns
    )
    uniform = shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS
    return parquet_df.filter(uniform < fraction).withColumn("weight", lit(1 / fraction))


def estimate_monthly_revenue(sample: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the Horvitz-Thompson estimate of each month's completed revenue, with its standard error.

    Only date and status are read from `orders`, to list every month with its exact row count.
    """
    value = zeroifnull(order_value())
    weight = col("weight")
    sampled_sales = filter_completed(sample).select(
        "order_date", "weight", value.alias("value")
    )
    return (
        filter_completed(orders)
        .select("order_date")
        .unionByName(sampled_sales, allowMissingColumns=True)
        .groupBy(month_start().alias("month"))
        .agg(
            count_if(weight.isNull()).alias("completed_rows"),
            count(weight).alias("sampled_rows"),
            zeroifnull(F.sum(weight * col("value"))).alias("estimated_revenue"),
            sqrt(zeroifnull(F.sum(weight * (weight - 1) * col("value") ** 2))).alias(
                "standard_error"
            ),
        )
        .withColumn("month", month_label())
    )
