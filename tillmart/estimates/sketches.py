"""Approximate aggregates from fixed-size sketches, built independently per task and then merged."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tillmart.functions.dates import month_label, month_start
from tillmart.functions.orders import filter_completed, order_value
from tillmart.operators.columns import aggregate_per_column

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.1%.
_REGISTER_BITS = 13


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because it supports few types and ignores empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def build_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the completed order row count and a mergeable sketch of buyers per product and month."""
    return (
        filter_completed(orders, "customer_id", "product_id", "order_date")
        .groupBy("product_id", month_start().alias("month"))
        .agg(
            count("*").alias("order_rows"),
            _distinct_sketch("customer_id").alias("buyers"),
        )
        .withColumn("month", month_label())
    )


def estimate_buyer_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of product and month. Rolled-up keys are null in the total rows."""
    return sketches.cube("product_id", "month").agg(
        F.sum("order_rows").alias("order_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def monthly_value_quantiles(orders: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of completed order value, to within `rank_error`."""
    quantiles = percentile_approx(
        order_value(), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        filter_completed(orders, "quantity", "unit_price")
        .groupBy(month_start().alias("month"))
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            month_label().alias("month"),
            "value_count",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return the values of each string column that occur in at least `min_share` of the rows.

    A frequent-items sketch yields at most 2/`min_share` candidates per column, with no false negatives.
    A second scan counts only those candidates, so other ids are never counted or shuffled.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    key_structs = [
        struct(
            lit(name).alias("key_column"),
            when(
                col(name).isin([value for value in values if value is not None]),
                col(name),
            ).alias("key_value"),
        )
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(inline(array(*key_structs)))
        .filter(col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .filter(col("approx_rows") / col("total_rows") >= min_share)
    )


def approx_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and approximate distinct counts for every column. Only sketches are shuffled."""

    def build_metrics(column: str) -> dict[str, Column]:
        approx_distinct = hll_sketch_estimate(_distinct_sketch(column))
        return {
            "null_count": count_if(col(column).isNull()),
            "approx_distinct": approx_distinct,
        }

    profiles = (
        aggregate_per_column(name, table, build_metrics)
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles).drop("column_position", "data_type")
