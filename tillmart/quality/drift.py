"""Distribution drift detection for orders. Drift can indicate a broken upstream system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from tillmart.functions.dates import month_label, month_start
from tillmart.operators.periods import with_previous_month
from tillmart.operators.skew import materialize_for_stats
from tillmart.storage.scratch import materialize


def monthly_drift(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the drift in each column's value distribution between consecutive calendar months.

    `shifted_share` is the total variation distance: the fraction of rows that would have to change
    value for the two distributions to match. `largest_mover` is the value (including null) whose
    share changed most, and `mover_change` is that change. Ties resolve to the smallest value.
    """
    counts = materialize(
        orders.filter(col("order_date").isNotNull())
        .select(
            month_start().alias("month"),
            *(col(name).cast("string") for name in columns)
        )
        .unpivot("month", list(columns), "column_name", "value")
        .groupBy("month", "column_name", "value")
        .count()
    )
    totals = materialize_for_stats(
        counts.groupBy("month", "column_name").agg(F.sum("count").alias("order_rows"))
    )
    shares = counts.join(totals, ["month", "column_name"]).withColumn(
        "share", col("count") / col("order_rows")
    )
    share_delta = zeroifnull("share") - zeroifnull("previous_share")
    largest_mover = F.min(
        struct(-F.abs(share_delta), "value", share_delta.alias("change"))
    )
    return (
        with_previous_month(shares, ["column_name", "value"], ["share", "count"])
        .groupBy("month", "column_name")
        .agg(
            F.sum("count").alias("order_rows"),
            F.sum("previous_count").alias("previous_rows"),
            (F.sum(F.abs(share_delta)) / 2).alias("shifted_share"),
            largest_mover["value"].alias("largest_mover"),
            largest_mover["change"].alias("mover_change"),
        )
        .dropna(subset=["order_rows", "previous_rows"])
        .withColumn("month", month_label())
    )
