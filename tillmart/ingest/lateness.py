"""Measure late-arriving orders and their impact on previously reported months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, when, zeroifnull

from tillmart.functions import money
from tillmart.functions.dates import day_band, month_label, month_start, utc_date
from tillmart.functions.orders import filter_completed, order_cents


def compute_arrival_delays(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders and revenue by month and delay band (days from `order_date` to `landed_at`)."""
    delay_band = day_band(
        datediff(utc_date("landed_at"), "order_date"),
        negative="early",
        limits=(1, 7, 30),
    )
    return (
        filter_completed(orders)
        .groupBy(month_start().alias("month"), delay_band.alias("delay_band"))
        .agg(
            count("*").alias("order_rows"),
            money.to_dollars(money.total(order_cents())).alias("revenue"),
        )
        .withColumn("month", month_label())
    )


def find_restated_months(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the months in `new_mart` that are new or whose order count or revenue differs from `old_mart`."""
    old = old_mart.select(
        col("month").alias("old_month"),
        col("total_orders").alias("old_orders"),
        col("total_revenue").alias("old_revenue"),
    )
    new = new_mart.withColumnsRenamed(
        {"total_orders": "new_orders", "total_revenue": "new_revenue"}
    )
    is_unchanged = col("old_orders").eqNullSafe(col("new_orders")) & col(
        "old_revenue"
    ).eqNullSafe(col("new_revenue"))
    new_cents, old_cents = (
        money.to_cents(zeroifnull(name)) for name in ("new_revenue", "old_revenue")
    )
    return (
        new.join(old, col("month").eqNullSafe(col("old_month")), "left")
        .filter(~is_unchanged)
        .select(
            "month",
            when(col("old_orders").isNull(), "added")
            .otherwise("restated")
            .alias("change_kind"),
            "old_orders",
            "new_orders",
            "old_revenue",
            "new_revenue",
            money.to_dollars(new_cents - old_cents).alias("revenue_change"),
        )
    )
