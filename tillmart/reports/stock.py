"""Revenue lost to stockouts. Stock counts and orders are pre-aggregated by product and day to bound window sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lead,
    max_by,
    when,
    zeroifnull,
)

from tillmart.functions.orders import filter_completed, order_value


def find_stockouts(
    stock: DataFrame, orders: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Find each product's stockout periods and estimate the revenue lost in each.

    A day is out of stock if its minimum stock count is at most 0, and in stock otherwise. Days without a
    count do not end a stockout. `usual_revenue` is the mean over the last `baseline_days` in-stock days before
    the stockout, using completed orders with a positive quantity and price. It is null if there are no such days.
    """
    daily_stock = (
        stock.dropna(subset=["product_id", "stock_date", "on_hand"])
        .groupBy("product_id", col("stock_date").alias("day"))
        .agg((F.min("on_hand") > 0).alias("is_stocked"))
    )
    daily_revenue = (
        filter_completed(orders, "product_id", "order_date")
        .filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id", col("order_date").alias("day"))
        .agg(F.sum(order_value()).alias("revenue"))
    )
    day_window = Window.partitionBy("product_id").orderBy("day")
    # The running count of in-stock days is constant during a stockout, so it is both the group key and the range key.
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy("stocked_days")
        .rangeBetween(1 - baseline_days, 0)
    )
    return (
        daily_stock.join(daily_revenue, ["product_id", "day"], "left")
        .withColumns(
            {
                "stocked_days": count_if("is_stocked").over(day_window),
                "next_day": lead("day").over(day_window),
            }
        )
        .withColumn(
            "usual",
            avg(when(col("is_stocked"), zeroifnull("revenue"))).over(baseline_window),
        )
        .filter(~col("is_stocked"))
        .groupBy("product_id", "stocked_days")
        .agg(
            F.min("day").alias("first_empty"),
            count("*").alias("empty_days"),
            max_by("next_day", "day").alias("restocked_on"),
            F.max("usual").alias("usual_revenue"),
            (F.max("usual") * count("*")).alias("lost_revenue"),
        )
        .drop("stocked_days")
    )
