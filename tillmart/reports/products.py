"""Product reports: demand classification, price history and sales gaps.

Orders are pre-aggregated by product and day or week, so the date range bounds each window partition's size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    sqrt,
    struct,
    trunc,
    when,
)

from tillmart.functions import money
from tillmart.functions.dates import in_period
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.ranking import pareto_tiers
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize


def classify_demand(
    orders: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Classify products by revenue and weekly demand variability (ABC-XYZ analysis) for inventory planning.

    `variation` is the coefficient of variation of a product's units per calendar week, counting weeks
    without sales as 0. Weeks are weighted by shop-wide order count, so closures, partial weeks and
    outlier dates do not inflate it. Demand is 'steady' up to 0.5, 'variable' up to 1 and 'erratic'
    otherwise. Returns and products without revenue are excluded. All dated orders are included
    unless a date range is given.
    """
    weekly_sales = materialize(
        filter_completed(orders, "product_id")
        .filter(in_period("order_date", first_day, last_day) & (col("quantity") > 0))
        .groupBy("product_id", trunc("order_date", "week").alias("week"))
        .agg(
            count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            money.total(order_cents()).alias("cents"),
        )
    )
    week_weights = materialize(
        weekly_sales.groupBy("week").agg(F.sum("rows").cast("double").alias("weight"))
    )
    weighted_units = col("weight") * col("units")
    sum_squares = F.sum(weighted_units * col("units"))
    weighted_sum = F.sum(weighted_units)
    scaled_stddev = sqrt(
        greatest(
            F.max("all_weight") * sum_squares - weighted_sum * weighted_sum, lit(0.0)
        )
    )
    product_metrics = (
        lookup_join(weekly_sales, week_weights, "week")
        .withColumn("all_weight", week_weights.agg(F.sum("weight")).scalar())
        .groupBy("product_id")
        .agg(
            money.whole_cents(money.total("cents")).alias("cents"),
            F.sum("units").alias("units_sold"),
            count("*").alias("selling_weeks"),
            (scaled_stddev / weighted_sum).alias("variation"),
        )
        .filter(col("cents") > 0)
    )
    variation = col("variation")
    return pareto_tiers(product_metrics, "product_id", "cents").select(
        "product_id",
        money.to_dollars("cents").alias("revenue"),
        "tier",
        "units_sold",
        "selling_weeks",
        "variation",
        when(variation <= 0.5, "steady")
        .when(variation <= 1, "variable")
        .otherwise("erratic")
        .alias("demand"),
    )


def build_price_history(orders: DataFrame) -> DataFrame:
    """Reconstruct each product's price history from orders, since the product catalogue has no history.

    The daily price is the most frequent positive price on completed orders, using the highest on ties.
    A period spans consecutive selling days at the same price; days without sales do not end it.
    """
    daily_prices = (
        filter_completed(orders, "product_id", "order_date")
        .filter(col("unit_price") > 0)
        .groupBy("product_id", "order_date", "unit_price")
        .agg(count("*").alias("order_rows"))
        .groupBy("product_id", "order_date")
        .agg(
            F.max(struct("order_rows", "unit_price"))["unit_price"].alias("unit_price"),
            F.sum("order_rows").alias("order_rows"),
        )
    )
    date_window = Window.partitionBy("product_id").orderBy("order_date")
    return (
        daily_prices.withColumn("previous_price", lag("unit_price").over(date_window))
        .withColumn(
            "period",
            count_if(col("unit_price") != col("previous_price")).over(date_window),
        )
        .groupBy("product_id", "period", "unit_price")
        .agg(
            min_by("previous_price", "order_date").alias("previous_price"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            count("*").alias("selling_days"),
            F.sum("order_rows").alias("order_rows"),
        )
        .drop("period")
    )


def find_sales_gaps(
    orders: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    min_expected_orders: float = 7.0,
) -> DataFrame:
    """Find possible stockouts: periods in which a product had no sales while other products sold.

    `expected_orders` is the product's share of all completed orders multiplied by the `shop_orders`
    during the gap, so a shop-wide outage does not flag any product. `resumed_on` is null if the
    product has not sold again.

    A date range selects the gaps that overlap it, as of `last_day`. Orders before `first_day` are
    still included, so a gap that began before the range is detected and measured in full.
    """
    daily_product_orders = materialize(
        filter_completed(orders, "product_id")
        .filter(in_period("order_date", None, last_day))
        .groupBy("product_id", "order_date")
        .agg(count("*").alias("order_rows"))
    )
    daily_totals = daily_product_orders.groupBy("order_date").agg(
        F.sum("order_rows").alias("that_day")
    )
    running_totals = OrderedScan(
        [], ["order_date"], running={"so_far": "that_day"}
    ).over_large_groups(daily_totals)

    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("order_date")
    total_at_gap_end = coalesce(
        lead(col("so_far") - col("that_day")).over(date_window), "all_orders"
    )
    return (
        daily_product_orders.join(materialize(running_totals), "order_date")
        .withColumn(
            "all_orders", daily_product_orders.agg(F.sum("order_rows")).scalar()
        )
        .withColumn(
            "share", F.sum("order_rows").over(product_window) / col("all_orders")
        )
        .select(
            "product_id",
            col("order_date").alias("last_sold"),
            lead("order_date").over(date_window).alias("resumed_on"),
            (total_at_gap_end - col("so_far")).alias("shop_orders"),
            ((total_at_gap_end - col("so_far")) * col("share")).alias(
                "expected_orders"
            ),
        )
        .filter(col("expected_orders") >= min_expected_orders)
        .filter(~(col("resumed_on") <= lit(first_day)).eqNullSafe(True))
    )
