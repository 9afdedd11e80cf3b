"""Revenue trend reports for completed orders.

All window functions run over daily or monthly aggregates, so partition sizes are bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillmart.functions import money
from tillmart.functions.dates import month_label, month_number, month_start
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.operators.dimensions import weighted, with_category, with_region
from tillmart.operators.periods import with_previous_month
from tillmart.operators.ranking import top_per_group
from tillmart.storage.scratch import materialize

BASELINE_WEEKS = 8


def compute_month_over_month_revenue(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue and its change from the previous calendar month."""
    monthly = (
        filter_completed(orders, "order_date")
        .groupBy(month_start().alias("month"))
        .agg(
            count("order_id").alias("total_orders"),
            money.whole_cents(money.total(order_cents())).alias("cents"),
        )
    )
    change_cents = col("cents") - col("previous_cents")
    return (
        with_previous_month(monthly, [], ["total_orders", "cents"])
        .filter("present")
        .select(
            month_label().alias("month"),
            "total_orders",
            money.to_dollars("cents").alias("total_revenue"),
            money.to_dollars("previous_cents").alias("previous_revenue"),
            money.to_dollars(change_cents).alias("revenue_change"),
            try_divide(change_cents, col("previous_cents")).alias("growth_rate"),
        )
    )


def compute_year_to_date_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each region's monthly revenue, year-to-date total and year-over-year growth."""
    monthly = (
        with_region(filter_completed(orders, "order_date"), customers)
        .groupBy("region", month_start().alias("month"))
        .agg(
            money.whole_cents(money.total_or_zero(weighted(order_cents()))).alias(
                "cents"
            )
        )
    )
    ytd_window = Window.partitionBy("region", year("month")).orderBy("month")
    prior_year_window = (
        Window.partitionBy("region")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    return monthly.withColumn("prior", F.max("cents").over(prior_year_window)).select(
        "region",
        month_label().alias("month"),
        money.to_dollars("cents").alias("revenue"),
        money.to_dollars(F.sum("cents").over(ytd_window)).alias("ytd_revenue"),
        money.to_dollars("prior").alias("prior_year_revenue"),
        try_divide(col("cents") - col("prior"), col("prior")).alias("yoy_growth"),
    )


def compute_rolling_product_revenue(
    orders: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily revenue and rolling calendar-day totals for each product and day with orders."""
    daily = (
        filter_completed(orders, "product_id", "order_date")
        .groupBy("product_id", "order_date")
        .agg(
            count("*").alias("order_rows"),
            money.total_or_zero(order_cents()).alias("cents"),
        )
        .withColumn("day", unix_date("order_date"))
    )
    day_window = Window.partitionBy("product_id").orderBy("day")
    rolling_cols = [
        money.to_dollars(
            money.total("cents", over=day_window.rangeBetween(1 - n, 0))
        ).alias(f"revenue_{n}d")
        for n in window_days
    ]
    return daily.select(
        "product_id",
        "order_date",
        "order_rows",
        money.to_dollars("cents").alias("revenue"),
        *rolling_cols,
    )


def compute_daily_region_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue in whole `cents` for each region and day with completed orders."""
    return (
        with_region(filter_completed(orders, "order_date"), customers)
        .groupBy("region", "order_date")
        .agg(
            money.whole_cents(money.total_or_zero(weighted(order_cents()))).alias(
                "cents"
            )
        )
    )


def detect_revenue_anomalies(
    orders: DataFrame, customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find days on which a region's revenue is more than twice or less than half its weekday baseline.

    The baseline is the median for that weekday over the previous eight weeks, counting days without
    orders as 0. Each day's revenue is exploded onto the same weekday of the next eight weeks, so an
    outage is detected even though that day has no input row.
    """
    date_filter = col("order_date").between(
        first_day - timedelta(weeks=BASELINE_WEEKS), last_day
    )
    is_current_week = col("weeks_later") == 0
    daily = (
        compute_daily_region_revenue(orders.filter(date_filter), customers)
        .withColumn("weeks_later", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .withColumn("order_date", date_add("order_date", 7 * col("weeks_later")))
        .filter(col("order_date").between(first_day, last_day))
        .groupBy("region", "order_date")
        .agg(
            F.sum(when(is_current_week, col("cents")).otherwise(0.0)).alias("cents"),
            collect_list(when(~is_current_week, col("cents"))).alias("earlier"),
        )
    )
    sorted_history = sort_array(
        concat("earlier", array_repeat(lit(0.0), BASELINE_WEEKS - size("earlier")))
    )
    cents, baseline = col("cents"), col("usual")
    return (
        daily.withColumn(
            "usual",
            (
                sorted_history[BASELINE_WEEKS // 2 - 1]
                + sorted_history[BASELINE_WEEKS // 2]
            )
            / 2,
        )
        .withColumn(
            "direction",
            when(cents > 2 * baseline, "high").when(2 * cents < baseline, "low"),
        )
        .filter((baseline > 0) & col("direction").isNotNull())
        .select(
            "region",
            "order_date",
            money.to_dollars(cents).alias("revenue"),
            (baseline / 100).alias("baseline"),
            "direction",
        )
    )


def get_top_movers(
    orders: DataFrame, customers: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each month's `top_n` region and category segments by absolute month-over-month revenue change."""
    monthly = (
        with_category(
            with_region(filter_completed(orders, "order_date"), customers), products
        )
        .groupBy("region", "category", month_start().alias("month"))
        .agg(
            money.whole_cents(money.total_or_zero(weighted(order_cents()))).alias(
                "cents"
            )
        )
    )
    segments = materialize(
        with_previous_month(monthly, ["region", "category"], ["cents"])
    )
    month_coverage = segments.groupBy("month").agg(
        (F.max("present") & F.max("previous_present")).alias("both")
    )
    current = zeroifnull("cents")
    previous = zeroifnull("previous_cents")
    top_movers = top_per_group(
        segments,
        ["month"],
        [F.abs(current - previous).desc(), "region", "category"],
        top_n,
    )
    return top_movers.join(month_coverage.filter("both"), "month", "left_semi").select(
        month_label().alias("month"),
        "place",
        "region",
        "category",
        money.to_dollars(current).alias("revenue"),
        money.to_dollars(previous).alias("previous_revenue"),
        money.to_dollars(current - previous).alias("revenue_change"),
    )


def compute_price_volume_effects(orders: DataFrame) -> DataFrame:
    """Decompose each product's month-over-month revenue change into a volume effect and a residual price effect.

    The volume effect is the change in units times the previous month's average price. It uses integer
    arithmetic because its numerator exceeds double precision long before revenue does.
    """
    monthly = (
        filter_completed(orders, "product_id", "order_date", "unit_price")
        .filter(col("quantity") > 0)
        .groupBy("product_id", month_start().alias("month"))
        .agg(
            F.sum("quantity").alias("units"),
            money.whole_cents(money.total(order_cents())).alias("cents"),
        )
    )
    divisor = col("previous_units")
    numerator = (col("units") - divisor).cast("decimal(18,0)") * col(
        "previous_cents"
    ).try_cast("decimal(19,0)")
    remainder = numerator % divisor
    volume_effect = call_function("div", numerator, divisor) + call_function(
        "div", 2 * remainder, divisor
    )
    return (
        with_previous_month(monthly, ["product_id"], ["units", "cents"])
        .filter(col("present") & col("previous_present"))
        .select(
            "product_id",
            month_label().alias("month"),
            "units",
            "previous_units",
            money.to_dollars("cents").alias("revenue"),
            money.to_dollars("previous_cents").alias("previous_revenue"),
            money.to_dollars(volume_effect).alias("volume_effect"),
            money.to_dollars(
                col("cents") - col("previous_cents") - volume_effect
            ).alias("price_effect"),
        )
    )
