"""Customer conversion and retention reports.

Orders are first aggregated per customer by day or month, so even the largest customer's history
is bounded by the number of calendar periods.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    get,
    inline,
    lag,
    least,
    lit,
    product,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    unix_date,
    when,
)

from tillmart.functions import money
from tillmart.functions.dates import in_period, month_label, month_number, month_start
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.operators.dimensions import deduplicate_by_key
from tillmart.storage.scratch import materialize


def _get_signups(customers: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        customers.filter(col("signup_date").isNotNull()), "customer_id", "signup_date"
    )


def _aggregate_monthly_purchases(orders: DataFrame) -> DataFrame:
    return (
        filter_completed(orders, "customer_id", "order_date")
        .groupBy("customer_id", month_start().alias("month"))
        .agg(
            count("*").alias("order_rows"),
            money.total_or_zero(order_cents()).alias("cents"),
        )
    )


def _collect_purchase_dates(orders: DataFrame) -> DataFrame:
    completed_orders = filter_completed(orders, "customer_id", "order_date")
    return completed_orders.groupBy("customer_id").agg(
        sort_array(collect_set("order_date")).alias("days")
    )


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that purchases in each month from signup onward."""
    customer_cohorts = _get_signups(customers).select(
        "customer_id", month_start("signup_date").alias("cohort")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    return (
        _aggregate_monthly_purchases(orders)
        .join(customer_cohorts, "customer_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            money.to_dollars(money.total("cents")).alias("revenue"),
        )
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort_month"),
            (month_number("month") - month_number("cohort")).alias("months_since"),
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def classify_monthly_buyers(orders: DataFrame) -> DataFrame:
    """Segment each month's buyers into new, retained from the previous month, or won back after inactivity."""
    previous_active_month = lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    buyer_type = (
        when(previous_active_month.isNull(), "new")
        .when(add_months(previous_active_month, 1) == col("month"), "retained")
        .otherwise("won_back")
    )
    return (
        _aggregate_monthly_purchases(orders)
        .withColumn("buyer_type", buyer_type)
        .groupBy("month", "buyer_type")
        .agg(
            count("*").alias("buyers"),
            F.sum("order_rows").alias("order_rows"),
            money.to_dollars(money.total("cents")).alias("revenue"),
        )
        .withColumn("month", month_label())
    )


def compute_purchase_intervals(orders: DataFrame, report_date: date) -> DataFrame:
    """Compute days between purchases per buyer, flagging those inactive for over twice their mean gap as overdue."""
    purchase_dates = col("days")
    gap_count = size(purchase_dates) - 1
    span_days = datediff(array_max(purchase_dates), array_min(purchase_dates))
    days_since_last = datediff(lit(report_date), array_max(purchase_dates))
    gap_days = transform(
        purchase_dates, lambda day, index: datediff(day, get(purchase_dates, index - 1))
    )
    return _collect_purchase_dates(
        orders.filter(col("order_date") < report_date)
    ).select(
        "customer_id",
        size(purchase_dates).cast("long").alias("purchase_days"),
        try_divide(span_days, gap_count).alias("mean_gap_days"),
        array_max(gap_days).alias("max_gap_days"),
        days_since_last.alias("days_since_last"),
        when(
            gap_count > 0, days_since_last.cast("long") * gap_count > 2 * span_days
        ).alias("overdue"),
    )


def compute_signup_conversion(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the conversion rate and mean days to first completed order for each signup month."""
    first_order_date = array_min(
        F.filter("days", lambda day: day >= col("signup_date"))
    )
    return (
        _get_signups(customers)
        .join(_collect_purchase_dates(orders), "customer_id", "left")
        .select(
            month_start("signup_date").alias("signup_month"),
            datediff(first_order_date, "signup_date").alias("wait"),
        )
        .groupBy("signup_month")
        .agg(
            count("*").alias("signups"),
            count("wait").alias("converted"),
            count_if(col("wait") <= 30).alias("converted_30d"),
            (count("wait") / count("*")).alias("conversion_rate"),
            avg("wait").alias("mean_days_to_convert"),
        )
        .withColumn("signup_month", month_label("signup_month"))
    )


def count_active_buyers(
    orders: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    window_days: tuple[int, ...] = (1, 7, 28),
) -> DataFrame:
    """Compute exact distinct buyer counts over trailing calendar-day windows for every day of the period.

    The period defaults to the range from the first purchase to the last.

    To avoid double counting, a buyer is represented only by their latest purchase, which is valid until
    their next one. Purchases are pre-aggregated by date and validity duration before being exploded into days.
    """
    max_window_days = max(window_days)
    date_filter = in_period(
        "order_date",
        first_day and first_day - timedelta(days=max_window_days - 1),
        last_day,
    )
    dates = col("days")
    purchase_intervals = arrays_zip(
        dates.alias("day"), F.slice(dates, 2, size(dates)).alias("next_day")
    )
    interval_counts = materialize(
        _collect_purchase_dates(orders.filter(date_filter))
        .select(inline(purchase_intervals))
        .groupBy(
            "day",
            least(datediff("next_day", "day"), lit(max_window_days)).alias("holds_for"),
        )
        .count()
    )
    active_buyers = (
        interval_counts.withColumn(
            "age", explode(sequence(lit(0), col("holds_for") - 1))
        )
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            *(
                F.sum(when(col("age") < n, col("count"))).alias(f"buyers_{n}d")
                for n in window_days
            )
        )
    )
    start = coalesce(lit(first_day), F.min("day"))
    end = coalesce(lit(last_day), F.max("day"))
    epoch_days = interval_counts.agg(
        when(start <= end, sequence(unix_date(start), unix_date(end))).alias("numbers")
    )
    date_spine = epoch_days.select(
        explode(transform("numbers", lambda day: date_from_unix_date(day))).alias("day")
    )
    return date_spine.join(active_buyers, "day", "left").fillna(0)


def compute_second_purchase_curves(orders: DataFrame, report_date: date) -> DataFrame:
    """Compute the cumulative repeat purchase rate by elapsed days for each monthly first-purchase cohort.

    Uses the Kaplan-Meier estimator: buyers without a second purchase are right-censored at the report
    date and counted in `still_waiting`, so the rates of recent cohorts are not biased downward.
    """
    first_purchase = get("days", 0)
    second_purchase = get("days", 1)
    event_counts = (
        _collect_purchase_dates(orders.filter(col("order_date") < report_date))
        .select(first_purchase.alias("first"), second_purchase.alias("second"))
        .groupBy(
            month_start("first").alias("cohort"),
            datediff(coalesce("second", lit(report_date)), "first").alias("days"),
        )
        .agg(count("second").alias("returned"), count("*").alias("leaving"))
    )
    cohort_window = Window.partitionBy("cohort")
    survival_probability = product(1 - col("returned") / col("observed")).over(
        cohort_window.orderBy("days")
    )
    return event_counts.withColumn(
        "observed", F.sum("leaving").over(cohort_window.orderBy(desc("days")))
    ).select(
        month_label("cohort").alias("cohort_month"),
        "days",
        "observed",
        "returned",
        (col("leaving") - col("returned")).alias("still_waiting"),
        (1 - survival_probability).alias("returned_share"),
    )
