"""Forecast daily revenue by region."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)

from tillmart.functions import money
from tillmart.models.evaluation import compare_to_baseline
from tillmart.models.training import clamp
from tillmart.reports.trends import compute_daily_region_revenue
from tillmart.storage.scratch import materialize

_MAX_FORECAST = 1e18


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def backtest(
    orders: DataFrame,
    customers: DataFrame,
    first_day: date,
    horizon_days: int = 28,
    lookback_weeks: int = 13,
) -> DataFrame:
    """Return forecast, actual and baseline revenue for `horizon_days` days starting at `first_day`.

    The forecast is a region's level times a weekday factor, both estimated over the `lookback_weeks` before
    `first_day`. Factors are pooled across regions, since a small region has too few orders to estimate them.
    Both use medians for robustness to spikes and outages. The seasonal naive baseline repeats the last week.
    """
    history_start = first_day - timedelta(weeks=lookback_weeks)
    # Older orders are only needed to establish that a region exists, so clamp them to a single date.
    clamped_orders = orders.filter(
        col("order_date") < first_day + timedelta(days=horizon_days)
    ).withColumn(
        "order_date", greatest("order_date", lit(history_start - timedelta(days=1)))
    )
    day_index = datediff("order_date", lit(history_start))
    daily_revenue = materialize(
        compute_daily_region_revenue(clamped_orders, customers)
    ).withColumn("day", day_index)
    series = map_from_entries(collect_list(struct("day", "cents"))).alias("series")

    def get_cents(day: Column) -> Column:
        return zeroifnull(try_element_at("series", day))

    def index_range(end: int) -> Column:
        return sequence(lit(0), lit(end - 1))

    def weekday_median(weekday: Column) -> Column:
        return _median(
            transform(
                index_range(lookback_weeks), lambda week: get_cents(7 * week + weekday)
            )
        )

    total_series = (
        daily_revenue.groupBy("day").agg(F.sum("cents").alias("cents")).agg(series)
    )
    factors = total_series.select(transform(index_range(7), weekday_median)).scalar()
    levels = transform(
        index_range(7 * lookback_weeks),
        lambda day: try_divide(get_cents(day), col("factors")[day % 7]),
    )
    days_ahead = col("ahead")
    return (
        daily_revenue.groupBy("region")
        .agg(series, F.min("order_date").alias("first_order"))
        .filter(col("first_order") < first_day)
        .withColumn("factors", factors)
        .withColumn("level", _median(array_compact(levels)))
        .withColumn("ahead", explode(index_range(horizon_days)))
        .select(
            "region",
            date_add(lit(first_day), days_ahead).alias("forecast_date"),
            clamp(
                money.to_dollars(col("level") * col("factors")[days_ahead % 7]),
                0,
                _MAX_FORECAST,
            ).alias("forecast_revenue"),
            money.to_dollars(get_cents(7 * lookback_weeks + days_ahead)).alias(
                "actual_revenue"
            ),
            money.to_dollars(
                get_cents(7 * (lookback_weeks - 1) + days_ahead % 7)
            ).alias("baseline_revenue"),
        )
    )


def evaluate_backtest(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of absolute errors for the forecast and the baseline."""
    errors = (
        F.sum(F.abs(col(name) - col("actual_revenue")))
        for name in ("forecast_revenue", "baseline_revenue")
    )
    return compare_to_baseline(forecasts, summed_absolute_error=tuple(errors))
