"""Churn and revenue predictions for each buyer over the next 90 days.

Both models train on a snapshot taken 90 days before the cutoff, so its labels are fully observed.
Nothing dated on or after the cutoff leaks into a feature or a training label.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    ln,
    log1p,
    nanvl,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillmart.functions import money
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.models import logistic
from tillmart.models.evaluation import area_under_roc, compare_to_baseline
from tillmart.models.training import clamp, with_prior
from tillmart.storage.scratch import materialize

HORIZON_DAYS = 90
_DAYS_PER_YEAR = 365
# Smooth purchase rates with a prior of one purchase in this many days, to stabilise short histories.
_PRIOR_DAYS = 30
# Number of purchase days at which a buyer's own spend per purchase day gets the same weight as the global mean.
_MIN_DAYS_FOR_BUYER_VALUE = 5
# A day's revenue is an outlier if it exceeds both this quantile of buyers' peaks and this multiple of the buyer's usual day.
_OUTLIER_QUANTILE = 0.999
_MAX_PEAK_RATIO = 10


@dataclass(frozen=True)
class BuyerSnapshots:
    """Purchase history and 90-day outcomes per buyer, as of the cutoff and as of one horizon before it."""

    current: DataFrame
    earlier: DataFrame


def build_buyer_snapshots(orders: DataFrame, cutoff: date) -> BuyerSnapshots:
    """Build both snapshots in a single pass over the orders."""
    age = col("age")

    def in_lookback(days: int, column: str) -> Column:
        return when(age.between(1, days), col(column))

    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    snapshots = materialize(
        filter_completed(orders, "customer_id", "order_date")
        .groupBy("customer_id", "order_date")
        .agg(money.total_or_zero(order_cents()).alias("cents"))
        .withColumn("days_back", explode(lit([0, HORIZON_DAYS])))
        .withColumn("age", datediff(lit(cutoff), "order_date") - col("days_back"))
        .groupBy("customer_id", "days_back")
        .agg(
            F.min(when(age > 0, age)).alias("recency_days"),
            least(F.max(age), lit(_DAYS_PER_YEAR)).alias("tenure_days"),
            count(in_lookback(30, "age")).alias("month_days"),
            count(in_lookback(HORIZON_DAYS, "age")).alias("horizon_days"),
            count(in_lookback(_DAYS_PER_YEAR, "age")).alias("year_days"),
            money.to_dollars(F.max(in_lookback(_DAYS_PER_YEAR, "cents"))).alias(
                "year_peak"
            ),
            money.to_dollars(
                money.total_or_zero(in_lookback(_DAYS_PER_YEAR, "cents"))
            ).alias("year_revenue"),
            money.to_dollars(
                money.total_or_zero(in_lookback(HORIZON_DAYS, "cents"))
            ).alias("past_revenue"),
            money.to_dollars(money.total_or_zero(when(in_horizon, col("cents")))).alias(
                "actual_revenue"
            ),
            money.to_dollars(F.max(when(in_horizon, col("cents")))).alias(
                "actual_peak"
            ),
            count_if(in_horizon).alias("actual_days"),
        )
        .withColumn("churned", col("actual_days") == 0)
        .filter(col("recency_days").isNotNull())
    )
    return BuyerSnapshots(
        snapshots.filter(col("days_back") == 0),
        snapshots.filter(col("days_back") == HORIZON_DAYS),
    )


def _features() -> dict[str, Column]:
    recency = least("recency_days", lit(_DAYS_PER_YEAR))
    tenure = col("tenure_days")
    purchases = col("year_days") + 1
    missed_purchases = recency * purchases / (tenure - recency + _PRIOR_DAYS)
    return {
        "log_recency": log1p(recency),
        "log_tenure": log1p(tenure),
        "log_daily_rate": ln(purchases / (tenure + _PRIOR_DAYS)),
        "log_month_days": log1p("month_days"),
        "log_horizon_days": log1p("horizon_days"),
        "log_missed_purchases": log1p(missed_purchases),
        "missed_purchases": clamp(missed_purchases, 0, 10),
    }


def train_churn_model(snapshots: BuyerSnapshots, model_path: str) -> None:
    """Fit a logistic regression on the earlier snapshot and save it."""
    features = _features()
    logistic.train(
        snapshots.earlier.withColumns(features | {"label": col("churned")}),
        list(features),
        [],
        model_path,
    )


def predict_churn(snapshot: DataFrame, model_path: str) -> DataFrame:
    """Score a snapshot with the saved model, returning each buyer's churn probability and actual label."""
    probability = logistic.predict_probability(snapshot.sparkSession, model_path).alias(
        "churn_probability"
    )
    return snapshot.withColumns(_features()).select(
        "customer_id", "recency_days", probability, "churned"
    )


def evaluate_churn(predictions: DataFrame) -> DataFrame:
    """Compare ROC AUC with a recency baseline, and mean squared error with the best constant prediction."""
    probability = col("churn_probability")
    label = col("churned").cast("double")
    errors = compare_to_baseline(
        predictions,
        mean_squared_error=(avg((label - probability) ** 2), var_pop(label)),
    )
    return area_under_roc(
        predictions, col("churned"), probability, col("recency_days")
    ).union(errors)


def _clamped_amount(column: str) -> Column:
    return clamp(nanvl(column, lit(0.0)), 0, 1e18)


def _capped_revenue(period: str, peak_threshold: float) -> Column:
    """Return revenue for the past 'year' or the 'actual' horizon, capping the peak day if it is an outlier."""
    peak = _clamped_amount(f"{period}_peak")
    non_peak_revenue = _clamped_amount(f"{period}_revenue") - peak
    buyer_cap = _MAX_PEAK_RATIO * try_divide(
        non_peak_revenue, col(f"{period}_days") - 1
    )
    return greatest(
        non_peak_revenue + least(peak, greatest(buyer_cap, lit(peak_threshold))),
        lit(0.0),
    )


def _run_rate(snapshot: DataFrame, revenue: Column) -> Column:
    """Project each buyer's trailing-year `revenue` over the horizon as a smoothed run rate."""
    days = col("year_days")
    global_mean = snapshot.agg(avg(try_divide(revenue, days))).first()[0] or 0.0
    smoothed_mean = (revenue + _MIN_DAYS_FOR_BUYER_VALUE * global_mean) / (
        days + _MIN_DAYS_FOR_BUYER_VALUE
    )
    return (
        smoothed_mean * (days + 1) * HORIZON_DAYS / (col("tenure_days") + _PRIOR_DAYS)
    )


def predict_revenue(snapshots: BuyerSnapshots) -> DataFrame:
    """Predict each buyer's revenue as their run rate times a factor from a Poisson regression.

    Buyers are weighted by the square root of their run rate, so large ones matter more but none dominates.
    """
    peak_threshold = (
        snapshots.current.agg(
            percentile_approx(_clamped_amount("year_peak"), _OUTLIER_QUANTILE)
        ).first()[0]
        or 0.0
    )
    run_rate = _run_rate(snapshots.current, _capped_revenue("year", peak_threshold))
    actual_ratio = clamp(
        try_divide(_capped_revenue("actual", peak_threshold), run_rate), 0, 100
    )
    features = array_to_vector(array(*_features().values()))
    examples = with_prior(
        snapshots.earlier.withColumns(
            {"label": actual_ratio, "weight": sqrt(run_rate)}
        ),
        labels=(1.0,),
    )
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-3, maxIter=8, tol=1e-2
    )
    model = estimator.fit(examples.withColumn("features", features))
    predictions = model.transform(snapshots.current.withColumn("features", features))
    revenue = clamp(col("prediction"), 0, 10) * run_rate
    return predictions.select(
        "customer_id",
        "past_revenue",
        revenue.alias("predicted_revenue"),
        "actual_revenue",
    )


def evaluate_outlook(outlook: DataFrame) -> DataFrame:
    """Compare per-buyer and total revenue error with a naive baseline that repeats the last 90 days."""
    actual = col("actual_revenue")
    forecasts = (col("predicted_revenue"), col("past_revenue"))
    return compare_to_baseline(
        outlook,
        mean_absolute_error=tuple(
            avg(F.abs(forecast - actual)) for forecast in forecasts
        ),
        share_of_actual_total=tuple(
            try_divide(F.sum(forecast), F.sum(actual)) for forecast in forecasts
        ),
    )
