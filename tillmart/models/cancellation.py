"""Predict order cancellations with logistic regression on features available at order time."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    ln,
    log1p,
    lower,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from tillmart.functions.orders import order_value
from tillmart.models import logistic
from tillmart.models.evaluation import area_under_roc, compare_to_baseline
from tillmart.models.training import clamp
from tillmart.operators.dimensions import deduplicate_by_key
from tillmart.operators.skew import lookup_join
from tillmart.schemas import CANCELLED, COMPLETED, ORDERS_SCHEMA
from tillmart.storage.scratch import materialize

# Smoothing weight: at this many orders, a customer's cancellation rate and the global rate are weighted equally.
_MIN_ORDERS_FOR_RATE = 20
_NEW_ACCOUNT_DAYS = 30
_CATEGORICAL_FEATURES = ("region", "category")


def _is_settled() -> Column:
    return col("status").isin(COMPLETED, CANCELLED)


def _is_cancelled() -> Column:
    return col("status") == CANCELLED


@dataclass(frozen=True)
class CancellationModel:
    """A classifier trained on settled (completed or cancelled) orders dated before `cutoff`."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    cutoff: date
    location: str

    def train(self) -> None:
        """Fit and save the model, excluding each order from its own customer's counts (leave-one-out)."""
        leave_one_out = {
            "settled": col("settled") - 1,
            "cancelled": col("cancelled") - _is_cancelled().cast("long"),
        }
        features = self._features()
        examples = (
            self._described(self._history)
            .withColumns(leave_one_out)
            .withColumns(features | {"label": _is_cancelled()})
        )
        numeric_cols = [name for name in features if name not in _CATEGORICAL_FEATURES]
        logistic.train(examples, numeric_cols, _CATEGORICAL_FEATURES, self.location)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `cancel_probability` using the saved model. The status of the scored orders is not used."""
        probability = logistic.predict_probability(orders.sparkSession, self.location)
        features_df = self._described(orders).withColumns(self._features())
        return features_df.select(
            *ORDERS_SCHEMA.names, probability.alias("cancel_probability")
        )

    def quality(self, scored: DataFrame) -> DataFrame:
        """Evaluate ROC AUC against an order-value baseline, and MSE against the training cancellation rate."""
        settled = scored.filter(_is_settled())
        probability = col("cancel_probability")
        errors = (
            avg((_is_cancelled().cast("double") - pred) ** 2)
            for pred in (probability, self._share)
        )
        auc = area_under_roc(
            settled, _is_cancelled(), probability, zeroifnull(order_value())
        )
        return auc.union(compare_to_baseline(settled, mean_squared_error=tuple(errors)))

    @property
    def _history(self) -> DataFrame:
        return self.orders.filter(_is_settled() & (col("order_date") < self.cutoff))

    @cached_property
    def _accounts(self) -> DataFrame:
        """One row per customer id: region, signup date, and settled and cancelled order counts before the cutoff."""
        unique_customers = deduplicate_by_key(
            self.customers, "customer_id", "region", "signup_date"
        )
        order_counts = self._history.groupBy("customer_id").agg(
            count("*").alias("settled"), count_if(_is_cancelled()).alias("cancelled")
        )
        return materialize(unique_customers.join(order_counts, "customer_id", "full"))

    @cached_property
    def _share(self) -> float:
        cancelled, settled = self._accounts.agg(
            F.sum("cancelled"), F.sum("settled")
        ).first()
        return cancelled / settled if settled else 0.0

    def _described(self, orders: DataFrame) -> DataFrame:
        catalogue = self.products.groupBy("product_id").agg(
            F.min("category").alias("category"), F.max("unit_price").alias("list_price")
        )
        return lookup_join(
            lookup_join(orders, self._accounts, "customer_id", "left"),
            catalogue,
            "product_id",
            "left",
        )

    def _features(self) -> dict[str, Column]:
        account_age = datediff("order_date", "signup_date")
        smoothed_rate = (
            zeroifnull("cancelled") + _MIN_ORDERS_FOR_RATE * self._share
        ) / (zeroifnull("settled") + _MIN_ORDERS_FOR_RATE)
        return {
            "log_value": log1p(clamp(order_value(), 0, 1e6)),
            "lacks_value": when(order_value() > 0, 0.0).otherwise(1.0),
            "log_quantity": log1p(clamp(col("quantity"), 0, 1e3)),
            "price_ratio": clamp(
                coalesce(try_divide("unit_price", "list_price"), lit(1.0)), 0, 2
            ),
            "is_new_account": when(
                account_age.between(0, _NEW_ACCOUNT_DAYS), 1.0
            ).otherwise(0.0),
            "log_own_rate": ln(clamp(smoothed_rate, 1e-4, 1)),
            **{name: lower(trim(name)) for name in _CATEGORICAL_FEATURES},
        }
