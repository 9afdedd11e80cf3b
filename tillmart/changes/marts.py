"""Incremental mart maintenance from order changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillmart.changes.orders import OrderStore
from tillmart.concurrency import map_concurrently
from tillmart.functions.orders import order_cents
from tillmart.plans.marts import (
    MARTS,
    Mart,
    sum_by_keys,
    order_contributions,
    compute_subtotals,
)
from tillmart.storage.files import join_path
from tillmart.storage.generations import Generations
from tillmart.storage.scratch import discarding_intermediates, materialize

_OUTLIER_CENTS = 1e9


def reversible_contributions(orders: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Return `order_contributions` with very large or non-finite values moved from `cents` to `outlier`.

    Summing such a value would lose the other orders' cents to floating-point error, and subtracting it
    would not restore them. Totals are grouped by `outlier` instead, so outliers are counted, never summed.
    """
    is_outlier = F.abs("cents") >= _OUTLIER_CENTS
    split_columns = {
        "outlier": when(is_outlier, order_cents()),
        "cents": when(~is_outlier, col("cents")),
    }
    return order_contributions(orders, sign).withColumns(split_columns)


class RunningTotals:
    """A mart's cumulative totals after each batch, stored unrounded so rounding errors do not accumulate."""

    def __init__(self, spark: SparkSession, location: str, mart: Mart):
        self.mart = mart
        self.generations = Generations(
            spark, join_path(location, "totals", mart.name), keep=2
        )

    def add(self, totals: DataFrame, batch_number: int) -> None:
        """Add a batch's totals to the previous totals, grouped by key and outlier.

        Idempotent: replaying a batch number starts from the same previous totals, so nothing is double-counted.
        """
        if self.generations.latest_number(batch_number) is not None:
            reader = self.generations.spark.read.schema(totals.schema)
            totals = reader.parquet(
                self.generations.latest_folder(batch_number)
            ).unionByName(totals)
        self.generations.write(
            sum_by_keys(totals, *self.mart.keys, "outlier").filter(
                col("order_rows") != 0
            ),
            batch_number,
        )

    def rows(self) -> DataFrame:
        """Return the mart's rows as of the latest batch."""
        cents = coalesce(col("outlier") * col("value_rows"), "cents")
        return self.mart.rows(
            sum_by_keys(
                self.generations.latest().withColumn("cents", cents), *self.mart.keys
            )
        )


class IncrementalMarts:
    """Maintains the three marts and their source orders under one location.

    Retracting an order's previous contribution joins to the same customers and products used to add
    it, so both dimension tables must remain unchanged. If either changes, rebuild from scratch.
    """

    def __init__(self, location: str, customers: DataFrame, products: DataFrame):
        self.spark = customers.sparkSession
        self.location = location
        self.orders = OrderStore(self.spark, join_path(location, "orders"))
        self._dimensions = {"customers": customers, "products": products}
        self._totals = [RunningTotals(self.spark, location, mart) for mart in MARTS]

    def create(self, orders: DataFrame) -> None:
        """Store the initial orders and build their marts, preserving any data from a previous run."""
        self.orders.create(orders)
        self._catch_up()

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of order changes and update the marts. Replaying a batch has no effect."""
        if self._lagging():
            self._catch_up()
        self.orders.merge(updates)
        self._catch_up()

    def read(self) -> dict[Mart, DataFrame]:
        """Return the three mart tables, keyed by mart."""
        return {mart: self.spark.table(mart.table) for mart in MARTS}

    def _lagging(self) -> list[RunningTotals]:
        return [
            totals
            for totals in self._totals
            if totals.generations.latest_number() != self.orders.last_write()
        ]

    def _catch_up(self) -> None:
        """Apply the latest merge to any lagging totals. This also completes an interrupted run."""
        lagging = self._lagging()
        batch_number = self.orders.last_write()
        with discarding_intermediates(self.spark):
            deltas = reversible_contributions(
                self.orders.last_difference(), col("sign")
            )
            subtotals = (
                materialize(compute_subtotals(deltas, "outlier")) if lagging else None
            )

            def update_mart(totals: RunningTotals) -> None:
                mart = totals.mart
                if totals in lagging:
                    totals.add(
                        mart.totals(mart.pick(subtotals), self._dimensions, "outlier"),
                        batch_number,
                    )
                mart.replace(totals.rows(), self.location)

            map_concurrently(self.spark, update_mart, self._totals)
