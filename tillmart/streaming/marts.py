"""Marts updated incrementally from a stream. They reuse the batch mart definitions and never drop late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, lit, stack, struct

from tillmart.changes.marts import RunningTotals, reversible_contributions
from tillmart.functions.orders import has_order_id
from tillmart.plans.marts import MONTH_MART, REGION_MART, Mart, sum_by_keys
from tillmart.storage.generations import Generations
from tillmart.streaming.base import StreamingTable, batch_time


class _StreamingMart(StreamingTable):
    def __init__(
        self, spark: SparkSession, location: str, mart: Mart, **dimensions: DataFrame
    ):
        super().__init__(spark, location)
        self._mart = mart
        self._dimensions = dimensions
        self._totals = RunningTotals(spark, location, mart)
        self._table = Generations(spark, self._folder(mart.name), keep=2)

    def read(self) -> DataFrame:
        return self._table.latest()

    def _add(self, orders_df: DataFrame, sign: Column | int, batch_number: int) -> None:
        grain_totals_df = sum_by_keys(
            reversible_contributions(orders_df, sign), self._mart.grain, "outlier"
        )
        self._totals.add(
            self._mart.totals(grain_totals_df, self._dimensions, "outlier"),
            batch_number,
        )
        self._table.write(self._totals.rows(), batch_number)


class StreamingRegionMart(_StreamingMart):
    """Maintains the region mart from a stream of orders and a static customer table.

    Each micro-batch is pre-aggregated by customer before the join, which a stream-static join could not do.
    """

    def __init__(self, spark: SparkSession, location: str, customers: DataFrame):
        super().__init__(spark, location, REGION_MART, customers=customers)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self._add(batch_df, 1, batch_number)


class StreamingMonthMart(_StreamingMart):
    """Maintains the month mart from the latest state of each order in the change feed.

    The state store holds each order's distinct versions with their batch times. For each order in a
    micro-batch, the latest version is added and the latest version from earlier batches is retracted.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, MONTH_MART)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        version = struct(
            "changed_at",
            "update_id",
            "quantity",
            "unit_price",
            "order_date",
            "status",
            "batch_time",
        )
        grouped_updates = (
            stream.filter(has_order_id())
            .withColumn("batch_time", batch_time())
            .groupBy("order_id")
        )
        return grouped_updates.agg(
            collect_set(version).alias("versions"), F.max("batch_time").alias("now")
        )

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        previous_versions = F.filter(
            "versions", lambda version: version["batch_time"] < col("now")
        )
        signed_versions = stack(
            lit(2), lit(1), array_max("versions"), lit(-1), array_max(previous_versions)
        )
        changes_df = batch_df.select(
            "order_id", signed_versions.alias("sign", "version")
        )
        self._add(
            changes_df.select("order_id", "sign", "version.*"),
            col("sign"),
            batch_number,
        )
