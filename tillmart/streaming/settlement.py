"""Tracks pending orders in the change feed until they settle or become overdue."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from tillmart.functions.dates import seconds_between, utc_day_number
from tillmart.functions.orders import has_order_id
from tillmart.schemas import CANCELLED, COMPLETED, PENDING
from tillmart.storage.generations import Generations
from tillmart.storage.partitions import PartitionedTable
from tillmart.storage.scratch import materialize
from tillmart.streaming.base import StreamingTable

OPEN, OVERDUE = "open", "overdue"

_OUTCOME_SCHEMA = (
    "order_id string, pending_at timestamp, outcome string, settled_at timestamp"
)


class SettlementTracker(StreamingTable):
    """Classifies every order that was ever pending as 'completed', 'cancelled', 'overdue' or 'open'.

    An order settles on its first completed or cancelled update within `timeout` of first becoming
    pending. Deadlines are checked against event time (the maximum `changed_at`), so replays are deterministic.

    An arbitrarily late update can still correct an outcome, so the state store retains each order's
    distinct events. Outcomes are partitioned by day, and each micro-batch rewrites the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        timeout: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, location)
        self._allowed_micros = timeout // timedelta(microseconds=1)
        self._clock = Generations(
            spark, self._folder("clock"), "latest timestamp", keep=2
        )
        self._outcomes = PartitionedTable(
            spark,
            self._folder("outcomes"),
            _OUTCOME_SCHEMA,
            utc_day_number("pending_at"),
        )

    def read(self) -> DataFrame:
        elapsed_micros = self._clock.latest_or_empty().select(
            unix_micros("latest")
        ).scalar() - unix_micros("pending_at")
        is_overdue = (col("outcome") == OPEN) & (elapsed_micros > self._allowed_micros)
        return (
            self._outcomes.read()
            .dropna(subset="outcome")
            .withColumn("outcome", when(is_overdue, OVERDUE).otherwise(col("outcome")))
            .withColumn("wait_seconds", seconds_between("pending_at", "settled_at"))
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        def collect_events(event: Column, *statuses: str) -> Column:
            return collect_set(
                when(has_order_id() & col("status").isin(*statuses), event)
            )

        sortable_event = struct(
            "changed_at", bitwise_not("update_id").alias("tie"), "status"
        )
        return stream.groupBy("order_id").agg(
            collect_events(col("changed_at"), PENDING).alias("pending"),
            collect_events(sortable_event, COMPLETED, CANCELLED).alias("settlements"),
            F.max("changed_at").alias("latest"),
        )

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        orders_df = materialize(batch_df)
        updated_df = self._settle(orders_df)
        unchanged_df = self._outcomes.read(
            self._outcomes.partitions_of(updated_df)
        ).join(orders_df, "order_id", "left_anti")
        self._outcomes.replace(unchanged_df.unionByName(updated_df))
        event_times_df = self._clock.latest_or_empty().union(orders_df.select("latest"))
        self._clock.write(event_times_df.agg(F.max("latest").alias("latest")))

    def _settle(self, orders_df: DataFrame) -> DataFrame:
        """Return one row per pending event, so that all of an order's day partitions are rewritten.

        Only the earliest row has an outcome. It uses the earliest settlement within the timeout,
        with ties broken by highest `update_id`.
        """

        def is_within_timeout(event: Column) -> Column:
            return (
                unix_micros(event["changed_at"]) - unix_micros("pending_at")
            ).between(0, self._allowed_micros)

        settlement = array_min(F.filter("settlements", is_within_timeout))
        outcome = when(
            col("pending_at") == array_min("pending"),
            coalesce(settlement["status"], lit(OPEN)),
        )
        return orders_df.withColumn("pending_at", explode("pending")).select(
            "order_id",
            "pending_at",
            outcome.alias("outcome"),
            settlement["changed_at"].alias("settled_at"),
        )
