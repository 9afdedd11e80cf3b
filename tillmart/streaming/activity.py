"""Streaming aggregations over the order change feed: hourly activity and top products."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, unix_micros, window, zeroifnull

from tillmart.functions.dates import utc_day_number
from tillmart.functions.orders import filter_completed, order_value
from tillmart.operators.ranking import top_per_group
from tillmart.schemas import ORDER_UPDATES_SCHEMA
from tillmart.storage.generations import Generations
from tillmart.storage.partitions import PartitionedTable
from tillmart.storage.scratch import materialize
from tillmart.streaming.base import StreamingTable, deduplicate_stream


class HourlyActivity(StreamingTable):
    """Aggregates deduplicated updates into count, units and value per event-time hour (UTC) and status.

    Updates received more than `allowed_lateness` after `changed_at` go to a side output instead. The
    state store retains every update, so out-of-order files cause no data loss or double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        allowed_lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, location)
        self._late_after = allowed_lateness
        self._late = PartitionedTable(
            spark,
            self._folder("late_updates"),
            ORDER_UPDATES_SCHEMA,
            utc_day_number("received_at"),
        )
        schema = "hour_start timestamp, status string, update_count bigint, units bigint, total_value double"
        self._hours = Generations(spark, self._folder("hours"), schema, keep=2)

    def read(self) -> DataFrame:
        return self._hours.latest_or_empty()

    def late_updates(self) -> DataFrame:
        """Return the deduplicated late-arriving updates that were excluded from the aggregates."""
        return self._late.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        updates_df = materialize(batch_df)
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        is_late = delay_micros > self._late_after // timedelta(microseconds=1)
        self._late.add_distinct(updates_df.filter(is_late))

        increments_df = updates_df.filter(~is_late).select(
            window("changed_at", "1 hour").start.alias("hour_start"),
            "status",
            lit(1).alias("update_count"),
            zeroifnull("quantity").alias("units"),
            zeroifnull(order_value()).alias("total_value"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("update_count", "units", "total_value")
        ]
        combined_df = self._hours.latest_or_empty(before=batch_number).unionByName(
            increments_df
        )
        self._hours.write(
            combined_df.groupBy("hour_start", "status").agg(*sum_exprs), batch_number
        )


class ProductLeaderboard(StreamingTable):
    """Ranks the top products by distinct completed orders in 24-hour windows that slide every 6 hours.

    There is no watermark, so the state store retains every order for every window; use the RocksDB
    state store on a cluster. Each micro-batch re-ranks only the day partitions it affects.
    """

    def __init__(self, spark: SparkSession, location: str, places: int = 5):
        super().__init__(spark, location)
        self._places = places
        counts_schema = (
            "period_start timestamp, product_id string, completed_orders bigint"
        )
        leaderboard_schema = "period_start timestamp, place int, product_id string, completed_orders bigint"
        partition_expr = utc_day_number("period_start")
        self._counts = PartitionedTable(
            spark, self._folder("counts"), counts_schema, partition_expr
        )
        self._leaders = PartitionedTable(
            spark, self._folder("leaders"), leaderboard_schema, partition_expr
        )

    def read(self) -> DataFrame:
        return self._leaders.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        period_start = window("changed_at", "24 hours", "6 hours").start.alias(
            "period_start"
        )
        completed_df = filter_completed(stream, "order_id", "product_id")
        return deduplicate_stream(
            completed_df.select(period_start, "product_id", "order_id")
        )

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        group_keys = ["period_start", "product_id"]
        increments_df = materialize(
            batch_df.groupBy(*group_keys).agg(count("*").alias("completed_orders"))
        )
        partitions = self._counts.partitions_of(increments_df)
        if self._counts.generations.latest_number() != batch_number:
            grouped_counts = (
                self._counts.read(partitions)
                .unionByName(increments_df)
                .groupBy(*group_keys)
            )
            self._counts.replace(
                grouped_counts.agg(F.sum("completed_orders").alias("completed_orders")),
                batch_number,
            )
        order_by = [desc("completed_orders"), "product_id"]
        self._leaders.replace(
            top_per_group(
                self._counts.read(partitions), ["period_start"], order_by, self._places
            )
        )
