"""Current-state order table, maintained by upserting the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from tillmart.functions.dates import month_number, utc_day_number
from tillmart.functions.orders import has_order_id
from tillmart.operators.sieve import KeyBloomFilter
from tillmart.operators.skew import lookup_join
from tillmart.schemas import ORDER_UPDATES_SCHEMA, ORDERS_SCHEMA
from tillmart.storage.files import join_path
from tillmart.storage.partitions import PartitionedTable
from tillmart.storage.scratch import discarding_intermediates, materialize

# These columns determine which version of an order is newer. They are null until the order is updated.
_VERSION_COLUMNS = ("changed_at", "update_id")
_STATE_SCHEMA = StructType(
    [*(ORDER_UPDATES_SCHEMA[name] for name in _VERSION_COLUMNS), *ORDERS_SCHEMA]
)


class OrderStore:
    """Order table partitioned by month. A merge rewrites the affected partitions in a single commit.

    The update with the latest `changed_at` wins, with ties broken by the highest `update_id`, even if
    updates are duplicated or arrive out of order. An interrupted merge is therefore safe to retry.

    A row's `sign` records its change type in the write containing it: 1 inserted, 0 unchanged, -1 deleted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._month = zeroifnull(month_number("order_date"))
        self.table = PartitionedTable(
            spark,
            location,
            StructType([*_STATE_SCHEMA]).add("sign", "integer"),
            self._month,
        )
        received_day = utc_day_number("received_at")
        self._set_aside = PartitionedTable(
            spark,
            join_path(location, "without_order_id"),
            ORDER_UPDATES_SCHEMA,
            received_day,
        )

    def create(self, orders: DataFrame) -> None:
        """Write the initial orders, unless the store is already initialized."""
        if self.last_write() is None:
            null_versions = {
                name: lit(None).cast(_STATE_SCHEMA[name].dataType)
                for name in _VERSION_COLUMNS
            }
            self.table.replace(orders.withColumns(null_versions | {"sign": lit(1)}))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. A newer update replaces all rows for its order id with a single row.

        Only stored rows that may match an update are shuffled. The rest are copied by the task that reads them.
        """
        self._set_aside.add_distinct(updates.filter(~has_order_id()))
        with discarding_intermediates(self.spark):
            latest_state = F.max(struct(*_STATE_SCHEMA.names)).alias("offer")
            latest_updates = materialize(
                updates.filter(has_order_id())
                .groupBy("order_id")
                .agg(latest_state)
                .select("offer.*")
            )
            update_versions = latest_updates.select(
                "order_id", struct(*_VERSION_COLUMNS).alias("offered")
            )
            is_up_to_date = (struct(*_VERSION_COLUMNS) >= col("offered")).alias("holds")
            bloom_filter = KeyBloomFilter(latest_updates, "order_id")
            candidates = materialize(bloom_filter.candidates(self._live()))
            joined = lookup_join(candidates, update_versions, "order_id")
            matched = materialize(
                joined.select("order_id", "order_date", is_up_to_date)
            )

            upserts = materialize(
                latest_updates.join(matched.filter("holds"), "order_id", "left_anti")
            )
            superseded = matched.filter(~col("holds"))
            affected_months = self.table.partitions_of(
                upserts.select("order_date").union(superseded.select("order_date"))
            )
            tombstones = upserts.select("order_id", lit(-1).alias("sign"))
            existing = lookup_join(
                candidates.filter(self._month.isin(affected_months)),
                tombstones,
                "order_id",
                "left",
            )
            merged = existing.fillna({"sign": 0}).unionByName(
                upserts.withColumn("sign", lit(1))
            )
            self.table.replace(
                merged,
                kept=bloom_filter.ruled_out(self._live(affected_months)).withColumn(
                    "sign", lit(0)
                ),
            )

    def last_write(self) -> int | None:
        """Return the generation number of the last committed merge or initial load, or None for a new location."""
        return self.table.generations.latest_number()

    def last_difference(self) -> DataFrame:
        """Return the order rows inserted (`sign` 1) and deleted (`sign` -1) by the last write."""
        return (
            self.table.generations.latest()
            .filter(col("sign") != 0)
            .select(*ORDERS_SCHEMA.names, "sign")
        )

    def read(self) -> DataFrame:
        """Return the current orders, each with the `update_id` that last changed it."""
        return self._live().select(*ORDERS_SCHEMA.names, "update_id")

    def updates_without_order_id(self) -> DataFrame:
        """Return the distinct updates quarantined for a missing order id."""
        return self._set_aside.read()

    def _live(self, months: set[int] | None = None) -> DataFrame:
        return self.table.read(months).filter(col("sign") >= 0).drop("sign")
