"""Customer region history (SCD Type 2) and point-in-time revenue attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    expr,
    last,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillmart.functions import money
from tillmart.functions.dates import month_label, month_start, utc_date
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.operators.dimensions import deduplicate_by_key
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.skew import lookup_join, materialize_for_stats
from tillmart.storage.partitions import PartitionedTable
from tillmart.storage.scratch import discarding_intermediates, materialize

_STATE_COLUMNS = ("customer_id", "valid_from", "update_id", "region")
_HISTORY_SCHEMA = "customer_id string, valid_from timestamp, update_id bigint, region string, version int, valid_to timestamp"


def _get_initial_states(customers: DataFrame) -> DataFrame:
    """Return one initial state per customer, with a null `valid_from` and the minimum region among their rows."""
    initial_columns = {
        "valid_from": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("long"),
    }
    return (
        deduplicate_by_key(customers, "customer_id", "region")
        .withColumns(initial_columns)
        .select(*_STATE_COLUMNS)
    )


def _get_updated_states(updates: DataFrame) -> DataFrame:
    valid_updates = updates.filter(col("customer_id").isNotNull())
    return valid_updates.withColumnRenamed("changed_at", "valid_from").select(
        *_STATE_COLUMNS
    )


def _sequence_states(states: DataFrame) -> DataFrame:
    """Keep the latest state per customer and timestamp; add `before` (previous state) and `is_new` (new region)."""
    latest_per_timestamp = states.groupBy("customer_id", "valid_from").agg(
        F.max("update_id").alias("update_id"),
        F.max(struct("update_id", "region"))["region"].alias("region"),
    )
    return (
        OrderedScan(["customer_id"], ["valid_from"], previous={"before": "state"})
        .over_many_groups(
            materialize_for_stats(latest_per_timestamp).withColumn(
                "state", struct("region")
            )
        )
        .select(
            *_STATE_COLUMNS,
            "before",
            (~col("state").eqNullSafe(col("before"))).alias("is_new")
        )
    )


def _with_validity_periods(states: DataFrame) -> DataFrame:
    """Add `version` and `valid_to`, which are null for states that leave the region unchanged."""
    sequenced_states = materialize_for_stats(_sequence_states(states))
    scan = OrderedScan(
        ["customer_id"],
        ["valid_from"],
        position="version",
        following={"valid_to": "valid_from"},
    )
    return (
        scan.over_many_groups(sequenced_states.filter("is_new"))
        .unionByName(sequenced_states.filter(~col("is_new")), allowMissingColumns=True)
        .select(*_STATE_COLUMNS, col("version").cast("int"), "valid_to")
    )


class RegionHistory:
    """SCD Type 2 table of customer regions, with one row per customer and validity period.

    No-op updates are stored but hidden from reads, since a late-arriving earlier update can turn one
    into a region change. A merge rebuilds only the customers in its batch and rewrites their hash
    partitions in one commit. `num_partitions` must stay the same for a given location.
    """

    def __init__(self, spark: SparkSession, location: str, num_partitions: int = 16):
        self.spark = spark
        self._table = PartitionedTable(
            spark,
            location,
            _HISTORY_SCHEMA,
            pmod(xxhash64("customer_id"), num_partitions),
        )

    def create(self, customers: DataFrame) -> None:
        """Write each customer's initial state, unless the history already exists."""
        if self._table.generations.latest_number() is None:
            version_columns = {
                "version": lit(1),
                "valid_to": lit(None).cast("timestamp"),
            }
            self._table.replace(
                _get_initial_states(customers).withColumns(version_columns)
            )

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates by event time, handling late arrivals and duplicates."""
        updated_states = _get_updated_states(updates)
        with discarding_intermediates(self.spark):
            updated_ids = materialize(updated_states.select("customer_id").distinct())
            existing = self._table.read(self._table.partitions_of(updated_ids))
            affected, unaffected = (
                lookup_join(existing, updated_ids, "customer_id", how)
                for how in ("left_semi", "left_anti")
            )
            self._table.replace(
                unaffected.unionByName(
                    _with_validity_periods(
                        affected.select(*_STATE_COLUMNS).union(updated_states)
                    )
                )
            )

    def read(self) -> DataFrame:
        """Return the region history. `valid_to` is exclusive, and a null bound is open-ended."""
        periods = self._table.read().filter(col("version").isNotNull())
        is_current = col("valid_to").isNull().alias("is_current")
        return periods.select(
            "customer_id", "version", "region", "valid_from", "valid_to", is_current
        )


def count_region_changes(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Count region changes and distinct customers per UTC month and region pair."""
    return (
        _sequence_states(
            _get_initial_states(customers).union(_get_updated_states(updates))
        )
        .filter(col("is_new") & col("before").isNotNull())
        .groupBy(
            month_start(utc_date("valid_from")).alias("month"),
            col("before.region").alias("from_region"),
            col("region").alias("to_region"),
        )
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
        .withColumn("month", month_label())
    )


def revenue_by_region_at_order_time(
    orders: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute monthly completed-order revenue by the customer's region as of midnight UTC on the order date.

    Only the latest state as of each midnight matters, so states and orders are each aggregated per customer
    and day. They are then unioned and the state is forward-filled, which avoids join fan-out.
    """
    effective_date = date_add(
        utc_date(col("valid_from") - expr("INTERVAL 1 MICROSECOND")), 1
    )
    daily_states = (
        _get_initial_states(customers)
        .union(_get_updated_states(updates))
        .groupBy("customer_id", effective_date.alias("day"))
        .agg(F.max(struct("valid_from", "update_id", "region")).alias("state"))
    )
    daily_sales = (
        filter_completed(orders, "customer_id", "order_date")
        .groupBy("customer_id", col("order_date").alias("day"))
        .agg(
            count("order_id").alias("orders"), money.total(order_cents()).alias("cents")
        )
    )
    fill_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", "orders")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_states.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(fill_window))
        .filter(col("orders").isNotNull() & col("state").isNotNull())
        .groupBy("state.region", month_start("day").alias("month"))
        .agg(
            F.sum("orders").alias("total_orders"),
            money.to_dollars(money.total("cents")).alias("revenue"),
        )
        .withColumn("month", month_label())
    )
