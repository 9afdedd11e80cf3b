"""Change feed metrics: delivery lag and order status transitions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, trunc

from tillmart.functions.dates import seconds_between, utc_date
from tillmart.functions.orders import has_order_id
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.ranking import exact_percentiles
from tillmart.operators.skew import materialize_for_stats
from tillmart.storage.scratch import materialize


def compute_delivery_lags(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact percentiles of change-to-receipt lag, in whole seconds, per feed and UTC week of receipt.

    The percentiles show how long a stream must wait for late data. Each update is counted once, and
    duplicate deliveries are reported as `redeliveries`.
    """

    def build_lag_histogram(feed_name: str) -> DataFrame:
        return (
            feeds[feed_name]
            .groupBy("update_id", "changed_at", "received_at")
            .count()
            .groupBy(
                lit(feed_name).alias("feed"),
                trunc(utc_date("received_at"), "week").alias("week_start"),
                seconds_between("changed_at", "received_at")
                .cast("double")
                .alias("value"),
            )
            .agg(
                count("*").alias("weight"),
                F.sum(col("count") - 1).alias("redeliveries"),
            )
        )

    lags = materialize(reduce(DataFrame.unionByName, map(build_lag_histogram, feeds)))
    keys = ["feed", "week_start"]
    counts = lags.groupBy(*keys).agg(
        F.sum("weight").alias("updates"), F.sum("redeliveries").alias("redeliveries")
    )
    percentiles = exact_percentiles(lags, keys, percents=(50, 90, 99, 100)).drop(
        "value_count"
    )
    column_renames = {
        "p50": "p50_seconds",
        "p90": "p90_seconds",
        "p99": "p99_seconds",
        "p100": "max_seconds",
    }
    return counts.join(percentiles.withColumnsRenamed(column_renames), keys)


def compute_status_transitions(order_updates: DataFrame) -> DataFrame:
    """Count transitions between raw order status values, with their mean and maximum duration in seconds.

    Updates are deduplicated and ordered by event time. Rows such as cancelled to
    completed reveal transitions that the order system should not allow.
    """
    updates = order_updates.filter(has_order_id()).select(
        "order_id", "changed_at", "update_id", "status"
    )
    states = materialize_for_stats(updates.distinct()).withColumn(
        "state", struct("status", "changed_at")
    )
    duration = seconds_between("before.changed_at", "changed_at")
    return (
        OrderedScan(
            ["order_id"], ["changed_at", "update_id"], previous={"before": "state"}
        )
        .over_many_groups(states)
        .filter(col("before").isNotNull())
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("changes"),
            avg(duration).alias("mean_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )
