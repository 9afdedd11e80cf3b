"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmart.storage.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.tillmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A key outside the 1000 most frequent has less than 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Approximate compressed row size, used to skip tables that are too small to contain a hot key.
_BYTES_PER_ROW = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and spread across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark sizes `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        _estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics, unless it is already broadcastable.

    Spark estimates an aggregate's size from its input, which can be far too high. A join would then
    shuffle its large side before finding that the other side is small enough to broadcast.
    """
    return df if is_broadcastable(df) else materialize(df)


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate that matches rows with hot keys, or None if there are none.

    Hot keys are detected by sampling, which affects only how rows are routed, never the result.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if _estimated_bytes(df) < threshold * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware `facts.join(lookup, on, how)`. Supports inner, left, semi and anti joins.

    A small lookup is left for Spark to broadcast. Otherwise hot keys, including null, are salted,
    and only the lookup rows for those keys are replicated for every salt. The salt is derived from
    the row's input partition ID, so even identical rows are distributed and a retried task assigns
    the same salts.

    If `facts` is expensive to compute, pass a materialized table with the same key distribution as
    `skewed_like` to detect hot keys from it instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash apart"
        )
    is_hot = (
        None
        if is_broadcastable(lookup)
        else hot_key_filter(facts if skewed_like is None else skewed_like, keys)
    )
    if is_hot is None:
        return facts.join(lookup, keys, how)
    num_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    salted_facts = facts.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
