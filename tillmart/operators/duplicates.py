"""Detection of exact duplicates and conflicting rows for keys that should be unique."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, xxhash64

from tillmart.operators.skew import (
    hot_key_filter,
    is_broadcastable,
    lookup_join,
    materialize_for_stats,
)
from tillmart.storage.scratch import materialize


def count_row_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def split_unique_rows(df: DataFrame, key: str) -> tuple[DataFrame | None, DataFrame]:
    """Split `df` into rows known to have a unique non-null key and all remaining rows.

    Only key hashes are shuffled. If there are too many duplicate hashes to broadcast, the split
    would need the full shuffle it is meant to avoid, so `(None, df)` is returned instead.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    if not is_broadcastable(duplicate_hashes):
        return None, df
    flagged = hashed.join(duplicate_hashes, "_hash", "left")
    is_unique = col("_rows").isNull() & col(key).isNotNull()
    return flagged.filter(is_unique).select(*df.columns), flagged.filter(
        ~is_unique
    ).select(*df.columns)


def _find_conflicts_by_key(df: DataFrame, key: str) -> DataFrame:
    """Flag conflicts in a single shuffle. Each key's rows must fit in one task."""
    has_conflict = count("*").over(Window.partitionBy(key)) > 1
    return count_row_copies(df.repartition(key)).withColumn(
        "has_conflict", has_conflict
    )


def _find_conflicts_skewed(df: DataFrame, key: str) -> DataFrame:
    """Flag conflicts under key skew by combining duplicates map-side and shuffling on all columns."""
    versions = materialize(count_row_copies(df))
    conflicts = materialize_for_stats(
        versions.groupBy(key).agg((count("*") > 1).alias("has_conflict"))
    )
    return lookup_join(versions, conflicts, key, "left")


def row_versions(df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with their `copies`; `has_conflict` flags a non-null key shared with a different row."""
    unique, remaining = split_unique_rows(df, key)
    if unique is not None:
        unique_versions = unique.withColumns(
            {"copies": lit(1).cast("long"), "has_conflict": lit(False)}
        )
        return unique_versions.unionByName(_find_conflicts_skewed(remaining, key))
    is_hot = hot_key_filter(df, [key])
    if is_hot is None:
        return _find_conflicts_by_key(df, key)
    return _find_conflicts_by_key(df.filter(~is_hot), key).unionByName(
        _find_conflicts_skewed(df.filter(is_hot), key)
    )
