"""Suggested corrections to ids and categorical values, for manual review. No data is modified."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    length,
    levenshtein,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tillmart.functions import money
from tillmart.functions.orders import is_completed, order_cents
from tillmart.operators.dimensions import distinct_keys
from tillmart.quality.values import (
    EXPECTED_DOMAINS,
    Domains,
    allowed_values,
    find_domain_violations,
)

_CHARACTERS_PER_EDIT = 4


def _normalize_text(text: Column | str) -> Column:
    return lower(trim(text))


def suggest_id_repairs(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each unknown `key` value in the orders, with its row count and the revenue dropped from the mart.

    `repaired_id` is the dimension key that matches after trimming spaces and lowercasing, or null
    if there is no unique match.
    """
    dimension_keys = distinct_keys(dimension, key)
    unique_match = when(count("*") == 1, F.min(key))
    repair_lookup = dimension_keys.groupBy(_normalize_text(key).alias("plain")).agg(
        unique_match.alias("repaired_id")
    )
    return (
        orders.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("order_rows"),
            money.to_dollars(
                money.total_or_zero(when(is_completed(), order_cents()))
            ).alias("completed_revenue"),
        )
        .join(dimension_keys, key, "left_anti")
        .withColumn("plain", _normalize_text(key))
        .join(repair_lookup, "plain", "left")
        .select(
            lit(key).alias("key_column"),
            col(key).alias("unknown_id"),
            "repaired_id",
            "order_rows",
            "completed_revenue",
        )
    )


def suggest_value_repairs(
    tables: Mapping[str, DataFrame], domains: Domains = EXPECTED_DOMAINS
) -> DataFrame:
    """Suggest the closest allowed value for each non-null value outside its column's domain.

    Matching uses Levenshtein distance, ignoring case and surrounding spaces. `repaired_value` is null
    unless the best match is unique and needs at most one edit per four of its characters.
    """

    def with_distance(value: Column) -> Column:
        return struct(
            levenshtein(_normalize_text("bad_value"), lower(value)).alias("edits"),
            value.alias("value"),
        )

    best_match = get("choices", 0)
    second_best = get("choices", 1)
    is_within_threshold = best_match["edits"] * _CHARACTERS_PER_EDIT <= length(
        best_match["value"]
    )
    is_unambiguous = ~second_best["edits"].eqNullSafe(best_match["edits"])
    return (
        find_domain_violations(tables, domains)
        .filter(col("bad_value").isNotNull())
        .withColumn(
            "choices", sort_array(transform(allowed_values(domains), with_distance))
        )
        .withColumn(
            "repaired_value",
            when(is_within_threshold & is_unambiguous, best_match["value"]),
        )
        .drop("choices")
    )
