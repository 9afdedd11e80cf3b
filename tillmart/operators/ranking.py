"""Top-N per group, ranking, Pareto tiers and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct, when

from tillmart.operators.ordered import OrderedScan
from tillmart.operators.skew import lookup_join, materialize_for_stats
from tillmart.storage.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def pareto_tiers(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Rank rows by a positive `amount_col`, descending, and add `place`, `cumulative_share` and `tier`.

    Tier A covers the first 80% of the total, B the next 15% and C the rest.
    Ties are broken by ascending `key`.
    """
    df = materialize(df)
    scan = OrderedScan(
        [], ["_descending", key], position="place", running={"_through": amount_col}
    )
    ranked = scan.over_large_groups(df.withColumn("_descending", -col(amount_col)))
    prior_sum = col("_through") - col(amount_col)
    total = col("_overall")
    return ranked.withColumn("_overall", df.agg(F.sum(amount_col)).scalar()).select(
        *df.columns,
        "place",
        (col("_through") / total).alias("cumulative_share"),
        when(100 * prior_sum < 80 * total, "A")
        .when(100 * prior_sum < 95 * total, "B")
        .otherwise("C")
        .alias("tier"),
    )


def with_lower_counts(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """For each numeric measure, add the number of rows with a strictly lower value.

    Nulls are excluded from the counts and yield null. Only distinct values are sorted, so ties add
    no sort cost. `df` is scanned several times and should be materialized.
    """
    values = {name: measure.cast("double") for name, measure in measures.items()}
    frequencies = materialize_for_stats(
        df.select(*(value.alias(name) for name, value in values.items()))
        .unpivot([], list(values), "measure", "_value")
        .filter(col("_value").isNotNull())
        .groupBy("measure", "_value")
        .count()
    )
    scan = OrderedScan(["measure"], ["_value"], running={"through": "count"})
    ranked = materialize(scan.over_many_groups(frequencies))
    result = df
    for name, value in values.items():
        lower_count = (col("through") - col("count")).alias(name)
        lookup = materialize_for_stats(
            ranked.filter(col("measure") == name).select("_value", lower_count)
        )
        join_keys_df = df.select(value.alias("_value"))
        result = lookup_join(
            result.withColumn("_value", value),
            lookup,
            "_value",
            "left",
            skewed_like=join_keys_df,
        )
    return result.drop("_value")


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute `value_count` and linearly interpolated percentiles (`p<percent>`) of `value` per group.

    Each row counts `weight` times. Spark's built-in exact percentile holds all of a group's distinct
    values in one task; this uses a distributed sort and selects the values at the target positions.
    """
    frequencies = materialize(
        df.filter(col("value").isNotNull())
        .groupBy(*group_by, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    group_key = struct(*group_by).alias("_group")
    sizes = materialize_for_stats(
        frequencies.groupBy(group_key).agg(F.sum("weight").alias("value_count"))
    )
    cumulative = OrderedScan(
        group_by, ["value"], running={"end": "weight"}
    ).over_large_groups(frequencies)
    joined = lookup_join(
        cumulative.select("*", group_key),
        sizes,
        "_group",
        skewed_like=frequencies.select(group_key),
    )

    def value_at(position: Column) -> Column:
        in_range = (col("end") - col("weight") <= position) & (position < col("end"))
        return F.max(when(in_range, col("value")))

    def percentile(percent: int) -> Column:
        scaled_position = (col("value_count") - 1) * percent
        lower_position = call_function("div", scaled_position, lit(100))
        fraction = scaled_position % 100 / 100
        low = value_at(lower_position)
        high = value_at(lower_position + 1)
        return when((fraction == 0) | (low == high), low).otherwise(
            low + (high - low) * fraction
        )

    return joined.groupBy(*group_by, "value_count").agg(
        *(percentile(p).alias(f"p{p}") for p in percents)
    )
