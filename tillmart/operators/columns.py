"""Single-pass column profiling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, lit, struct


def aggregate_per_column(
    table_name: str, df: DataFrame, metrics_fn: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column with its position, type and `metrics_fn(column)` aggregates, even if `df` is empty."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in metrics_fn(column).items()),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_values(
    table_name: str,
    df: DataFrame,
    columns: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows per value, including null, in the given string columns, optionally weighted by `weight_col`."""
    cells = [
        struct(lit(column).alias("column_name"), col(column).alias("column_value"))
        for column in columns
    ]
    row_weight = (lit(1) if weight_col is None else greatest(weight_col, lit(0))).alias(
        "times"
    )
    return (
        df.select(
            inline(
                array(*cells).cast(
                    "array<struct<column_name:string,column_value:string>>"
                )
            ),
            row_weight,
        )
        .groupBy(lit(table_name).alias("table_name"), "column_name", "column_value")
        .agg(F.sum("times").alias("row_count"))
    )
