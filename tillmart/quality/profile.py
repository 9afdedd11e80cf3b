"""Table profiling, as a replacement for hand-written descriptions that go stale."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    date_format,
    date_from_unix_date,
    inline,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, StructField

from tillmart.concurrency import map_concurrently
from tillmart.operators.columns import count_values
from tillmart.operators.skew import hot_key_filter

VALUES_PER_TASK = 1_000_000
_CELL_FIELDS = ("position", "text", "number")


def _to_cell(position: int, field: StructField) -> Column:
    """Encode a value as a (position, text, number) struct so that all columns can share one shuffle."""
    values = {"text": lit(None).cast("string"), "number": lit(None).cast("double")}
    if isinstance(field.dataType, NumericType):
        values["number"] = col(field.name).cast("double")
    elif isinstance(field.dataType, DateType):
        values["number"] = unix_date(field.name).cast("double")
    else:
        values["text"] = col(field.name).cast("string")
    return struct(
        lit(position).alias("position"),
        *(value.alias(name) for name, value in values.items()),
    )


def _cell_counts(df: DataFrame, values_per_task: int) -> DataFrame:
    """Return the exact `count` of each value per column. Cardinality estimates only affect the plan.

    Map-side aggregation makes a task hold every distinct value it reads, and saves little when few
    repeat. Columns with more than `values_per_task` distinct values are therefore repartitioned first,
    with the partition count scaled to their cardinality. Hot keys are still aggregated map-side.
    """

    def unpivot_columns(positions: list[int]) -> DataFrame:
        return df.select(
            inline(
                array(
                    *(_to_cell(position, df.schema[position]) for position in positions)
                )
            )
        )

    estimates = df.agg(*map(approx_count_distinct, df.columns)).first()
    low_cardinality = [
        position
        for position, estimate in enumerate(estimates)
        if estimate <= values_per_task
    ]
    high_cardinality = [
        position
        for position, estimate in enumerate(estimates)
        if estimate > values_per_task
    ]
    cell_dfs = [unpivot_columns(low_cardinality)] if low_cardinality else []
    if high_cardinality:
        cells = unpivot_columns(high_cardinality)
        if (is_hot := hot_key_filter(cells, _CELL_FIELDS)) is not None:
            cell_dfs.append(cells.filter(is_hot))
            cells = cells.filter(~is_hot)
        num_tasks = (
            1
            + sum(estimates[position] for position in high_cardinality)
            // values_per_task
        )
        cell_dfs.append(
            cells.repartition(
                max(num_tasks, df.sparkSession.sparkContext.defaultParallelism),
                *_CELL_FIELDS,
            )
        )
    return reduce(
        DataFrame.union,
        (cell_df.groupBy(*_CELL_FIELDS).count() for cell_df in cell_dfs),
    )


def _profile_table(table_name: str, df: DataFrame, values_per_task: int) -> DataFrame:
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    column_stats = (
        _cell_counts(df, values_per_task)
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~is_not_null, col("count"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            *(F.min(field).alias(f"min_{field}") for field in ("number", "text")),
            *(F.max(field).alias(f"max_{field}") for field in ("number", "text")),
        )
    )
    schema_fields = [
        struct(lit(column).alias("name"), lit(dtype).alias("type"))
        for column, dtype in df.dtypes
    ]
    column_metadata = df.sparkSession.tvf.posexplode(array(*schema_fields)).toDF(
        "position", "column"
    )
    is_date = col("column.type") == "date"

    def format_bound(bound: str) -> Column:
        date_text = date_format(
            date_from_unix_date(col(f"{bound}_number").cast("int")), "yyyy-MM-dd"
        )
        return (
            when(is_date, date_text)
            .otherwise(col(f"{bound}_text"))
            .alias(f"{bound}_text")
        )

    return column_metadata.join(column_stats, "position", "left").select(
        lit(table_name).alias("table_name"),
        col("column.name").alias("column_name"),
        col("column.type").alias("data_type"),
        *(
            zeroifnull(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ),
        *(
            when(~is_date, col(bound)).alias(bound)
            for bound in ("min_number", "max_number")
        ),
        format_bound("min"),
        format_bound("max"),
    )


def profile_columns(
    tables: Mapping[str, DataFrame], values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Return the data type, null count, exact distinct count and range of every column.

    `values_per_task` roughly caps the distinct values a task holds per column; it does not affect results.
    """
    spark = next(iter(tables.values())).sparkSession
    profiles = map_concurrently(
        spark, lambda name: _profile_table(name, tables[name], values_per_task), tables
    )
    return reduce(DataFrame.unionByName, profiles)


def value_domains(tables: Mapping[str, DataFrame], max_distinct: int = 25) -> DataFrame:
    """Return value counts and row shares for string columns with at most `max_distinct` distinct values.

    An approximate distinct count first excludes columns far above the limit, so that ids are never
    shuffled. The remaining columns are counted exactly.
    """

    def count_candidate_values(table_name: str) -> DataFrame:
        df = tables[table_name]
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        estimates = df.agg(
            count("*"), *map(approx_count_distinct, string_cols)
        ).first()[1:]
        candidate_cols = [
            column
            for column, estimate in zip(string_cols, estimates)
            if estimate <= 4 * max_distinct
        ]
        return count_values(table_name, df, candidate_cols)

    spark = next(iter(tables.values())).sparkSession
    column_window = Window.partitionBy("table_name", "column_name")
    return (
        reduce(
            DataFrame.unionByName,
            map_concurrently(spark, count_candidate_values, tables),
        )
        .withColumn(
            "row_share", col("row_count") / F.sum("row_count").over(column_window)
        )
        .withColumn("values", count("column_value").over(column_window))
        .filter(col("values") <= max_distinct)
        .drop("values")
    )
