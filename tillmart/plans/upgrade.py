"""Migrate existing marts to the current schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from tillmart.plans.marts import MARTS
from tillmart.plans.publish import list_columns
from tillmart.plans.refresh import refresh_with_script


def upgrade_marts(
    spark: SparkSession, raw_location: str, processed_location: str
) -> DataFrame:
    """Rebuild the marts with the SQL script, and report each column as 'added', 'dropped', 'retyped' or 'kept'.

    The schema diff tells downstream consumers what changed. Position and counts are null for dropped columns.
    """
    old_columns = [
        struct(lit(mart.name), lit(column.lower()), lit(data_type))
        for mart in MARTS
        if spark.catalog.tableExists(mart.table)
        for column, data_type in spark.table(mart.table).dtypes
    ]
    array_type = "array<struct<table_name:string,column_name:string,old_type:string>>"
    before_df = spark.tvf.inline(array(*old_columns).cast(array_type))

    refresh_with_script(spark, raw_location, processed_location)
    after_df = list_columns(spark, [mart.table for mart in MARTS]).withColumnRenamed(
        "data_type", "new_type"
    )

    old, new = col("old_type"), col("new_type")
    kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old != new, "retyped")
        .otherwise("kept")
    )
    return before_df.join(after_df, ["table_name", "column_name"], "full").select(
        "table_name",
        "column_name",
        old,
        new,
        kind.alias("change_kind"),
        "column_position",
        "row_count",
        "filled_count",
    )
