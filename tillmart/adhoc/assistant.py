"""Read-only assistant access to the tables published by the daily runs."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.adhoc.guard import ReadOnlySql
from tillmart.adhoc.guide import MART_NAMES
from tillmart.plans.marts import Mart
from tillmart.plans.publish import register_existing_tables


def connect(
    spark: SparkSession,
    raw_location: str | None = None,
    processed_location: str | None = None,
) -> ReadOnlySql:
    """Register the existing tables at the given locations and open a read-only session. Does not publish data."""
    register_existing_tables(spark, raw_location, processed_location)
    return ReadOnlySql(spark)


def read_marts(sql: ReadOnlySql) -> dict[Mart, DataFrame]:
    """Read all three marts in full, using the table names listed in the table guide."""
    return {
        mart: sql.query(f"SELECT * FROM {name}") for mart, name in MART_NAMES.items()
    }
