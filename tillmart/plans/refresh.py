"""The full refresh: every run recomputes the three marts from all raw rows."""

import logging
from collections.abc import Callable, Mapping
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tillmart.concurrency import map_concurrently
from tillmart.plans.marts import MARTS, Mart, build_all_marts
from tillmart.schemas import RAW_NAMESPACE, RAW_TABLE_SCHEMAS
from tillmart.sources.delimited import register_raw_table
from tillmart.storage.catalog import escape_literal, is_partitioned
from tillmart.storage.files import (
    exists,
    join_path,
    qualify_path,
    configure_listing_parallelism,
)
from tillmart.storage.scratch import discarding_intermediates
from tillmart.storage.tables import PARQUET

log = logging.getLogger(__name__)

MartListener = Callable[[Mart], None]


def write_marts(
    marts: Mapping[Mart, DataFrame],
    processed_location: str,
    table_format: str = PARQUET,
    on_replaced: MartListener | None = None,
) -> dict[Mart, DataFrame]:
    """Replace each mart table atomically and return the written tables.

    Marts are written concurrently by default. If `on_replaced` is given, they are written sequentially
    and the callback is invoked after each, so it can report progress or abort the refresh by raising.
    """

    def write_mart(mart: Mart) -> DataFrame:
        table = mart.replace(marts[mart], processed_location, table_format)
        log.info("replaced %s as %s", mart.table, table_format)
        if on_replaced:
            on_replaced(mart)
        return table

    spark = next(iter(marts.values())).sparkSession
    return dict(
        zip(
            marts,
            (
                map(write_mart, marts)
                if on_replaced
                else map_concurrently(spark, write_mart, marts)
            ),
        )
    )


def replace_marts(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    processed_location: str,
    table_format: str = PARQUET,
    on_replaced: MartListener | None = None,
) -> dict[Mart, DataFrame]:
    """Build the three marts from all orders and write them."""
    with discarding_intermediates(orders.sparkSession):
        return write_marts(
            build_all_marts(orders, customers, products),
            processed_location,
            table_format,
            on_replaced,
        )


def _require_raw_folders(spark: SparkSession, raw_location: str) -> None:
    """Raise `FileNotFoundError` if a raw folder is missing.

    A table over a missing folder reads as empty, so a mistyped location would empty the marts.
    """
    for folder in (join_path(raw_location, table) for table in RAW_TABLE_SCHEMAS):
        if not exists(spark, folder):
            raise FileNotFoundError(f"there is no folder {folder}")


def declare_raw_tables(spark: SparkSession, raw_location: str) -> list[DataFrame]:
    """Register the orders, customers and products tables over their CSV folders, and return them in that order."""
    _require_raw_folders(spark, raw_location)
    return map_concurrently(
        spark,
        lambda table: spark.table(register_raw_table(spark, table, raw_location)),
        RAW_TABLE_SCHEMAS,
    )


def refresh(
    spark: SparkSession,
    raw_location: str,
    processed_location: str,
    table_format: str = PARQUET,
    on_replaced: MartListener | None = None,
) -> dict[Mart, DataFrame]:
    """Register the raw tables over the three CSV folders and rebuild the marts from them."""
    orders, customers, products = declare_raw_tables(spark, raw_location)
    return replace_marts(
        orders, customers, products, processed_location, table_format, on_replaced
    )


def refresh_with_script(
    spark: SparkSession, raw_location: str, processed_location: str
) -> dict[Mart, DataFrame]:
    """Run a full refresh using `refresh.sql`, aborting at the first failed statement."""
    _require_raw_folders(spark, raw_location)
    for name in filter(
        spark.catalog.tableExists,
        (f"{RAW_NAMESPACE}.{table}" for table in RAW_TABLE_SCHEMAS),
    ):
        # The script preserves a managed table's files by changing its location, which does not protect partition files.
        if spark.catalog.getTable(name).tableType == "MANAGED" and is_partitioned(
            spark, name
        ):
            raise ValueError(
                f"{name} is a managed table with partitions, so it is left as it is"
            )
    script = (
        resources.files(__package__).joinpath("refresh.sql").read_text(encoding="utf-8")
    )
    locations = {"raw_location": raw_location, "processed_location": processed_location}
    parameters = {
        name: escape_literal(qualify_path(spark, location))
        for name, location in locations.items()
    }
    configure_listing_parallelism(spark)
    spark.sql(Template(script).substitute(parameters))
    return {mart: spark.table(mart.table) for mart in MARTS}
