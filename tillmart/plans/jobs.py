"""Pipeline jobs that read from `data_dir` and write to `output_dir` (a scratch directory by default)."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmart.functions.dates import utc_date
from tillmart.plans.daily import DailyRun
from tillmart.plans.drill import FIRST_RUN_AT, run_restart_drill
from tillmart.plans.facts import replace_order_facts
from tillmart.plans.marts import (
    MARTS,
    MONTH_MART,
    PRODUCT_MART,
    REGION_MART,
    union_marts,
)
from tillmart.plans.new_files import refresh_from_new_files
from tillmart.plans.publish import list_columns, publish_raw_tables, summarize_published
from tillmart.plans.refresh import refresh, refresh_with_script, replace_marts
from tillmart.schemas import ORDERS_SCHEMA, RAW_TABLE_SCHEMAS
from tillmart.sources.archive import restore_files, restore_folders
from tillmart.sources.replay import split_into_batches
from tillmart.sources.tables import ShopTables
from tillmart.storage.files import join_path
from tillmart.storage.scratch import new_scratch_path
from tillmart.storage.tables import ICEBERG, get_session_table_format

log = logging.getLogger(__name__)


def revenue_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the region mart: completed orders, revenue and average order value per region."""
    tables = ShopTables(spark, data_dir)
    processed_dir = output_dir or new_scratch_path(spark)
    return REGION_MART.replace(
        REGION_MART.build(tables.orders, customers=tables.customers), processed_dir
    )


def revenue_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the product mart: units sold and revenue of completed orders per product."""
    tables = ShopTables(spark, data_dir)
    processed_dir = output_dir or new_scratch_path(spark)
    return PRODUCT_MART.replace(
        PRODUCT_MART.build(tables.orders, products=tables.products), processed_dir
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the month mart: completed orders and revenue per calendar month."""
    processed_dir = output_dir or new_scratch_path(spark)
    return MONTH_MART.replace(
        MONTH_MART.build(ShopTables(spark, data_dir).orders), processed_dir
    )


def mart_atomic_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each of the three marts atomically, using Iceberg tables if the session supports them."""
    tables = ShopTables(spark, data_dir)
    processed_dir = output_dir or new_scratch_path(spark)
    table_format = get_session_table_format(spark)
    if table_format != ICEBERG:
        log.warning(
            "the session catalog is not Iceberg's, so the marts are replaced as %s tables",
            table_format,
        )
    return union_marts(
        replace_marts(
            tables.orders,
            tables.customers,
            tables.products,
            processed_dir,
            table_format,
        )
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV files, rebuild the three marts from them, and return all mart rows."""
    raw_dir = new_scratch_path(spark)
    processed_dir = output_dir or new_scratch_path(spark)
    restore_folders(ShopTables(spark, data_dir), raw_dir)
    return union_marts(refresh(spark, raw_dir, processed_dir))


def refresh_marts_sql_script(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the equivalent of `refresh_marts` using a plain SQL script."""
    raw_dir = new_scratch_path(spark)
    processed_dir = output_dir or new_scratch_path(spark)
    restore_folders(ShopTables(spark, data_dir), raw_dir)
    return union_marts(refresh_with_script(spark, raw_dir, processed_dir))


def refresh_marts_from_new_files(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Replay the archived order files in batches and refresh the marts incrementally, parsing each file once."""
    tables = ShopTables(spark, data_dir)
    raw_dir = new_scratch_path(spark)
    processed_dir = new_scratch_path(spark)
    for table in ("customers", "products"):
        restore_files(
            tables.file_lines(table),
            join_path(raw_dir, table),
            RAW_TABLE_SCHEMAS[table],
        )
    for batch in split_into_batches(
        tables.file_lines("orders"), utc_date("landed_at"), runs
    ):
        restore_files(batch, join_path(raw_dir, "orders"), ORDERS_SCHEMA)
        marts = refresh_from_new_files(spark, raw_dir, processed_dir)
    return union_marts(marts)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logical_date: date = date(2025, 1, 15),
) -> DataFrame:
    """Refresh and publish the marts from the archived CSV files, and summarize the published tables."""
    raw_dir = new_scratch_path(spark)
    processed_dir = output_dir or new_scratch_path(spark)
    restore_folders(ShopTables(spark, data_dir), raw_dir)
    return DailyRun(logical_date, raw_dir, processed_dir).execute(spark)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Run a recovery drill: fail a daily run after one mart, retry it, and compare with the previous run."""
    stages = run_restart_drill(
        ShopTables(spark, data_dir), output_dir or new_scratch_path(spark), first_run_at
    )
    summaries = {stage: summarize_published(spark) for stage in stages}

    def select_metrics(stage: str, suffix: str) -> DataFrame:
        row_count = col("row_count")
        revenue = col("total_revenue")
        return summaries[stage].select(
            "table_name",
            row_count.alias(f"rows_{suffix}"),
            revenue.alias(f"revenue_{suffix}"),
        )

    return select_metrics("first_run", "before").join(
        select_metrics("retried", "after"), "table_name"
    )


def publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the raw tables and refreshed marts in the catalog, and list their columns."""
    tables = ShopTables(spark, data_dir)
    processed_dir = output_dir or new_scratch_path(spark)
    replace_marts(tables.orders, tables.customers, tables.products, processed_dir)
    return list_columns(
        spark, publish_raw_tables(tables) + [mart.table for mart in MARTS]
    )


def order_facts_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the order fact table, which is partitioned by month and has precomputed order values."""
    processed_dir = output_dir or new_scratch_path(spark)
    return replace_order_facts(ShopTables(spark, data_dir).orders, processed_dir)
