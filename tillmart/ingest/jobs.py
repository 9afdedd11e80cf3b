"""Ingestion jobs over the CSV archives in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmart.ingest.deliveries import audit_files, get_resent_orders
from tillmart.ingest.lateness import compute_arrival_delays, find_restated_months
from tillmart.ingest.quarantine import quarantine_lines
from tillmart.plans.marts import MONTH_MART, sum_by_keys, order_contributions
from tillmart.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, RAW_TABLE_SCHEMAS
from tillmart.sources.archive import landed_before, read_archive, restore_files
from tillmart.sources.delimited import register_raw_table, read_folder
from tillmart.sources.tables import ShopTables
from tillmart.storage.files import join_path
from tillmart.storage.scratch import (
    materialize,
    resolve_output_location,
    new_scratch_path,
)


def _restore_and_register_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    raw_location = new_scratch_path(spark)
    restore_files(
        ShopTables(spark, data_dir).file_lines(table),
        join_path(raw_location, table),
        RAW_TABLE_SCHEMAS[table],
    )
    return spark.table(register_raw_table(spark, table, raw_location))


def ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the order files, declare `sales.orders` over them, and return its typed rows."""
    return _restore_and_register_table(spark, data_dir, "orders")


def ingest_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the customer files, register them as `sales.customers`, and return the typed rows."""
    return _restore_and_register_table(spark, data_dir, "customers")


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the product files, declare `sales.products` over them, and return its typed rows."""
    return _restore_and_register_table(spark, data_dir, "products")


def ingest_customers_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer files with CSV quoting enabled, so commas in quoted names do not shift columns."""
    folder = new_scratch_path(spark)
    restore_files(
        ShopTables(spark, data_dir).file_lines("customers"), folder, CUSTOMERS_SCHEMA
    )
    return read_folder(spark, folder, CUSTOMERS_SCHEMA, quoted=True)


def ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid order lines as typed rows and return the quarantined lines with their rejection reasons."""
    location = resolve_output_location(spark, output_dir, "screened_order_lines")
    _, quarantined = quarantine_lines(
        ShopTables(spark, data_dir).file_lines("orders"), location
    )
    return quarantined


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every delivered file for a missing header, missing data or duplicate content."""
    tables = ShopTables(spark, data_dir)
    return audit_files(
        {folder: tables.file_lines(folder) for folder in RAW_TABLE_SCHEMAS}
    )


def resent_file_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly orders and revenue that are double-counted because of resent files."""
    return MONTH_MART.build(
        get_resent_orders(ShopTables(spark, data_dir).file_lines("orders"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between order date and arrival, to determine when a month's revenue is final."""
    return compute_arrival_delays(
        read_archive(ShopTables(spark, data_dir).file_lines("orders"), ORDERS_SCHEMA)
    )


def mart_restatement(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Report the months changed by late or resent files after the monthly mart was published."""
    orders = read_archive(
        ShopTables(spark, data_dir).file_lines("orders"), ORDERS_SCHEMA
    )
    contributions = order_contributions(orders).withColumn(
        "published", landed_before(published_at)
    )
    totals = materialize(sum_by_keys(contributions, "month", "published"))
    return find_restated_months(
        MONTH_MART.rows(totals.filter(col("published"))),
        MONTH_MART.rows(sum_by_keys(totals, "month")),
    )
