"""Data quality jobs for the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans.marts import MONTH_MART
from tillmart.quality import keys, profile, repairs, suspects, values
from tillmart.quality.drift import monthly_drift
from tillmart.quality.reconcile import measure_invalid_data_impact, reconcile
from tillmart.quality.validation import validate
from tillmart.sources.tables import ShopTables
from tillmart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, null count, distinct count and range of every column in the raw tables."""
    return profile.profile_columns(ShopTables(spark, data_dir).raw())


def column_value_domains(
    spark: SparkSession, data_dir: str, most_values: int = 25
) -> DataFrame:
    """List the distinct values of each low-cardinality string column, for use in filters."""
    return profile.value_domains(ShopTables(spark, data_dir).raw(), most_values)


def check_order_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids, distinguishing exact duplicates from conflicting versions."""
    return keys.find_duplicate_order_ids(ShopTables(spark, data_dir).orders)


def check_customer_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids and the revenue overcounted for each."""
    tables = ShopTables(spark, data_dir)
    return keys.find_duplicate_customer_ids(tables.customers, tables.orders)


def check_product_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product ids and report whether they produce multiple product mart rows."""
    return keys.find_duplicate_product_ids(ShopTables(spark, data_dir).products)


def check_orphan_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with a null or unknown customer id, which the region mart drops."""
    tables = ShopTables(spark, data_dir)
    return keys.find_orphan_orders(tables.orders, tables.customers, "customer_id")


def check_orphan_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with a null or unknown product id, which the product mart drops."""
    tables = ShopTables(spark, data_dir)
    return keys.find_orphan_orders(tables.orders, tables.products, "product_id")


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses, regions, product names and categories that are not among the allowed values."""
    return values.find_domain_violations(ShopTables(spark, data_dir).raw())


def check_month_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or malformed keys in the month mart, with the affected revenue."""
    return values.find_malformed_months(
        MONTH_MART.build(ShopTables(spark, data_dir).orders)
    )


def check_date_range(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Summarize orders and revenue outside the year that the marts are expected to cover."""
    return values.summarize_orders_outside_year(
        ShopTables(spark, data_dir).orders, year
    )


def check_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three mart totals, attributing discrepancies to unmatched and duplicate ids."""
    tables = ShopTables(spark, data_dir)
    return reconcile(tables.orders, tables.customers, tables.products)


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price differs from the list price."""
    tables = ShopTables(spark, data_dir)
    return values.find_price_mismatches(tables.orders, tables.products)


def order_outliers(
    spark: SparkSession,
    data_dir: str,
    price_factor: float = 5.0,
    quantity_factor: float = 100.0,
) -> DataFrame:
    """Find price and quantity outliers relative to the product median, such as a misplaced decimal point."""
    return suspects.find_outliers(
        ShopTables(spark, data_dir).orders, price_factor, quantity_factor
    )


def check_double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical purchases completed under different order ids, which id uniqueness checks miss."""
    return suspects.find_double_submissions(ShopTables(spark, data_dir).orders)


def validated_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated valid orders, quarantine the rest, and return each distinct row with its verdict."""
    tables = ShopTables(spark, data_dir)
    validation = validate(
        tables.orders,
        tables.customers,
        tables.products,
        output_dir or new_scratch_path(spark),
    )
    log.info("order rows per verdict: %s", validation.counts())
    return validation.rows


def mart_fault_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue impact of duplicate and invalid rows for each region, product and month."""
    tables = ShopTables(spark, data_dir)
    return measure_invalid_data_impact(tables.orders, tables.customers, tables.products)


def id_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unknown customer and product ids, with the affected revenue."""
    tables = ShopTables(spark, data_dir)
    customer_repairs = repairs.suggest_id_repairs(
        tables.orders, tables.customers, "customer_id"
    )
    return customer_repairs.unionByName(
        repairs.suggest_id_repairs(tables.orders, tables.products, "product_id")
    )


def value_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for invalid statuses, regions, product names and categories."""
    return repairs.suggest_value_repairs(ShopTables(spark, data_dir).raw())


def order_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the status, product and quantity distributions."""
    return monthly_drift(
        ShopTables(spark, data_dir).orders, ["status", "product_id", "quantity"]
    )
