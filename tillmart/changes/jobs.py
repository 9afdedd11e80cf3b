"""Jobs over the change feeds in a data directory. Jobs that write a table resume when given the same `output_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmart.changes.customers import (
    RegionHistory,
    count_region_changes,
    revenue_by_region_at_order_time,
)
from tillmart.changes.feeds import compute_delivery_lags, compute_status_transitions
from tillmart.changes.marts import IncrementalMarts
from tillmart.changes.orders import OrderStore
from tillmart.changes.retention import AccountTables
from tillmart.functions.dates import utc_date
from tillmart.plans.marts import union_marts
from tillmart.schemas import CUSTOMERS_SCHEMA
from tillmart.sources.replay import split_into_batches
from tillmart.sources.tables import ShopTables
from tillmart.storage.scratch import resolve_output_location


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order change feed into the stored orders and return the full merged table."""
    tables = ShopTables(spark, data_dir)
    store = OrderStore(
        spark, resolve_output_location(spark, output_dir, "current_orders")
    )
    store.create(tables.orders)
    store.merge(tables.order_updates)
    return store.read()


def incremental_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Build the three marts, then update them incrementally from the order change feed in batches of whole days."""
    tables = ShopTables(spark, data_dir)
    marts = IncrementalMarts(
        resolve_output_location(spark, output_dir, "incremental"),
        tables.customers,
        tables.products,
    )
    marts.create(tables.orders)
    for batch in split_into_batches(
        tables.order_updates, utc_date("received_at"), batches
    ):
        marts.apply(batch)
    return union_marts(marts.read())


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge customer updates, in arrival order, into an SCD Type 2 history of each customer's region."""
    tables = ShopTables(spark, data_dir)
    history = RegionHistory(
        spark, resolve_output_location(spark, output_dir, "customer_history")
    )
    history.create(tables.customers)
    for batch in split_into_batches(
        tables.customer_updates, utc_date("received_at"), batches
    ):
        history.merge(batch)
    return history.read()


def customer_data_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Erase the names and emails of accounts inactive since the cutoff from the stored customers and their updates."""
    tables = ShopTables(spark, data_dir)
    accounts = AccountTables(
        spark, resolve_output_location(spark, output_dir, "accounts")
    )
    accounts.create(tables.customers, tables.customer_updates)
    accounts.erase_inactive(cutoff, [tables.orders, tables.order_updates])
    customers, updates = (
        df.withColumn("source_table", lit(name)) for name, df in accounts.read().items()
    )
    combined = customers.unionByName(updates, allowMissingColumns=True)
    return combined.select(
        "source_table", "update_id", *CUSTOMERS_SCHEMA.names, "erased"
    )


def revenue_by_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's region as of the order date."""
    tables = ShopTables(spark, data_dir)
    return revenue_by_region_at_order_time(
        tables.orders, tables.customers, tables.customer_updates
    )


def customer_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who move from one region to another in each month."""
    tables = ShopTables(spark, data_dir)
    return count_region_changes(tables.customers, tables.customer_updates)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure how long they take."""
    return compute_status_transitions(ShopTables(spark, data_dir).order_updates)


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's delivery lag and redeliveries, to help choose a stream's allowed lateness."""
    tables = ShopTables(spark, data_dir)
    return compute_delivery_lags(
        {
            "order_updates": tables.order_updates,
            "customer_updates": tables.customer_updates,
        }
    )
