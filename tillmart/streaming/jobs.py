"""Entry points that run the streaming jobs against a data folder.

Each job replays a stored table by writing it to a landing folder in batches of whole days. After each
batch, the query resumes from its checkpoint, processes the available files, and stops.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmart.functions.dates import utc_date
from tillmart.schemas import ORDERS_SCHEMA
from tillmart.sources.archive import restore_files
from tillmart.sources.delimited import read_folder_stream
from tillmart.sources.replay import split_into_batches
from tillmart.sources.tables import ShopTables, read_parquet_stream
from tillmart.storage.scratch import new_scratch_path
from tillmart.streaming.activity import HourlyActivity, ProductLeaderboard
from tillmart.streaming.base import StreamingTable
from tillmart.streaming.files import OrderFileLoader
from tillmart.streaming.marts import StreamingMonthMart, StreamingRegionMart
from tillmart.streaming.settlement import SettlementTracker

NUM_BATCHES = 3


def _replay(
    table: StreamingTable, source_df: DataFrame, day: Column, batches: int
) -> DataFrame:
    landing_dir = new_scratch_path(table.spark)
    for batch_df in split_into_batches(source_df, day, batches):
        batch_df.write.mode("append").parquet(landing_dir)
        table.start(
            read_parquet_stream(table.spark, landing_dir, source_df.schema)
        ).awaitTermination()
    return table.read()


def _replay_order_updates(
    table: StreamingTable, data_dir: str, batches: int
) -> DataFrame:
    return _replay(
        table,
        ShopTables(table.spark, data_dir).order_updates,
        utc_date("received_at"),
        batches,
    )


def stream_ingest_orders(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Ingest order CSV files into a typed table as they arrive, loading each line exactly once."""
    landing_dir = new_scratch_path(spark)
    loader = OrderFileLoader(spark, new_scratch_path(spark))
    for lines_df in split_into_batches(
        ShopTables(spark, data_dir).file_lines("orders"), utc_date("landed_at"), batches
    ):
        restore_files(lines_df, landing_dir, ORDERS_SCHEMA)
        loader.start(read_folder_stream(spark, landing_dir)).awaitTermination()
    return loader.read()


def stream_revenue_by_region(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Incrementally update the region mart from a stream of orders and the static customer table."""
    tables = ShopTables(spark, data_dir)
    mart = StreamingRegionMart(spark, new_scratch_path(spark), tables.customers)
    return _replay(mart, tables.orders, col("order_date"), batches)


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Incrementally update monthly revenue from order changes, retracting cancelled or corrected amounts."""
    return _replay_order_updates(
        StreamingMonthMart(spark, new_scratch_path(spark)), data_dir, batches
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Count deduplicated order changes per hour and status, routing late arrivals to a side output."""
    return _replay_order_updates(
        HourlyActivity(spark, new_scratch_path(spark)), data_dir, batches
    )


def stream_settlement_watch(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Track pending orders in the change feed and report each as settled on time, overdue or open."""
    return _replay_order_updates(
        SettlementTracker(spark, new_scratch_path(spark)), data_dir, batches
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Maintain a leaderboard of the products with the most completed orders per 24-hour sliding window."""
    return _replay_order_updates(
        ProductLeaderboard(spark, new_scratch_path(spark)), data_dir, batches
    )
