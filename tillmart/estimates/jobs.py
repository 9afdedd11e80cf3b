"""Approximate aggregation jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.estimates import sampling, sketches
from tillmart.sources.tables import ShopTables
from tillmart.storage.scratch import new_scratch_path
from tillmart.storage.tables import replace_processed_table


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a buyer sketch per product and month, and estimate distinct buyers with subtotals and a grand total."""
    buyer_sketches = sketches.build_buyer_sketches(ShopTables(spark, data_dir).orders)
    return sketches.estimate_buyer_totals(
        replace_processed_table(
            buyer_sketches, "buyer_sketches", output_dir or new_scratch_path(spark)
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value for each month."""
    return sketches.monthly_value_quantiles(ShopTables(spark, data_dir).orders)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, least_share: float = 0.005
) -> DataFrame:
    """Find the customers and products that account for a large share of all orders (heavy hitters)."""
    return sketches.find_heavy_hitters(
        ShopTables(spark, data_dir).orders, ["customer_id", "product_id"], least_share
    )


def approx_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column cheaply, using approximate distinct counts."""
    return sketches.approx_profile(ShopTables(spark, data_dir).raw())


def sampled_revenue_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    probability: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Store a random sample of the orders, and estimate monthly revenue from it."""
    orders = ShopTables(spark, data_dir).orders
    sample = sampling.draw_sample(orders, probability, seed)
    stored_sample = replace_processed_table(
        sample, "order_sample", output_dir or new_scratch_path(spark)
    )
    return sampling.estimate_monthly_revenue(stored_sample, orders)
