"""Market basket analysis and identity resolution jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.graphs.baskets import (
    compute_pair_associations,
    find_frequent_itemsets,
    compute_product_pagerank,
    build_daily_baskets,
)
from tillmart.graphs.identity import cluster_accounts
from tillmart.sources.tables import ShopTables


def product_pairs(
    spark: SparkSession, data_dir: str, least_baskets: int = 3
) -> DataFrame:
    """Return product pairs bought by the same customer on the same day, with confidence and lift."""
    return compute_pair_associations(
        build_daily_baskets(ShopTables(spark, data_dir).orders), least_baskets
    )


def product_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return compute_product_pagerank(
        build_daily_baskets(ShopTables(spark, data_dir).orders), iterations
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, least_support: float = 0.0003
) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return find_frequent_itemsets(
        build_daily_baskets(ShopTables(spark, data_dir).orders), least_support
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by a shared current or historical email address."""
    tables = ShopTables(spark, data_dir)
    columns = ["customer_id", "email"]
    return cluster_accounts(
        tables.customers.select(*columns).union(
            tables.customer_updates.select(*columns)
        )
    )
