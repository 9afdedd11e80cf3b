"""Revenue reports for completed orders: totals, shares, top products and order value distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    try_divide,
)

from tillmart.functions import money
from tillmart.functions.dates import month_label, month_start
from tillmart.functions.orders import filter_completed, order_cents, order_value
from tillmart.operators.dimensions import weighted, with_region
from tillmart.operators.ranking import (
    with_lower_counts,
    exact_percentiles,
    top_per_group,
)
from tillmart.storage.scratch import materialize


def compute_sales_kpis(orders: DataFrame) -> DataFrame:
    """Return exactly one row with total orders, buyers, units, revenue, average order value and the date range."""
    total_cents = money.total(order_cents())
    return filter_completed(orders).agg(
        count("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("buyers"),
        F.sum("quantity").alias("units_sold"),
        money.to_dollars(total_cents).alias("total_revenue"),
        money.to_dollars(try_divide(total_cents, count(order_value()))).alias(
            "avg_order_value"
        ),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def get_top_products(product_mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` product mart rows by revenue, ranked from 1."""
    sort_cols = [desc("total_revenue"), "product_id", "product_name", "category"]
    rank = row_number().over(Window.orderBy(*sort_cols))
    return (
        product_mart.orderBy(*sort_cols).limit(top_n).select(rank.alias("place"), "*")
    )


def compute_region_shares(region_mart: DataFrame) -> DataFrame:
    """Compute each region's revenue share, order share and revenue rank. Ties get the same rank."""
    regions = materialize(region_mart.select("region", "total_orders", "total_revenue"))
    overall_revenue = regions.agg(
        money.total(money.to_cents("total_revenue")) / 100
    ).scalar()
    overall_order_count = regions.agg(F.sum("total_orders")).scalar()
    return with_lower_counts(regions, {"ahead": -col("total_revenue")}).select(
        *regions.columns,
        try_divide(col("total_revenue"), overall_revenue).alias("revenue_share"),
        try_divide(col("total_orders"), overall_order_count).alias("order_share"),
        (col("ahead") + 1).cast("int").alias("revenue_rank"),
    )


def get_top_products_per_region(
    orders: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by revenue for each region and month."""
    monthly_sales = (
        with_region(filter_completed(orders, "product_id", "order_date"), customers)
        .groupBy("region", month_start().alias("month"), "product_id")
        .agg(
            coalesce(F.sum(weighted("quantity")), lit(0)).alias("units_sold"),
            money.to_dollars(money.total_or_zero(weighted(order_cents()))).alias(
                "revenue"
            ),
        )
    )
    top_products = top_per_group(
        monthly_sales, ["region", "month"], [desc("revenue"), "product_id"], top_n
    )
    return top_products.select(
        "region",
        month_label().alias("month"),
        "place",
        "product_id",
        "units_sold",
        "revenue",
    )


def compute_order_value_percentiles(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the exact quartiles and 90th and 99th percentiles of order value per region."""
    order_values = filter_completed(orders, "quantity", "unit_price").select(
        "customer_id", order_value().alias("value")
    )
    return exact_percentiles(
        with_region(order_values, customers), ["region"], percents=(25, 50, 75, 90, 99)
    )
