"""Order reports covering all statuses, including those excluded from the marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when, zeroifnull

from tillmart.functions import money
from tillmart.functions.dates import day_band
from tillmart.functions.orders import order_cents, order_value
from tillmart.operators.dimensions import (
    region_weights,
    weighted,
    with_category,
    with_region,
)
from tillmart.operators.skew import lookup_join
from tillmart.schemas import CANCELLED, COMPLETED, PENDING
from tillmart.storage.scratch import materialize


def summarize_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate rows, orders, units and value by raw status, with each status's share of all rows."""
    by_status = materialize(
        orders.groupBy("status").agg(
            count("*").alias("order_rows"),
            count("order_id").alias("total_orders"),
            F.sum("quantity").alias("units"),
            money.to_dollars(money.total(order_cents())).alias("total_value"),
        )
    )
    return by_status.withColumn(
        "row_share", col("order_rows") / by_status.agg(F.sum("order_rows")).scalar()
    )


def join_dimensions(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each order to every matching customer and product row, dropping unmatched orders."""
    customer_dim = customers.select(
        "customer_id", col("name").alias("customer_name"), "region"
    )
    product_dim = products.withColumnRenamed("unit_price", "list_price")
    return lookup_join(
        lookup_join(orders, customer_dim, "customer_id"), product_dim, "product_id"
    ).select(
        *("order_id", "order_date", "status"),
        *("customer_id", "customer_name", "region"),
        *("product_id", "product_name", "category"),
        *("quantity", "unit_price", "list_price"),
        order_value().alias("order_value"),
    )


def compute_cancellation_rates(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the cancellation rate and lost value by region and category, over completed and cancelled orders."""
    settled_orders = orders.filter(col("status").isin(COMPLETED, CANCELLED))
    is_cancelled = col("status") == CANCELLED
    settled_rows = F.sum("weight")
    cancelled_rows = F.sum(weighted(is_cancelled.cast("long")))
    return (
        with_category(with_region(settled_orders, customers), products)
        .groupBy("region", "category")
        .agg(
            settled_rows.alias("settled_rows"),
            cancelled_rows.alias("cancelled_rows"),
            (cancelled_rows / settled_rows).alias("cancel_rate"),
            money.to_dollars(
                money.total_or_zero(when(is_cancelled, weighted(order_cents())))
            ).alias("lost_value"),
        )
    )


def compute_backlog_aging(
    orders: DataFrame, customers: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate pending orders, customers and value by region and age band as of the report date."""
    age_band = day_band(
        datediff(lit(report_date), "order_date"), negative="future", limits=(7, 30, 90)
    )
    per_customer = (
        orders.filter(col("status") == PENDING)
        .groupBy("customer_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("order_rows"),
            F.sum(zeroifnull(order_value())).alias("value"),
            F.min("order_date").alias("oldest_date"),
        )
    )
    return (
        per_customer.join(region_weights(customers), "customer_id")
        .groupBy("region", "age_band")
        .agg(
            F.sum(weighted("order_rows")).alias("order_rows"),
            count("*").alias("customers"),
            F.sum(weighted("value")).alias("pending_value"),
            F.min("oldest_date").alias("oldest_date"),
        )
    )
