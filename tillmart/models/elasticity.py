"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, regr_intercept, regr_slope, trunc

from tillmart.functions import money
from tillmart.functions.orders import filter_completed, order_cents


def price_elasticities(orders: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log average selling price for each product.

    Weeks run from Monday to Sunday. A product needs at least `min_weeks` weeks with sales and a weekly
    price that varies by more than 1%, since a slope cannot be estimated from a constant price.
    """
    weekly_sales = (
        filter_completed(orders, "product_id", "order_date")
        .filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id", trunc("order_date", "week"))
        .agg(
            F.sum("quantity").alias("units"),
            (money.total(order_cents()) / F.sum("quantity")).alias("price_cents"),
        )
    )
    log_units = ln("units")
    log_price = ln(col("price_cents") / 100)
    return (
        weekly_sales.groupBy("product_id")
        .agg(
            count("*").alias("weeks"),
            F.round(regr_slope(log_units, log_price), 6).alias("elasticity"),
            F.round(regr_intercept(log_units, log_price), 6).alias("intercept"),
            (100 * F.max("price_cents") > 101 * F.min("price_cents")).alias(
                "price_moved"
            ),
        )
        .filter((col("weeks") >= min_weeks) & col("price_moved"))
        .drop("price_moved")
    )
