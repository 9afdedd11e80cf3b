"""Value-level checks for domains, month keys, dates and prices. Each check returns its violations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from tillmart import schemas
from tillmart.functions import money
from tillmart.functions.orders import is_completed, order_cents
from tillmart.operators.columns import count_values
from tillmart.operators.skew import lookup_join

Domains = Mapping[str, Mapping[str, Sequence[str]]]

EXPECTED_DOMAINS: Domains = {
    "raw_orders": {"status": schemas.STATUSES},
    "raw_customers": {"region": schemas.REGIONS},
    "raw_products": {
        "product_name": schemas.PRODUCT_NAMES,
        "category": schemas.CATEGORIES,
    },
}


def allowed_values(domains: Domains) -> Column:
    """Return the array of allowed values for a row's `table_name` and `column_name`."""
    domain_exprs = [
        when(
            (col("table_name") == table) & (col("column_name") == column),
            lit(list(values)),
        )
        for table, columns in domains.items()
        for column, values in columns.items()
    ]
    return coalesce(*domain_exprs)


def find_domain_violations(
    tables: Mapping[str, DataFrame], domains: Domains = EXPECTED_DOMAINS
) -> DataFrame:
    """Count occurrences of each value (including null) outside its column's domain."""
    counts = reduce(
        DataFrame.unionByName,
        (count_values(name, tables[name], list(domains[name])) for name in domains),
    )
    is_allowed = array_contains(allowed_values(domains), col("column_value"))
    return counts.filter(~is_allowed.eqNullSafe(True)).withColumnRenamed(
        "column_value", "bad_value"
    )


def find_malformed_months(month_mart: DataFrame) -> DataFrame:
    """Return month mart rows whose key is null or not a valid yyyy-MM month."""
    month = col("month")
    reason = when(month.isNull(), "missing").when(
        ~month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), "malformed"
    )
    flagged = month_mart.select(
        "month", reason.alias("reason"), "total_orders", "total_revenue"
    )
    return flagged.filter(col("reason").isNotNull())


def summarize_orders_outside_year(orders: DataFrame, year: int) -> DataFrame:
    """Return yearly order counts and completed revenue for orders outside `year`, including null dates."""
    return (
        orders.filter(~F.year("order_date").eqNullSafe(year))
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            count("*").alias("order_rows"),
            count_if(is_completed()).alias("completed_rows"),
            money.to_dollars(
                money.total_or_zero(when(is_completed(), order_cents()))
            ).alias("completed_revenue"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def find_price_mismatches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return orders whose unit price differs from a list price of their product, with the difference."""
    list_prices = products.select("product_id", col("unit_price").alias("list_price"))
    difference = col("unit_price") - col("list_price")
    return (
        lookup_join(orders, list_prices, "product_id")
        .filter(col("unit_price") != col("list_price"))
        .select(
            *(
                "order_id",
                "product_id",
                "status",
                "quantity",
                "unit_price",
                "list_price",
            ),
            difference.alias("price_difference"),
            (col("quantity") * difference).alias("value_difference"),
            try_divide("unit_price", "list_price").alias("price_ratio"),
        )
    )
