"""Cube of completed revenue by region, category and month, with exact distinct buyer counts.

A distinct count inside a cube would shuffle each buyer's rows eight times. Instead, one row per
buyer is flagged for each subtotal. This makes buyer counts additive like any other measure, so
only the small finest-grain aggregate is expanded.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, grouping_id, lit, row_number

from tillmart.functions import money
from tillmart.functions.dates import month_label, month_start
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.operators.dimensions import region_weights, weighted, with_category

_DIMENSIONS = ("region", "category", "month")


def _is_first_buyer_row(partition_cols: list[str], order_cols: list[str]) -> Column:
    return (
        row_number().over(
            Window.partitionBy("customer_id", *partition_cols).orderBy(*order_cols)
        )
        == 1
    )


def _buyer_cells(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate to one row per buyer and finest-grain cell, so category and month cardinality bound any skew."""
    purchases = (
        with_category(filter_completed(orders, "customer_id"), products)
        .groupBy("customer_id", "category", month_start().alias("month"))
        .agg(
            F.sum(weighted(col("order_id").isNotNull().cast("long"))).alias("orders"),
            F.sum(weighted("quantity")).alias("units"),
            money.total(weighted(order_cents())).alias("cents"),
        )
        .withColumn("first_of_all", _is_first_buyer_row([], ["category", "month"]))
        .withColumn("first_in_category", _is_first_buyer_row(["category"], ["month"]))
        .withColumn("first_in_month", _is_first_buyer_row(["month"], ["category"]))
    )
    customer_regions = region_weights(customers).withColumn(
        "first_region", _is_first_buyer_row([], ["region"])
    )
    return purchases.join(customer_regions, "customer_id")


def _buyers_per_level() -> Column:
    """Return an array of the buyer counts a finest-grain cell contributes at each grouping level, 0 to 7."""
    all_rows = lit(True)
    region_flags = [all_rows, col("first_region")]
    category_month_flags = [
        all_rows,
        col("first_in_category"),
        col("first_in_month"),
        col("first_of_all"),
    ]
    return array(
        *(
            count_if(left & right)
            for left, right in product(region_flags, category_month_flags)
        )
    )


def revenue_subtotals(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers, units and revenue for every grouping set of region, category and month.

    `grouping_level` is a bitmask of the rolled-up dimensions: 4 for region, 2 for category and 1 for month.
    """
    base_aggregates = (
        _buyer_cells(orders, customers, products)
        .groupBy(*_DIMENSIONS)
        .agg(
            F.sum(weighted("orders")).alias("orders"),
            _buyers_per_level().alias("buyers"),
            F.sum(weighted("units")).alias("units"),
            money.total(weighted("cents")).alias("cents"),
        )
        .withColumn("month", month_label())
    )
    grouping_level = grouping_id().cast("int")
    buyer_counts = array(
        *(F.sum(col("buyers")[level]) for level in range(2 ** len(_DIMENSIONS)))
    )
    subtotals = base_aggregates.cube(*_DIMENSIONS).agg(
        grouping_level.alias("grouping_level"),
        F.sum("orders").alias("total_orders"),
        buyer_counts[grouping_level].alias("buyers"),
        F.sum("units").alias("units_sold"),
        money.to_dollars(money.total("cents")).alias("revenue"),
    )
    return subtotals.select(
        "grouping_level",
        *_DIMENSIONS,
        "total_orders",
        "buyers",
        "units_sold",
        "revenue"
    )
