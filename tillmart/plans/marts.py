"""The three revenue marts.

Each mart is built in two steps: compute additive *totals*, then derive the rounded output rows.
The full refresh, the incremental refresh and the streaming jobs share these steps, which keeps
them consistent. Orders are pre-aggregated by ID before the dimension join, so even the largest
customer contributes only one row per task to the shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    grouping,
    lit,
    try_divide,
    when,
)

from tillmart.functions import money
from tillmart.functions.dates import month_label, month_start
from tillmart.functions.orders import filter_completed, order_cents
from tillmart.operators.dimensions import count_dimension_rows
from tillmart.schemas import MART_NAMESPACE
from tillmart.storage.scratch import materialize
from tillmart.storage.tables import PARQUET, replace_processed_table

_COUNT_COLUMNS = ("order_rows", "total_orders", "quantity_rows", "units", "value_rows")


def order_contributions(orders: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute each completed order's contribution to the mart totals. A `sign` of -1 retracts it."""

    def non_null_flag(value: Column) -> Column:
        return value.isNotNull().cast("long")

    measures = {
        "order_rows": lit(1).cast("long"),
        "total_orders": non_null_flag(col("order_id")),
        "quantity_rows": non_null_flag(col("quantity")),
        "units": col("quantity").cast("long"),
        "value_rows": non_null_flag(col("quantity") * col("unit_price")),
        "cents": order_cents(),
    }
    signed_measures = {name: measure * sign for name, measure in measures.items()}
    return filter_completed(orders).withColumns(
        {"month": month_start(), **signed_measures}
    )


def _sum_expressions() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        money.total("cents").alias("cents"),
    ]


def sum_by_keys(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum order contributions or existing totals, grouped by `keys`."""
    return totals.groupBy(*keys).agg(*_sum_expressions())


@dataclass(frozen=True)
class Mart:
    """A mart that aggregates orders by `grain`, optionally mapped to its `keys` through a `dimension` table."""

    name: str
    grain: str
    dimension: str | None
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"{MART_NAMESPACE}.{self.name}"

    def pick(self, subtotals: DataFrame) -> DataFrame:
        """Filter the output of `compute_subtotals` to this mart's grain."""
        return subtotals.filter(col("grain") == self.grain)

    def totals(
        self,
        subtotals: DataFrame,
        dimensions: Mapping[str, DataFrame],
        *extra_keys: str,
    ) -> DataFrame:
        """Roll up this grain's subtotals by the mart keys and `extra_keys`. An ID counts once per dimension row."""
        if self.dimension is None:
            return subtotals.select(*self.keys, *extra_keys, *_COUNT_COLUMNS, "cents")
        attributes = [key for key in self.keys if key != self.grain]
        dimension_counts = count_dimension_rows(
            dimensions[self.dimension], self.grain, *attributes
        )
        # Force a sort-merge join. Both sides have a row per ID but can look broadcastable from their
        # compressed file size, and a broadcast would expand them to many times that size on the driver.
        joined = dimension_counts.join(subtotals.hint("merge"), self.grain)
        weighted_measures = {
            name: col(name) * col("listings") for name in (*_COUNT_COLUMNS, "cents")
        }
        return sum_by_keys(
            joined.withColumns(weighted_measures), *self.keys, *extra_keys
        )

    def rows(self, totals: DataFrame) -> DataFrame:
        """Convert per-key totals to the mart's rounded output rows. A sum with no non-null inputs is null."""
        cents = when(col("value_rows") > 0, col("cents"))
        derived_columns = {
            "month": month_label(),
            "units_sold": when(col("quantity_rows") > 0, col("units")),
            "total_revenue": money.to_dollars(cents),
            "avg_order_value": money.to_dollars(try_divide(cents, col("value_rows"))),
        }
        columns = [
            derived_columns.get(name, col(name)).alias(name)
            for name in (*self.keys, *self.measures)
        ]
        return totals.filter(col("order_rows") > 0).select(*columns)

    def build(self, orders: DataFrame, **dimensions: DataFrame) -> DataFrame:
        """Build the mart from `orders` and its dimension table, passed as a keyword argument."""
        return self.rows(
            self.totals(
                sum_by_keys(order_contributions(orders), self.grain), dimensions
            )
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort for writing: by month ascending (nulls first) if it is a key, otherwise by revenue descending."""
        return df.orderBy(
            asc("month") if "month" in self.keys else desc("total_revenue")
        )

    def replace(
        self, df: DataFrame, processed_location: str, table_format: str = PARQUET
    ) -> DataFrame:
        """Replace the mart's table with `df` and return the written table."""
        return replace_processed_table(
            self.in_order(df), self.name, processed_location, table_format
        )


REGION_MART = Mart(
    name="revenue_by_region",
    grain="customer_id",
    dimension="customers",
    keys=("region",),
    measures=("total_orders", "total_revenue", "avg_order_value"),
)
PRODUCT_MART = Mart(
    name="revenue_by_product",
    grain="product_id",
    dimension="products",
    keys=("product_id", "product_name", "category"),
    measures=("units_sold", "total_revenue"),
)
MONTH_MART = Mart(
    name="monthly_trend",
    grain="month",
    dimension=None,
    keys=("month",),
    measures=("total_orders", "total_revenue"),
)
MARTS = (REGION_MART, PRODUCT_MART, MONTH_MART)
GRAINS = tuple(mart.grain for mart in MARTS)


def compute_subtotals(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum order contributions per customer, per product and per month in a single pass.

    Each grouping set also includes `extra_keys`. The `grain` column identifies a row's grouping set.
    """
    grain = coalesce(*(when(grouping(name) == 0, name) for name in GRAINS)).alias(
        "grain"
    )
    return df.groupingSets(
        [[name, *extra_keys] for name in GRAINS], *GRAINS, *extra_keys
    ).agg(grain, *_sum_expressions())


def build_from_subtotals(
    subtotals: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[Mart, DataFrame]:
    """Build all three marts from materialized subtotals and the current dimension tables."""
    dimensions = {"customers": customers, "products": products}
    return {
        mart: mart.rows(mart.totals(mart.pick(subtotals), dimensions)) for mart in MARTS
    }


def build_all_marts(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[Mart, DataFrame]:
    """Build all three marts from a single scan of `orders`, so they reflect the same input."""
    return build_from_subtotals(
        materialize(compute_subtotals(order_contributions(orders))), customers, products
    )


def union_marts(marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Union the three marts into one DataFrame, filling missing columns with null."""
    labelled_dfs = [
        df.withColumnRenamed(mart.keys[0], "group_key").withColumn(
            "mart", lit(mart.name)
        )
        for mart, df in marts.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    keys = ["mart", "group_key", "product_name", "category"]
    return combined.select(
        *keys, "total_orders", "units_sold", "total_revenue", "avg_order_value"
    )
