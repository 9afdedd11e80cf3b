"""A data dictionary for assistants that write queries, generated from the tables so it stays up to date."""

from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from tillmart.operators.columns import count_values, aggregate_per_column
from tillmart.operators.skew import lookup_join
from tillmart.plans.marts import MARTS, MONTH_MART, PRODUCT_MART, REGION_MART
from tillmart.plans.publish import published_name
from tillmart.schemas import ANALYST_RAW_NAMESPACE
from tillmart.storage.scratch import materialize

# The marts from the last successful run; in-progress or interrupted runs do not affect them.
MART_NAMES = {mart: published_name(mart) for mart in MARTS}

_TABLE_DESCRIPTIONS = {
    f"{ANALYST_RAW_NAMESPACE}.orders": "orders of every status, as delivered",
    f"{ANALYST_RAW_NAMESPACE}.customers": "accounts, as delivered",
    f"{ANALYST_RAW_NAMESPACE}.products": "the catalogue, as delivered",
    MART_NAMES[REGION_MART]: "completed orders of known customers, summed per region",
    MART_NAMES[PRODUCT_MART]: "completed orders of known products, summed per product",
    MART_NAMES[MONTH_MART]: "all completed orders, summed per month",
}
_COLUMN_DESCRIPTIONS = {
    "order_id": "meant to identify an order, but may repeat",
    "customer_id": "joins orders to customers",
    "product_id": "joins orders to products",
    "quantity": "units in the order",
    "unit_price": "USD per unit: as charged in orders, as listed in products",
    "order_date": "the day on which the order was placed",
    "status": "only exactly 'completed' counts as revenue",
    "name": "the account holder, personal data",
    "email": "their address, personal data",
    "region": "the customer's sales region",
    "signup_date": "the day on which the account was opened",
    "product_name": "the kind of article, shared by many ids",
    "category": "the article's department",
    "month": "the calendar month as yyyy-MM",
    "total_orders": "completed orders that have an id",
    "units_sold": "units in completed orders",
    "total_revenue": "quantity times the price charged, in USD",
    "avg_order_value": "revenue per order, in USD",
}
_QUERY_INSTRUCTIONS = (
    "Send one Spark SQL SELECT at a time, with the table names below. Prefer the summed tables for revenue "
    "and trends; use the delivered ones for single orders, customers and statuses."
)
_CATEGORICAL_COLUMNS = ("status", "region", "product_name", "category")
# Marts are pre-aggregated to one row per value, so weight each row by its sales volume.
_WEIGHT_COLUMNS = {
    MART_NAMES[REGION_MART]: "total_orders",
    MART_NAMES[PRODUCT_MART]: "units_sold",
}
# A comma in a quoted name shifts the customer's email, or the rest of their name, into the region column.
_MISALIGNED_VALUE_PATTERN = '[@"]'


def _build_column_stats(table: DataFrame, column: str) -> dict[str, Column]:
    has_range = dict(table.dtypes)[column] != "string" or column == "month"
    min_value, max_value = (
        (F.min(column), F.max(column)) if has_range else (lit(None), lit(None))
    )
    return {
        "null_count": count_if(col(column).isNull()),
        "meaning": lit(_COLUMN_DESCRIPTIONS[column]),
        "lowest": min_value.cast("string"),
        "highest": max_value.cast("string"),
    }


def build_table_guide(spark: SparkSession, min_share: float = 0.01) -> DataFrame:
    """Return one row per column of the six published tables, with its description, null count and range.

    For a categorical column, `common_values` is a JSON array of values with a share of at least `min_share`
    (must be positive), most frequent first, or null if there are none. Values that look like PII are never
    listed. `unlisted_values` counts the omitted values, so a partial list is not mistaken for a complete one.
    """
    tables = {name: spark.table(name) for name in _TABLE_DESCRIPTIONS}
    stats_dfs = [
        aggregate_per_column(name, table, partial(_build_column_stats, table))
        for name, table in tables.items()
    ]
    count_dfs = [
        count_values(
            name,
            table,
            [column for column in table.columns if column in _CATEGORICAL_COLUMNS],
            _WEIGHT_COLUMNS.get(name),
        )
        for name, table in tables.items()
    ]
    keys = ["table_name", "column_name"]
    value_counts = materialize(reduce(DataFrame.unionByName, count_dfs))
    totals = materialize(
        value_counts.groupBy(*keys).agg(F.sum("row_count").alias("total"))
    )
    is_listed = (try_divide("row_count", "total") >= min_share) & ~col(
        "column_value"
    ).rlike(_MISALIGNED_VALUE_PATTERN)
    listed_values = sort_array(
        collect_list(when(is_listed, struct(-col("row_count"), "column_value")))
    )
    common_values = (
        lookup_join(value_counts, totals, keys)
        .groupBy(*keys)
        .agg(
            nullif(to_json(listed_values["column_value"]), lit("[]")).alias(
                "common_values"
            ),
            (count("column_value") - size(listed_values)).alias("unlisted_values"),
        )
    )
    return reduce(DataFrame.unionByName, stats_dfs).join(common_values, keys, "left")


def _format_column(column: Row) -> str:
    details = [
        column.meaning,
        column.lowest and f"from {column.lowest} to {column.highest}",
        column.common_values and f"mostly {column.common_values}",
        column.unlisted_values and f"{column.unlisted_values} values not listed",
        column.null_count and f"{column.null_count} null",
    ]
    return (
        f"  {column.column_name} {column.data_type}: {'; '.join(filter(None, details))}"
    )


def format_guide(guide: DataFrame) -> str:
    """Format the guide's 28 rows as plain text for an assistant's prompt."""
    rows = sorted(
        guide.collect(),
        key=lambda row: (
            list(_TABLE_DESCRIPTIONS).index(row.table_name),
            row.column_position,
        ),
    )
    lines = [_QUERY_INSTRUCTIONS]
    for (name, row_count), table_rows in groupby(
        rows, key=lambda row: (row.table_name, row.row_count)
    ):
        lines += [
            "",
            f"{name} ({row_count} rows): {_TABLE_DESCRIPTIONS[name]}",
            *map(_format_column, table_rows),
        ]
    return "\n".join(lines)
