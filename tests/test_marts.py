"""Tests for the three marts, using data small enough to verify by hand."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    customer,
    create_df,
    order,
    get_executed_plan,
    product,
    collect_sorted_rows,
)
from tillmart.functions import money
from tillmart.plans.facts import replace_order_facts
from tillmart.plans.marts import MONTH_MART, PRODUCT_MART, REGION_MART
from tillmart.plans.refresh import replace_marts
from tillmart.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from tillmart.sources.tables import ShopTables

FEBRUARY = date(2024, 2, 9)
SALES = [
    order("o1", "c1", "p1", 2, 10.005),
    order("o1", "c1", "p1", 2, 10.005),
    order(None, "c2", "p2", 1, 5.0, FEBRUARY),
    order("o3", "c1", "p1", 4, None, FEBRUARY),
    order("o4", "unknown", "unknown", 1, 7.0, FEBRUARY),
    order("o5", "c3", "p3", None, 3.0, None),
    *(
        order("o6", status=status)
        for status in ("pending", "Completed", " completed", None)
    ),
]
ACCOUNTS = [
    customer("c1"),
    customer("c2", "South"),
    customer("c2", "South"),
    customer("c3", None),
    customer(None),
]
CATALOGUE = [
    product("p1", price=99.0),
    product("p2", "Laptop"),
    product("p2", "Monitor"),
    product("p3", None),
]


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    tables = (
        create_df(spark, SALES, ORDERS_SCHEMA),
        create_df(spark, ACCOUNTS, CUSTOMERS_SCHEMA),
        create_df(spark, CATALOGUE, PRODUCTS_SCHEMA),
    )
    return replace_marts(*tables, str(tmp_path_factory.mktemp("processed")))


def test_region_mart_drops_unmatched_customers_and_double_counts_duplicates(marts):
    assert collect_sorted_rows(marts[REGION_MART]) == [
        (None, 1, None, None),
        ("North", 3, 40.02, 20.01),
        ("South", 0, 10.0, 5.0),
    ]


def test_product_mart_uses_order_price_and_groups_by_id_and_name(marts):
    assert collect_sorted_rows(marts[PRODUCT_MART].drop("category")) == [
        ("p1", "Mouse", 8, 40.02),
        ("p2", "Laptop", 1, 5.0),
        ("p2", "Monitor", 1, 5.0),
        ("p3", None, None, None),
    ]


def test_month_mart_keeps_unmatched_and_undated_orders(marts):
    assert collect_sorted_rows(marts[MONTH_MART]) == [
        (None, 1, None),
        ("2024-01", 2, 40.02),
        ("2024-02", 2, 12.0),
    ]


@pytest.mark.parametrize(
    ("mart", "column", "expected"),
    [
        (REGION_MART, "total_revenue", [40.02, 10.0, None]),
        (PRODUCT_MART, "total_revenue", [40.02, 5.0, 5.0, None]),
        (MONTH_MART, "month", [None, "2024-01", "2024-02"]),
    ],
)
def test_marts_are_written_as_sorted_snappy_parquet(marts, mart, column, expected):
    files = [
        pq.ParquetFile(urlparse(url).path) for url in sorted(marts[mart].inputFiles())
    ]
    assert [
        value for file in files for value in file.read()[column].to_pylist()
    ] == expected
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "SNAPPY"
    }


def test_replace_is_atomic_and_existing_readers_keep_their_snapshot(spark, tmp_path):
    def replace_mart(price):
        return MONTH_MART.replace(
            MONTH_MART.build(create_df(spark, [order(price=price)], ORDERS_SCHEMA)),
            str(tmp_path),
        )

    snapshot_df = replace_mart(1.0)
    replace_mart(2.0)
    with pytest.raises(Exception, match="half way"):
        MONTH_MART.replace(
            snapshot_df.filter(raise_error(lit("half way")).isNull()), str(tmp_path)
        )
    assert collect_sorted_rows(snapshot_df) == [("2024-01", 1, 1.0)]
    assert collect_sorted_rows(spark.table(MONTH_MART.table)) == [("2024-01", 1, 2.0)]


def test_amounts_round_half_away_from_zero_by_decimal_value(spark):
    expected = {
        1.005: 1.01,
        2.675: 2.68,
        0.125: 0.13,
        -0.125: -0.13,
        1.0049: 1.0,
        19.99: 19.99,
    }
    amounts_df = create_df(spark, [(amount,) for amount in expected], "amount double")
    assert (
        dict(
            amounts_df.select(
                "amount", money.to_dollars(money.to_cents("amount"))
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_half_cent_total_is_independent_of_partitioning(spark, partitions):
    price = when(col("id") == 0, 0.005).otherwise((col("id") % 1000) / 100)
    prices_df = spark.range(0, 100_000, 1, partitions).select(price.alias("price"))
    assert (
        prices_df.agg(money.to_dollars(money.total(money.to_cents("price")))).first()[0]
        == 499_500.01
    )


def test_marts_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    tables = ShopTables(spark, sample_dir)
    plan = get_executed_plan(
        REGION_MART.build(tables.orders, customers=tables.customers)
    )
    assert "EqualTo(status,completed)" in plan
    assert "struct<customer_id:string,region:string>" in plan
    assert "product_id" not in plan


def test_order_facts_replace_is_idempotent_and_month_filter_prunes_partitions(
    spark, tmp_path
):
    orders_df = create_df(spark, SALES, ORDERS_SCHEMA)
    first_run_rows = collect_sorted_rows(replace_order_facts(orders_df, str(tmp_path)))
    facts_df = replace_order_facts(orders_df, str(tmp_path))
    assert collect_sorted_rows(facts_df) == first_run_rows and len(
        first_run_rows
    ) == len(SALES)

    # Deliberately corrupt the other partitions so the query fails if it scans them.
    for path in Path(tmp_path).rglob("*.parquet"):
        if path.parent.name != "month=2024-02":
            path.write_bytes(b"unreadable")
    assert len(facts_df.filter(col("month") == "2024-02").collect()) == 3
