"""Tests for data quality side outputs and edge cases not covered by the SQL comparison tests.

All misspelt IDs and values are synthetic test data.
"""

from tests.support import (
    customer,
    create_df,
    order,
    product,
    collect_sorted_rows,
    collect_stage_metrics,
    write_shop,
)
from tillmart.quality.jobs import value_repair_candidates
from tillmart.quality.profile import profile_columns
from tillmart.quality.repairs import suggest_id_repairs, suggest_value_repairs
from tillmart.quality.validation import validate
from tillmart.quality.values import find_malformed_months
from tillmart.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA


def test_validation_deduplicates_valid_orders_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    def run_validation(*orders):
        dimensions = create_df(spark, [customer()] * 2, CUSTOMERS_SCHEMA), create_df(
            spark, [product()], PRODUCTS_SCHEMA
        )
        return validate(
            create_df(spark, orders, ORDERS_SCHEMA), *dimensions, str(tmp_path)
        )

    run_validation(order("earlier"), order("earlier fault", status="lost"))
    result = run_validation(
        order("a"),
        order("a"),
        order("b"),
        order("b", quantity=2),
        order("c", "C1"),
        order(""),
    )
    assert collect_sorted_rows(result.accepted) == [order("a")]
    assert collect_sorted_rows(result.quarantine.select("order_id")) == [
        ("",),
        ("b",),
        ("b",),
        ("c",),
    ]
    assert result.counts() == {
        "accepted": 1,
        "conflicting_id": 2,
        "unknown_customer": 1,
        "missing_id": 1,
    }


def test_flags_malformed_and_missing_month_keys(spark):
    malformed = [
        "",
        " 2024-01",
        "2024-00",
        "2024-01\n",
        "2024-1",
        "2024-13",
        "２０２４-01",
    ]
    rows = [(month, 1, 1.0) for month in (None, "2024-12", *malformed)]
    invalid_df = find_malformed_months(
        create_df(
            spark, rows, "month string, total_orders bigint, total_revenue double"
        )
    )
    assert dict(invalid_df.select("month", "reason").collect()) == dict.fromkeys(
        malformed, "malformed"
    ) | {None: "missing"}


def test_id_repair_requires_unique_match(spark):
    orders_df = create_df(
        spark,
        [
            order(customer=customer_id)
            for customer_id in ("A1", " a1", " a1", "b1 ", "c1", None)
        ],
        ORDERS_SCHEMA,
    )
    customers_df = create_df(
        spark,
        [customer(customer_id) for customer_id in ("A1", "A1", "B1", "b1", None)],
        CUSTOMERS_SCHEMA,
    )
    repairs_df = suggest_id_repairs(orders_df, customers_df, "customer_id").drop(
        "key_column"
    )
    assert collect_sorted_rows(repairs_df) == [
        (" a1", "A1", 2, 2.0),
        ("b1 ", None, 1, 1.0),
        ("c1", None, 1, 1.0),
    ]


def test_value_repair_requires_unambiguous_nearest_match(spark):
    expected = {" NORTH ": "North", "Soth": "South", "Wést": "West"} | dict.fromkeys(
        ["Suoth", "Wast", "Centre", ""]
    )
    customers_df = create_df(
        spark,
        [customer(region=region) for region in (*expected, "North", None)],
        CUSTOMERS_SCHEMA,
    )
    repairs_df = suggest_value_repairs(
        {"customers": customers_df},
        {"customers": {"region": ["North", "South", "East", "West"]}},
    )
    assert dict(repairs_df.select("bad_value", "repaired_value").collect()) == expected


def test_each_categorical_column_is_repaired_from_its_own_allowed_values(
    spark, tmp_path
):
    input_dir = write_shop(
        tmp_path,
        raw_orders=[
            order(status="canceled"),
            order(status="canceled"),
            order(status="north"),
            order(status=None),
        ],
        raw_customers=[customer(region="north")],
        raw_products=[product(name="usb hub", category="Storage")],
    )
    assert collect_sorted_rows(value_repair_candidates(spark, input_dir)) == [
        ("raw_customers", "region", "north", 1, "North"),
        ("raw_orders", "status", "canceled", 2, "cancelled"),
        ("raw_orders", "status", "north", 1, None),
        ("raw_products", "category", "Storage", 1, None),
        ("raw_products", "product_name", "usb hub", 1, "USB Hub"),
    ]


def test_profile_scales_task_count_with_data_volume_and_stays_exact(spark, as_if_huge):
    skewed_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN STRING(id) END AS skewed"
    )
    tables = {
        "numbers": spark.range(0, 3000, 1, 2).selectExpr(
            "id", "id % 5 AS few", skewed_expr
        )
    }
    profile_df = profile_columns(tables, values_per_task=100)
    assert (
        max(
            stage.numTasks()
            for stage in collect_stage_metrics(spark, profile_df.collect)
        )
        > 30
    )
    counts = collect_sorted_rows(
        profile_df.select("column_name", "row_count", "null_count", "distinct_count")
    )
    assert counts == [
        ("few", 3000, 0, 5),
        ("id", 3000, 0, 3000),
        ("skewed", 3000, 1000, 1001),
    ]
    assert collect_sorted_rows(profile_df) == collect_sorted_rows(
        profile_columns(tables)
    )
