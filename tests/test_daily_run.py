"""The daily run publishes only complete refreshes and recovers from failures on retry."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    fail_once_after,
    snapshot_files,
    collect_sorted_rows,
    write_csv,
)
from tillmart.adhoc.assistant import connect, read_marts
from tillmart.plans import daily
from tillmart.plans.daily import DailyRun, RunFailed
from tillmart.plans.marts import MARTS, MONTH_MART, REGION_MART, union_marts
from tillmart.plans.publish import (
    register_existing_tables,
    published_name,
    summarize_published,
)
from tillmart.plans.refresh import refresh, refresh_with_script
from tillmart.plans.upgrade import upgrade_marts
from tillmart.storage import catalog
from tillmart.storage.tables import replace_processed_table


@pytest.fixture
def run(tmp_path):
    raw = tmp_path / "raw"
    write_csv(raw, "orders", "monday.csv", "o1,c1,p1,2,5.0,2024-01-05,completed")
    write_csv(raw, "customers", "all.csv", "c1,,,North,2023-01-01")
    write_csv(raw, "products", "all.csv", "p1,Mouse,6.0,Electronics")
    return DailyRun(date(2024, 1, 1), str(raw), str(tmp_path / "processed"))


@pytest.fixture
def pauses(monkeypatch):
    """Record retry delays in seconds instead of sleeping."""
    delays = []
    monkeypatch.setattr(daily, "time", SimpleNamespace(sleep=delays.append))
    return delays


def write_additional_order(run):
    write_csv(
        run.raw_location, "orders", "tuesday.csv", "o2,c1,p1,1,7.0,2024-02-05,completed"
    )


def collect_run_revenues(summary_df):
    return collect_sorted_rows(summary_df.select("run_stamp", "total_revenue"))


def test_run_interrupted_after_any_mart_publishes_nothing_until_retried(spark, run):
    def collect_assistant_rows():
        return collect_sorted_rows(
            union_marts(
                read_marts(connect(spark, processed_location=run.processed_location))
            )
        )

    run.execute(spark)
    published_rows = collect_assistant_rows()
    write_additional_order(run)
    raw_snapshot = snapshot_files(run.raw_location)
    next_run = replace(run, logical_date=date(2024, 1, 2), retries=0)
    for last_written in MARTS:

        def interrupt_after_mart(mart, target_mart=last_written):
            if mart is target_mart:
                raise InterruptedError

        with pytest.raises(RunFailed, match="20240102 failed in its refresh step"):
            next_run.execute(spark, on_replaced=interrupt_after_mart)
        assert (
            collect_run_revenues(summarize_published(spark)) == [("20240101", 10.0)] * 3
        )
        assert collect_assistant_rows() == published_rows
    assert collect_run_revenues(next_run.execute(spark)) == [("20240102", 17.0)] * 3
    assert (len(published_rows), len(collect_assistant_rows())) == (3, 4)
    assert snapshot_files(run.raw_location) == raw_snapshot


def test_new_catalog_registers_published_and_unpublished_marts(spark, run):
    run.execute(spark)
    write_additional_order(run)
    refresh(spark, run.raw_location, run.processed_location)
    for mart in MARTS:
        catalog.unregister(spark, mart.table)
        catalog.unregister(spark, published_name(mart))
    register_existing_tables(spark, processed_location=run.processed_location)
    assert collect_run_revenues(summarize_published(spark)) == [("20240101", 10.0)] * 3
    assert spark.table(MONTH_MART.table).count() == 2


def test_each_failed_step_is_retried_after_five_minutes(
    spark, run, pauses, monkeypatch
):
    fail_once_after(monkeypatch, daily, "refresh")
    fail_once_after(monkeypatch, daily, "publish_marts")
    assert collect_run_revenues(run.execute(spark)) == [("20240101", 10.0)] * 3
    assert pauses == [300, 300]


def test_missing_raw_folder_fails_run_instead_of_emptying_marts(
    spark, run, pauses, tmp_path
):
    with pytest.raises(RunFailed, match="mistyped"):
        replace(run, raw_location=str(tmp_path / "mistyped")).execute(spark)
    assert pauses == [300]


def test_incremental_run_skips_processed_files_and_joins_late_arriving_customers(
    spark, run
):
    run = replace(run, new_files_only=True)
    write_csv(
        run.raw_location,
        "orders",
        "early.csv",
        "o0,late,p1,1,100.0,2024-01-01,completed",
    )
    assert [revenue for _, revenue in collect_run_revenues(run.execute(spark))] == [
        10.0,
        110.0,
        110.0,
    ]

    write_csv(run.raw_location, "orders", "early.csv")
    write_csv(run.raw_location, "customers", "late.csv", "late,,,South,2023-01-01")
    write_additional_order(run)
    assert collect_run_revenues(run.execute(spark)) == [("20240101", 117.0)] * 3


def test_sql_script_and_dataframe_refreshes_are_interchangeable(spark, run):
    locations = run.raw_location, run.processed_location
    refresh(spark, *locations)
    write_additional_order(run)
    script_rows = collect_sorted_rows(
        union_marts(refresh_with_script(spark, *locations))
    )
    assert len(script_rows) == 4 and script_rows == collect_sorted_rows(
        union_marts(refresh(spark, *locations))
    )


def test_sql_script_replaces_legacy_marts_without_deleting_managed_files(spark, run):
    locations = run.raw_location, run.processed_location
    expected = collect_sorted_rows(union_marts(refresh(spark, *locations)))
    legacy_df = spark.sql(
        "SELECT 'made up' AS total_revenue, '1999-01' AS month, 1999 AS year"
    )
    for name in ("sales.orders", *(mart.table for mart in MARTS)):
        catalog.unregister(spark, name)
    for name in ("sales.orders", REGION_MART.table):
        legacy_df.write.saveAsTable(name)
    replace_processed_table(
        legacy_df, MONTH_MART.name, run.processed_location, partition_by=["year"]
    )
    warehouse_dir = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path
    managed_files = snapshot_files(warehouse_dir)

    schema_changes_df = (
        upgrade_marts(spark, *locations)
        .filter(f"table_name = '{MONTH_MART.name}'")
        .drop("table_name")
    )
    assert collect_sorted_rows(schema_changes_df) == [
        ("month", "string", "string", "kept", 1, 1, 1),
        ("total_orders", None, "bigint", "added", 2, 1, 1),
        ("total_revenue", "string", "double", "retyped", 3, 1, 1),
        ("year", "int", None, "dropped", None, None, None),
    ]
    assert (
        collect_sorted_rows(
            union_marts({mart: spark.table(mart.table) for mart in MARTS})
        )
        == expected
    )
    assert managed_files and snapshot_files(warehouse_dir) == managed_files


def test_sql_script_rejects_partitioned_managed_raw_table(spark, run):
    catalog.create_namespace(spark, "sales")
    catalog.unregister(spark, "sales.products")
    spark.sql("SELECT 'p1' AS product_id, 1999 AS year").write.partitionBy(
        "year"
    ).saveAsTable("sales.products")
    try:
        with pytest.raises(ValueError, match="left as it is"):
            refresh_with_script(spark, run.raw_location, run.processed_location)
        assert spark.table("sales.products").count() == 1
    finally:
        spark.sql("DROP TABLE sales.products")


def test_sql_script_stops_at_first_failing_statement(spark, run, tmp_path):
    refresh(spark, run.raw_location, run.processed_location)
    write_additional_order(run)
    blocked_dir = tmp_path / "blocked"
    blocked_dir.mkdir()
    (blocked_dir / "revenue_by_region").write_text(
        "a file where the first mart's folder belongs"
    )
    with pytest.raises(Exception, match="revenue_by_region"):
        refresh_with_script(spark, run.raw_location, str(blocked_dir))
    assert collect_sorted_rows(spark.table(MONTH_MART.table)) == [("2024-01", 1, 10.0)]
