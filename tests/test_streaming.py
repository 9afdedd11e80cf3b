"""Streams update their table after every micro-batch, and a batch that fails after a write is replayed safely."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    FEED_START,
    assert_matches_sql,
    customer,
    fail_once_after,
    create_df,
    order,
    collect_sorted_rows,
    update,
    write_csv,
)
from tillmart.changes.expected_sql import MARTS_OF_MERGED_ORDERS, REGION_HISTORY
from tillmart.changes.jobs import customer_history, incremental_marts
from tillmart.concurrency import map_concurrently
from tillmart.schemas import CUSTOMERS_SCHEMA, ORDER_UPDATES_SCHEMA, ORDERS_SCHEMA
from tillmart.sources.delimited import read_folder_stream
from tillmart.sources.tables import read_parquet_stream
from tillmart.storage.generations import Generations
from tillmart.streaming import expected_sql, jobs
from tillmart.streaming.activity import HourlyActivity, ProductLeaderboard
from tillmart.streaming.files import OrderFileLoader
from tillmart.streaming.marts import StreamingMonthMart, StreamingRegionMart
from tillmart.streaming.settlement import SettlementTracker


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Provide a function that writes input rows, runs the stream to completion and returns the output table.

    With `fail_after_writes`, the first attempt fails after that many writes and the stream is restarted.
    """
    input_dir = str(tmp_path / "inbox")

    def run_stream(table, rows, schema=ORDER_UPDATES_SCHEMA, fail_after_writes=None):
        create_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        if fail_after_writes:
            fail_once_after(monkeypatch, Generations, "write", fail_after_writes)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                table.start(
                    read_parquet_stream(spark, input_dir, schema)
                ).awaitTermination()
        table.start(read_parquet_stream(spark, input_dir, schema)).awaitTermination()
        return table.read()

    return run_stream


def test_files_are_loaded_exactly_once_despite_old_mtime_or_missing_commit(
    spark, tmp_path, location
):
    input_dir = write_csv(tmp_path, "orders", "first.csv", "o1", "o1")
    OrderFileLoader(spark, location).start(
        read_folder_stream(spark, input_dir)
    ).awaitTermination()
    # Delete the checkpoint's commit files to simulate a crash at the very end of the first batch.
    for commit_file in (tmp_path / "table" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_csv(tmp_path, "orders", "sent again.csv", "o1", "o1")
    os.utime(tmp_path / "orders" / "sent again.csv", (1, 1))
    loader = OrderFileLoader(spark, location)
    loader.start(read_folder_stream(spark, input_dir)).awaitTermination()
    assert collect_sorted_rows(loader.read().groupBy("file_name").count()) == [
        ("first.csv", 2),
        ("sent again.csv", 2),
    ]


def test_region_mart_rounds_only_its_totals(spark, feed, location):
    mart = StreamingRegionMart(
        spark, location, create_df(spark, [customer()], CUSTOMERS_SCHEMA)
    )
    assert collect_sorted_rows(feed(mart, [order(price=0.005)], ORDERS_SCHEMA)) == [
        ("North", 1, 0.01, 0.01)
    ]
    assert collect_sorted_rows(
        feed(mart, [order(price=0.005)], ORDERS_SCHEMA, fail_after_writes=1)
    ) == [("North", 2, 0.01, 0.01)]


def test_month_mart_retracts_cancelled_or_redated_orders(spark, feed, location):
    mart = StreamingMonthMart(spark, location)
    assert collect_sorted_rows(
        feed(mart, [update(1, 1, order("a")), update(2, 1, order("b"))])
    ) == [("2024-01", 2, 2.0)]
    changes = [
        update(3, 2, order("a", status="cancelled")),
        update(4, 2, order("b", price=3.0, day=date(2024, 2, 1))),
        update(5, 0, order("a", price=99.0), delay_hours=500),
    ]
    assert collect_sorted_rows(feed(mart, changes, fail_after_writes=2)) == [
        ("2024-02", 1, 3.0)
    ]


def test_month_mart_recovers_after_invalid_prices_are_corrected(spark, feed, location):
    mart = StreamingMonthMart(spark, location)
    prices = [float("inf"), float("nan"), 2e15, 19.99]
    feed(
        mart,
        [update(i, 0, order(f"o{i}", price=price)) for i, price in enumerate(prices)],
    )
    corrections = [update(10 + i, 1, order(f"o{i}")) for i in range(3)]
    assert collect_sorted_rows(feed(mart, corrections)) == [("2024-01", 4, 22.99)]


def test_hourly_activity_deduplicates_redeliveries_and_quarantines_late_updates(
    spark, feed, location
):
    activity = HourlyActivity(spark, location)
    on_time, at_threshold, late = (
        update(n, 0, order(), delay_hours=delay) for n, delay in enumerate((0, 24, 90))
    )
    assert collect_sorted_rows(feed(activity, [on_time, on_time])) == [
        (FEED_START, "completed", 1, 1, 1.0)
    ]
    feed(activity, [on_time, at_threshold, late], fail_after_writes=2)
    assert collect_sorted_rows(feed(activity, [on_time, late])) == [
        (FEED_START, "completed", 2, 2, 2.0)
    ]
    assert collect_sorted_rows(activity.late_updates()) == [late]


def test_hourly_activity_counts_first_delivery_days_out_of_order(spark, feed, location):
    activity = HourlyActivity(spark, location)
    feed(activity, [update(2, 72, order())])
    assert collect_sorted_rows(feed(activity, [update(1, 0, order())]))[0] == (
        FEED_START,
        "completed",
        1,
        1,
        1.0,
    )


def test_hourly_activity_keeps_update_with_epoch_timestamp(spark, feed, location):
    epoch = datetime.fromtimestamp(0, timezone.utc)
    result = feed(HourlyActivity(spark, location), [(1, epoch, epoch, *order())])
    assert collect_sorted_rows(result) == [(epoch, "completed", 1, 1, 1.0)]


def test_idle_order_becomes_overdue_and_late_update_corrects_outcome(
    spark, feed, location
):
    tracker = SettlementTracker(spark, location)

    def feed_and_get_outcomes(*updates, **options):
        return collect_sorted_rows(
            feed(tracker, updates, **options).select(
                "order_id", "outcome", "wait_seconds"
            )
        )

    pending = update(1, 0, order("a", status="pending"))
    assert feed_and_get_outcomes(pending, update(2, 72, order("other"))) == [
        ("a", "open", None)
    ]
    assert feed_and_get_outcomes(update(3, 73, order(None)), fail_after_writes=2) == [
        ("a", "overdue", None)
    ]
    assert feed_and_get_outcomes(
        update(4, 72, order("a", status="cancelled"), delay_hours=99)
    ) == [("a", "cancelled", 72 * 3600)]
    assert feed_and_get_outcomes(
        update(5, -30, order("a", status="pending"), delay_hours=300)
    ) == [("a", "overdue", None)]


def test_leaderboard_counts_each_order_once_per_period(spark, feed, location):
    leaderboard = ProductLeaderboard(spark, location, places=1)

    def feed_and_get_top_product(*updates, **options):
        first_period = feed(leaderboard, updates, **options).filter(
            col("period_start") == FEED_START
        )
        return collect_sorted_rows(
            first_period.select("product_id", "completed_orders")
        )

    assert feed_and_get_top_product(
        update(1, 1, order("a", product="p1")), update(2, 23, order("b", product="p2"))
    ) == [("p1", 1)]
    new_updates = update(3, 13, order("a", product="p1")), update(
        4, 0, order("c", product="p2"), delay_hours=500
    )
    assert feed_and_get_top_product(
        *new_updates, update(5, 24, order("d", product="p1")), fail_after_writes=1
    ) == [("p2", 2)]


def test_results_are_independent_of_batch_count(spark, awkward_dir):
    expected_sql_by_job = {
        jobs.stream_monthly_trend: expected_sql.MONTHLY_TREND_OF_FEED,
        jobs.stream_settlement_watch: expected_sql.SETTLEMENT_OUTCOMES,
        jobs.stream_top_products: expected_sql.PRODUCT_LEADERBOARD,
        customer_history: REGION_HISTORY,
        incremental_marts: MARTS_OF_MERGED_ORDERS,
    }

    def check_job(job):
        assert_matches_sql(
            job(spark, awkward_dir, batches=5), expected_sql_by_job[job], awkward_dir
        )

    map_concurrently(spark, check_job, expected_sql_by_job)
