"""Change feed merges handle late, duplicate and out-of-order batches, and recover from interruptions."""

from datetime import date, timedelta

import pytest

from tests.support import (
    FEED_START,
    customer,
    fail_once_after,
    create_df,
    order,
    product,
    collect_sorted_rows,
    collect_stage_metrics,
    update,
)
from tillmart.changes.customers import RegionHistory
from tillmart.changes.marts import IncrementalMarts, RunningTotals
from tillmart.changes.orders import OrderStore
from tillmart.changes.retention import AccountTables
from tillmart.operators.sieve import KeyBloomFilter
from tillmart.plans.marts import build_all_marts, union_marts
from tillmart.schemas import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
)
from tillmart.storage.generations import Generations

MARCH = date(2024, 3, 1)
STORED_ORDERS = [
    order("twice", price=1.005),
    order("twice", price=1.005),
    order("lone", "c2", "p2", day=MARCH),
    order(None),
]
NEWER_UPDATES = [
    update(3, 5, order("twice", quantity=5)),
    update(4, 5, order("twice", quantity=None)),
    update(5, 6, order("lone", "c2", "p2", status="cancelled")),
    update(6, 6, order("")),
]
OLDER_UPDATES = [
    update(9, 1, order("twice", quantity=9), delay_hours=99),
    update(10, 2, order("new", day=None)),
]
EXPECTED_MERGED_ORDERS = [
    (*order(None), None),
    (*order("lone", "c2", "p2", status="cancelled"), 5),
    (*order("new", day=None), 10),
    (*order("twice", quantity=None), 4),
]


@pytest.mark.parametrize(
    "batches",
    [
        (NEWER_UPDATES, OLDER_UPDATES, NEWER_UPDATES),
        (OLDER_UPDATES, NEWER_UPDATES + OLDER_UPDATES),
    ],
    ids=["late", "resent"],
)
def test_merge_keeps_latest_update_regardless_of_batch_order(spark, tmp_path, batches):
    store = OrderStore(spark, str(tmp_path))
    for batch in batches:
        store.create(create_df(spark, STORED_ORDERS, ORDERS_SCHEMA))
        store.merge(create_df(spark, batch, ORDER_UPDATES_SCHEMA))
    assert collect_sorted_rows(store.read()) == EXPECTED_MERGED_ORDERS
    assert collect_sorted_rows(
        store.updates_without_order_id().select("update_id")
    ) == [(6,)]


def test_incremental_marts_resume_after_failure_and_ignore_replayed_batch(
    spark, tmp_path, monkeypatch
):
    customers_df = create_df(
        spark,
        [customer("c1"), customer("c1"), customer("c2", "South")],
        CUSTOMERS_SCHEMA,
    )
    products_df = create_df(spark, [product("p1"), product("p2")], PRODUCTS_SCHEMA)
    orders_df = create_df(spark, STORED_ORDERS, ORDERS_SCHEMA)
    newer_updates_df = create_df(spark, NEWER_UPDATES, ORDER_UPDATES_SCHEMA)
    interrupted_marts = IncrementalMarts(str(tmp_path), customers_df, products_df)
    interrupted_marts.create(orders_df)
    fail_once_after(monkeypatch, RunningTotals, "add")
    with pytest.raises(InterruptedError):
        interrupted_marts.apply(newer_updates_df)

    resumed_marts = IncrementalMarts(str(tmp_path), customers_df, products_df)
    resumed_marts.create(orders_df)
    assert {
        row[1] for row in collect_sorted_rows(union_marts(resumed_marts.read()))
    } == {"North", "p1", "2024-01"}
    resumed_marts.apply(
        create_df(spark, OLDER_UPDATES + NEWER_UPDATES, ORDER_UPDATES_SCHEMA)
    )
    rebuilt_marts = build_all_marts(
        create_df(spark, [row[:-1] for row in EXPECTED_MERGED_ORDERS], ORDERS_SCHEMA),
        customers_df,
        products_df,
    )
    assert collect_sorted_rows(
        union_marts(resumed_marts.read())
    ) == collect_sorted_rows(union_marts(rebuilt_marts))


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_corrected_extreme_values_do_not_affect_mart_totals(spark, tmp_path, batches):
    quantities_and_prices = [
        (1, float("inf")),
        (1, float("nan")),
        (2_000_000_000, 999_999.0),
        (-1, 1e300),
        (1, 3.0),
    ]
    updates = [
        update(n, n, order("odd", quantity=quantity, price=price))
        for n, (quantity, price) in enumerate(quantities_and_prices)
    ]
    dimensions = create_df(spark, [customer()], CUSTOMERS_SCHEMA), create_df(
        spark, [product()], PRODUCTS_SCHEMA
    )
    marts = IncrementalMarts(str(tmp_path), *dimensions)
    marts.create(
        create_df(
            spark,
            [order("sound", price=19.99), order("odd", price=float("-inf"))],
            ORDERS_SCHEMA,
        )
    )
    for batch_index in range(batches):
        marts.apply(
            create_df(
                spark,
                updates[5 * batch_index // batches : 5 * (batch_index + 1) // batches],
                ORDER_UPDATES_SCHEMA,
            )
        )
    assert (
        collect_sorted_rows(union_marts(marts.read()).select("total_revenue"))
        == [(22.99,)] * 3
    )


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    store = OrderStore(spark, str(tmp_path))
    store.create(create_df(spark, STORED_ORDERS, ORDERS_SCHEMA))
    files_before = set(store.read().inputFiles())
    store.merge(
        create_df(
            spark,
            [update(1, 0, order("lone", day=date(2024, 4, 1)))],
            ORDER_UPDATES_SCHEMA,
        )
    )
    assert len(files_before & set(store.read().inputFiles())) == 1
    assert {
        day.month for (day,) in collect_sorted_rows(store.read().select("order_date"))
    } == {1, 4}


def test_merge_shuffles_few_unchanged_orders(spark, tmp_path, as_if_huge):
    store = OrderStore(spark, str(tmp_path))
    store.create(
        create_df(
            spark,
            [order(f"o{n}", day=date(2024, 1 + n % 3, 1)) for n in range(6000)],
            ORDERS_SCHEMA,
        )
    )
    updates_df = create_df(
        spark,
        [update(n, 0, order(f"o{3 * n}", quantity=2, day=MARCH)) for n in range(50)],
        ORDER_UPDATES_SCHEMA,
    )
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, lambda: store.merge(updates_df))
        )
        < 2000
    )
    assert collect_sorted_rows(store.read().groupBy("quantity").count()) == [
        (1, 5950),
        (2, 50),
    ]


@pytest.mark.parametrize("most_words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, most_words):
    df = spark.range(2000).selectExpr("STRING(NULLIF(id, 7)) AS key")
    keys_df = df.filter("key LIKE '%0'")
    bloom_filter = KeyBloomFilter(keys_df, "key", most_words)
    assert set(collect_sorted_rows(keys_df)) <= set(
        collect_sorted_rows(bloom_filter.candidates(df))
    )
    assert collect_sorted_rows(
        bloom_filter.candidates(df).union(bloom_filter.ruled_out(df))
    ) == collect_sorted_rows(df)


def test_erases_only_inactive_accounts_and_purges_their_pii_from_all_files(
    spark, tmp_path, monkeypatch
):
    def make_account(customer_id, signup_date=date(2020, 1, 1)):
        """Build a synthetic customer row."""
        return (
            customer_id,
            f"name of {customer_id}",
            "someone@shop.example",
            "North",
            signup_date,
        )

    cutoff = FEED_START.date()
    old_accounts = map(make_account, ["buyer", "Buyer", "editor", "idle", None])
    customers = [*old_accounts, make_account("new", cutoff), make_account(None, cutoff)]
    updates = [
        update(1, 0, make_account("editor")),
        update(2, -1, make_account("idle")),
    ]
    order_dfs = [
        create_df(
            spark,
            [
                order(customer=customer_id, day=cutoff)
                for customer_id in ("buyer", None)
            ],
            ORDERS_SCHEMA,
        )
    ]
    accounts = AccountTables(spark, str(tmp_path))
    accounts.create(
        create_df(spark, customers, CUSTOMERS_SCHEMA),
        create_df(spark, updates, CUSTOMER_UPDATES_SCHEMA),
    )
    fail_once_after(monkeypatch, Generations, "write")
    with pytest.raises(InterruptedError):
        accounts.erase_inactive(cutoff, order_dfs)
    assert accounts.erase_inactive(cutoff, order_dfs) == {
        "raw_customers": 3,
        "customer_updates": 1,
    }

    all_files_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    names = [name for (name,) in collect_sorted_rows(all_files_df.select("name"))]
    assert names == [None] * 4 + [
        f"name of {customer_id}"
        for customer_id in (None, "buyer", "editor", "editor", "new")
    ]
    assert not accounts.leftovers()

    reopened_accounts = AccountTables(spark, str(tmp_path))
    assert reopened_accounts.erase_inactive(cutoff, order_dfs) == {
        "raw_customers": 3,
        "customer_updates": 1,
    }
    assert len(reopened_accounts.leftovers()) == 2


def test_late_update_turns_noop_update_into_region_change(spark, tmp_path):
    history = RegionHistory(spark, str(tmp_path))
    history.create(
        create_df(
            spark, [customer(region="North"), customer(region="West")], CUSTOMERS_SCHEMA
        )
    )
    history.merge(
        create_df(
            spark, [update(1, 48, customer(region="North"))], CUSTOMER_UPDATES_SCHEMA
        )
    )
    assert collect_sorted_rows(history.read()) == [("c1", 1, "North", None, None, True)]

    late_update_df = create_df(
        spark,
        [update(2, 24, customer(region=None), delay_hours=99)],
        CUSTOMER_UPDATES_SCHEMA,
    )
    changed_at = FEED_START + timedelta(hours=24)
    reverted_at = FEED_START + timedelta(hours=48)
    for _ in range(2):
        history.merge(late_update_df)
        assert collect_sorted_rows(history.read()) == [
            ("c1", 1, "North", None, changed_at, False),
            ("c1", 2, None, changed_at, reverted_at, False),
            ("c1", 3, "North", reverted_at, None, True),
        ]
