"""Test that skew-safe operators match their naive equivalents without sending a hot key to a single task."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id, when

from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)
from tillmart.operators.components import connected_components
from tillmart.operators.cooccurrence import (
    frequent_itemsets,
    prune_baskets,
    pair_weights,
    partner_counts,
    tile_baskets,
)
from tillmart.operators.duplicates import row_versions
from tillmart.operators.kernels import gram_matrix
from tillmart.operators.ordered import OrderedScan
from tillmart.operators.pagerank import pagerank
from tillmart.operators.ranking import exact_percentiles, top_per_group
from tillmart.operators.skew import lookup_join

BASKETS_SCHEMA = "basket int, items array<int>"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 499)
    return spark.range(0, 3000, 1, 24).select(
        key.alias("key"), "id", (row_id * 7919 % 101).alias("amount")
    )


def get_max_partition_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_huge, skewed, how):
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (9999, "e")],
        "key bigint, label string",
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_keys_across_partitions(spark, as_if_huge, skewed):
    lookup_df = spark.range(500).select(col("id").alias("key"), lit("x").alias("label"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        assert get_max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            get_max_partition_share(lookup_join(skewed, lookup_df, "key", "left"))
            < 1 / 6
        )


def test_lookup_join_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, create_df(spark, [(0,)], "key int"), "key")


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_executed_plan(
        lookup_join(skewed, spark.range(500).withColumnRenamed("id", "key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["few repeats", "too many to broadcast"]
)
def test_row_versions_counts_duplicates_and_flags_conflicts(spark, settings):
    rows = [
        *[("copied", 0)] * 90,
        *(("edited", n % 40) for n in range(90)),
        ("twice", None),
        ("twice", None),
    ]
    rows += [("clash", None), ("clash", 1), *((f"alone {n}", n) for n in range(50))]
    version_counts = Counter(key for key, _ in set(rows))
    with session_settings(spark, settings):
        actual = collect_sorted_rows(
            row_versions(create_df(spark, rows, "key string, value int"), "key")
        )
    assert Counter(actual) == Counter(
        (*row, count, version_counts[row[0]] > 1)
        for row, count in Counter(rows).items()
    )


@pytest.mark.parametrize(
    "method", [OrderedScan.over_many_groups, OrderedScan.over_large_groups]
)
def test_ordered_scan_matches_window_functions(as_if_huge, skewed, method):
    df = skewed.withColumn("note", when(col("id") % 2 == 0, col("id")))
    scan = OrderedScan(
        ["key"],
        ["amount", "id"],
        "place",
        {"so_far": "amount"},
        {"last": "note"},
        {"next": "note"},
    )
    window = Window.partitionBy("key").orderBy("amount", "id")
    window_exprs = {
        "place": F.row_number(),
        "so_far": F.sum("amount"),
        "last": lag("note"),
        "next": lead("note"),
    }
    expected_df = df.withColumns(
        {name: expr.over(window) for name, expr in window_exprs.items()}
    )
    assert collect_sorted_rows(
        method(scan, df).select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_ordered_scan_splits_identical_rows_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(0, 3000, 1, 24).select(
        lit("same").alias("key"), lit(1).alias("amount")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        numbered_df = OrderedScan(
            ["key"], ["amount"], position="place"
        ).over_many_groups(duplicates_df)
        assert collect_sorted_rows(numbered_df.select("place")) == [
            (row_number,) for row_number in range(1, 3001)
        ]
        assert get_max_partition_share(numbered_df.filter(col("place") > 0)) < 1 / 4


def test_exact_percentiles_match_numpy(as_if_huge, skewed):
    df = skewed.select(
        (col("key") % 2).alias("half"),
        (col("amount") / 3).alias("value"),
        col("id") % 3 + 1,
    )
    df = df.toDF("half", "value", "weight")
    percentiles = (0, 25, 50, 99, 100)
    rows = df.collect()
    for group_key, size, *actual in exact_percentiles(
        df, ["half"], percentiles
    ).collect():
        values = [
            row.value
            for row in rows
            if row.half == group_key
            for _ in range(row.weight)
        ]
        assert size == len(values) and actual == pytest.approx(
            np.percentile(values, percentiles)
        )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, ["key"], ["amount", "id"], 3))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 90)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = (
        {node: 100 for node in range(101, 200)}
        | {node: 10 for node in range(11, 90)}
        | {2: 1}
    )
    assert collect_sorted_rows(
        connected_components(create_df(spark, edges, "a int, b int"))
    ) == sorted(expected.items())


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3.0), (0, 2, 1.0), (1, 2, 1.0), (3, 4, 5.0)]
    num_nodes = 7
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(3):
        scores = 0.15 / num_nodes + 0.85 * (scores / weights.sum(axis=1)) @ weights
    basket_items = [[0, 1, 2], *[[0, 1]] * 2, *[[3, 4]] * 5, [0], [5], [6]]
    baskets_df = create_df(
        spark, enumerate(basket_items), "basket int, items array<bigint>"
    )
    ranked_df = partner_counts(baskets_df).join(pagerank(baskets_df, 3), "item")
    assert collect_sorted_rows(ranked_df) == list(
        zip(range(num_nodes), [2, 2, 2, 1, 1, 0, 0], map(pytest.approx, scores))
    )


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, an empty one, and three large ones with many items unique to each."""
    rng = random.Random(2)
    small_baskets = [
        sorted(rng.sample(range(12), rng.randint(1, 6))) for _ in range(150)
    ]
    return [
        *small_baskets,
        [],
        *([*range(10), *range(100 * i, 100 * i + 25)] for i in (1, 2, 3)),
    ]


def test_pair_weights_are_independent_of_chunk_size(spark, baskets):
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs_df = pair_weights(
        create_df(spark, enumerate(baskets), BASKETS_SCHEMA).coalesce(2),
        entries_per_chunk=20,
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert {
            (pair.a, pair.b): pair.weight for pair in pairs_df.collect()
        } == expected


def test_frequent_itemsets_match_brute_force_counts(spark, baskets):
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    itemsets_df = frequent_itemsets(
        create_df(spark, enumerate(baskets), BASKETS_SCHEMA).coalesce(2),
        least_baskets=5,
        largest_set=4,
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 5
    )


def test_prune_baskets_filters_large_basket_to_given_items(spark):
    baskets_df = create_df(
        spark, [(1, list(range(50_000))), (2, [3, 4])], BASKETS_SCHEMA
    )
    assert collect_sorted_rows(
        prune_baskets(baskets_df, create_df(spark, [(9,), (3,)], "item int"))
    ) == [(1, [3, 9]), (2, [3, 4])]


def test_large_overlapping_baskets_are_tiled_across_partitions(spark, as_if_huge):
    basket_items = [
        list(range(40)),
        list(range(10, 50)),
        *([item] for item in range(0, 50, 2)),
    ]
    baskets_df = create_df(
        spark, enumerate(basket_items), "basket int, items array<bigint>"
    ).coalesce(1)
    tiles = (
        tile_baskets(baskets_df.filter("basket < 2"), block=6)
        .select(F.size("items"), spark_partition_id())
        .collect()
    )
    assert (
        max(size for size, _ in tiles) == 12
        and len({partition_id for _, partition_id in tiles}) == 3
    )
    expected = [
        (
            item,
            len(set().union(*(items for items in basket_items if item in items))) - 1,
        )
        for item in range(50)
    ]
    assert collect_sorted_rows(partner_counts(baskets_df, block=6)) == expected


def test_gram_matrix_memory_is_bounded_by_chunk_size_not_batch_size():
    def measure_peak_bytes(num_baskets):
        batch = pa.record_batch(
            {"context": [""], "items": [list(range(40))], "weight": [1.0]}
        ).take([0] * num_baskets)
        tracemalloc.start()
        try:
            pair_count = sum(
                partial_sums["weight"].to_numpy().sum()
                for partial_sums in gram_matrix(iter([batch]), 20_000)
            )
            assert pair_count == num_baskets * 40 * 39 / 2
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_bytes(1)
    assert measure_peak_bytes(10_000) < 2 * measure_peak_bytes(1000)
