"""SimHash fingerprints and near-duplicate groups match a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillmart.llm.grouping import find_duplicate_groups
from tillmart.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_candidate_pairs,
    simhash_groups,
)


def test_simhash_groups_match_brute_force(spark):
    near_duplicates = [prose(1, 2000) + suffix for suffix in ("", " one", " two more")]
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords",
        *near_duplicates,
        prose(2, 40_000),
        prose(3).upper(),
        prose(3),
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    roots = brute_force.hamming_groups(fingerprints)
    groups_df = simhash_groups(
        with_conflicting_columns(create_documents_df(spark, texts)).coalesce(1)
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]
    assert len({roots[texts.index(text)] for text in near_duplicates}) == 1


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_brute_force_for_custom_shingle_widths(spark, width):
    actual = collect_sorted_rows(
        create_documents_df(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .select("doc_id", fingerprint(col("text"), width))
    )
    assert [bits % 2**64 for _, bits in actual] == [
        brute_force.simhash(text, width) for text in EDGE_CASE_TEXTS
    ]


def test_splitting_oversized_cells_preserves_groups(spark, as_if_huge):
    rng = random.Random(0)
    centre = rng.getrandbits(64) | 1 << 63
    dense_cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(34, 64), rng.randint(3, 7)))
        for _ in range(300)
    ]
    chain = [(1 << 3 * step) - 1 for step in range(21)]
    fingerprints = dict(enumerate([*dense_cluster, *chain, *[dense_cluster[0]] * 200]))
    signed_rows = [
        (member, (bits + 2**63) % 2**64 - 2**63)
        for member, bits in fingerprints.items()
    ]
    fingerprints_df = create_df(spark, signed_rows, "member long, fingerprint long")
    groups_df = group_fingerprints(fingerprints_df, SimHashSettings(cell_size=24))
    expected = brute_force.hamming_groups(fingerprints)
    assert dict(collect_sorted_rows(groups_df.select("member", "first"))) == expected
    assert 20 < len(set(expected.values())) < 280


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    fingerprints, pivots = (
        rng.integers(1 << 64, size=size, dtype=np.uint64) for size in (200, 16)
    )
    fingerprints = np.concatenate([fingerprints, fingerprints[:50] ^ 0b10101])
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)
    candidates = {
        frozenset(pair)
        for batch in find_candidate_pairs(np.zeros(250), pivot_distances, 3)
        for pair in zip(*batch)
    }
    all_pairs = combinations(range(250), 2)
    assert candidates == {
        frozenset((a, b))
        for a, b in all_pairs
        if np.abs(pivot_distances[a] - pivot_distances[b]).max() <= 3
    }
    assert {frozenset((a, a + 200)) for a in range(50)} <= candidates and len(
        candidates
    ) < 60


def test_connected_components_merge_across_tasks(spark):
    edges = [(node, node + 1) for node in range(40)] + list(
        combinations(range(100, 112), 2)
    )
    roots_df = find_duplicate_groups(
        create_df(spark, edges, "a long, b long").repartition(4, "a"), links_per_task=20
    )
    assert dict(collect_sorted_rows(roots_df)) == dict.fromkeys(
        range(1, 41), 0
    ) | dict.fromkeys(range(101, 112), 100)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d, e = map(prose, range(5))
    expected_rows = [(1, a), (5, b), (5, c), (None, d), (7, None), (20, e)]
    duplicate_rows = [(1, a), (1, a), (2, a.upper()), (None, b), (None, d), (8, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, duplicate_rows + expected_rows)
        )
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(create_documents_df(spark, expected_rows))
    )
