"""Tests that source mixing meets its targets and splits quotas across shards exactly, with the expected distribution."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillmart.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    compute_document_sizes,
    hypergeometric,
    plan_mix,
    split_quotas,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
SMALL_MIX_SETTINGS = MixSettings(block_documents=16, min_shards=3)


def test_sources_approximate_capped_targets_regardless_of_partitioning(
    spark, as_if_huge
):
    doc_counts = {"Z": 900, "a": 200, "b": 6, "c": 70, "é": 150, None: 90}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    sizes_df = create_df(
        spark,
        [(doc_id, source, doc_id * 37 % 101) for doc_id, source in enumerate(sources)],
        SIZES_SCHEMA,
    )
    usage_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df), SMALL_MIX_SETTINGS
    ).usage(sizes_df)
    rows = usage_df.collect()

    source_sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in doc_counts
    }
    targets = brute_force.mix_targets(
        source_sizes, dict(zip(doc_counts, [1, 2, 3, 1, 2, 3]))
    )
    assert (
        len(rows) == len(sources)
        and targets["b"] == 3 * source_sizes["b"]
        and targets[None] == 3 * source_sizes[None]
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=50)
        assert {row.copies - target // source_sizes[source] for row in source_rows} <= {
            0,
            1,
        }
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in rows)

    repartitioned_df = sizes_df.repartition(7, "size")
    assert sorted(
        plan_mix(
            repartitioned_df,
            assign_cyclic_weights(repartitioned_df),
            SMALL_MIX_SETTINGS,
        )
        .usage(repartitioned_df)
        .collect()
    ) == sorted(rows)


def test_sampled_documents_are_intact_and_shuffled_within_shards(spark):
    upsampled_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, (50, "again"), (50, "again"), (None, "no id")],
        source=None,
    )
    word_count = sum(
        len(brute_force.split_words(row.text)) for row in upsampled_df.collect()
    )
    excluded_df = create_documents_df(
        spark, [(60, "word " * word_count)], "unwanted"
    ).union(create_documents_df(spark, [(61, "")], "empty"))
    documents_df = with_conflicting_columns(upsampled_df.union(excluded_df))
    weights_df = create_df(
        spark,
        [(None, 0.5), ("empty", 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    mixed_df = plan_mix(
        compute_document_sizes(documents_df),
        weights_df,
        MixSettings(block_documents=2, min_shards=2),
    ).draw(documents_df)

    assert collect_sorted_rows(mixed_df.select("document.*")) == collect_sorted_rows(
        with_conflicting_columns(upsampled_df.union(upsampled_df))
    )
    rows = mixed_df.collect()
    for shard in (0, 1):
        positions = [row.position for row in rows if row.shard == shard]
        assert positions and positions == sorted(positions)


def test_meets_targets_with_thousands_of_sources(spark):
    rows = [
        (doc_id, f"site {doc_id % 3000}", 1 + (doc_id % 3000) ** 2 % 211)
        for doc_id in range(9000)
    ]
    sizes_df = create_df(spark, rows, SIZES_SCHEMA)
    plan = plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df),
        MixSettings(share=2.5, min_shards=5, band_sources=100),
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    usage_rows = plan.usage(sizes_df).collect()
    for row in usage_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken

    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(source_sizes))}
    targets = brute_force.mix_targets(source_sizes, weights, share=2.5)
    assert len(usage_rows) == len(rows) and {
        row.source: row.target for row in usage_rows
    } == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[row.source] - row.target) <= row.size / 2
        for row in usage_rows
    )


@pytest.mark.parametrize(("shards", "band_sources"), [(1, 1024), (300, 1024), (300, 1)])
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    spark, shards, band_sources
):
    quotas = {"a": 9000, "b": 5990, "c": 17, "d": 0}
    settings = MixSettings(
        min_shards=shards, shard_blocks=20_000, band_sources=band_sources
    )
    assignments = collect_sorted_rows(
        split_quotas(
            create_df(spark, quotas.items(), "origin string, quota long"), settings
        )
    )
    assert [row[:2] for row in assignments] == [
        (origin, draw) for origin, quota in quotas.items() for draw in range(quota)
    ]
    shard_sizes = Counter(shard for _, _, shard in assignments)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and np.ptp(list(shard_sizes.values())) <= 1
    )

    source_a_counts = np.bincount(
        [shard for origin, _, shard in assignments if origin == "a"]
    )
    assert source_a_counts.var() == pytest.approx(
        15_007 / shards * 0.6 * 0.4 * (1 - 1 / shards), rel=0.25
    )


def sample_hypergeometric(spark, num_samples, *distribution_params):
    sample_col = hypergeometric(
        *(lit(param).cast("long") for param in distribution_params), col("id")
    )
    return np.ravel(collect_sorted_rows(spark.range(num_samples).select(sample_col)))


def test_hypergeometric_samples_match_pmf(spark):
    expected_pmf = [comb(14, k) * comb(6, 9 - k) / comb(20, 9) for k in range(10)]
    assert np.bincount(
        sample_hypergeometric(spark, 20_000, 20, 14, 9)
    ) / 20_000 == pytest.approx(expected_pmf, abs=0.01)


def test_hypergeometric_sampling_scales_to_billions_of_blocks(spark):
    samples = sample_hypergeometric(spark, 100, 4 * 10**9, 10**6, 2 * 10**9)
    assert samples.mean() == pytest.approx(
        500_000, abs=200
    ) and samples.std() == pytest.approx(500, rel=0.25)
