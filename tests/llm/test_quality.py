"""Quality metrics match the brute-force reference, and the model distinguishes prose from junk."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tillmart.llm.quality import (
    NUM_BUCKETS,
    QualityRules,
    fit_log_ratios,
    score_quality,
    filter_by_quality,
    ngram_counts,
)

ZERO_LOG_RATIOS = np.zeros(NUM_BUCKETS)


def junk(seed):
    """Generate low-quality test text by deliberately corrupting prose with symbols."""
    return ["### ", " | ", "!! "][seed % 3].join(prose(f"junk {seed}").split())


def test_quality_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(2, 30) * 3,
        prose(3, 60_000),
        junk(0),
        "a b",
        "c a b",
        "c",
    ]
    scored_by_id = collect_by_id(
        score_quality(
            with_conflicting_columns(create_documents_df(spark, texts)).coalesce(1),
            ZERO_LOG_RATIOS,
        )
    )
    assert [scored_by_id[doc_id][1:6] for doc_id in range(len(texts))] == list(
        map(brute_force.quality_measures, texts)
    )


def test_base_rules_at_boundary_values(spark):
    unique_words = [f"w{i}" for i in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    scored_df = score_quality(
        create_documents_df(spark, map(" ".join, word_lists)),
        ZERO_LOG_RATIOS,
        QualityRules(min_score=0.0),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            scored_df.select("doc_id", "base_failed", "kept")
        )
    ] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_filter_keeps_unseen_prose_and_drops_junk(spark):
    raw_df = create_documents_df(
        spark, [*map(prose, range(200)), *map(junk, range(30))]
    )
    log_ratios = fit_log_ratios(raw_df.filter("doc_id < 80"), raw_df)
    filtered_df = filter_by_quality(with_conflicting_columns(raw_df), log_ratios)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(raw_df.filter("doc_id < 200"))
    )
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_counts_all_unigrams_and_bigrams_regardless_of_partitioning(spark):
    documents_df = create_documents_df(spark, ["a b, c", None, "a", prose(1, 1) * 2])
    counts = ngram_counts(documents_df.filter("doc_id < 3"))
    assert counts.sum() == (4 + 3) + 1 and counts.max() == 2
    assert np.array_equal(
        ngram_counts(documents_df.coalesce(1)),
        ngram_counts(documents_df.repartition(4)),
    )


def test_score_is_averaged_over_full_text(spark):
    log_ratios = np.where(
        ngram_counts(create_documents_df(spark, ["spam"])) > 0, -1.0, 0.0
    )
    scores = collect_sorted_rows(
        score_quality(
            create_documents_df(spark, ["spam", "ham " * 99_999 + "spam"]), log_ratios
        ).select("score")
    )
    assert scores == [(-1.0,), (pytest.approx(-1 / 199_999),)]


def test_only_base_rules_apply_without_trusted_texts(spark):
    documents_df = create_documents_df(
        spark, [(1, junk(0)), (1, junk(0)), (None, prose(1)), (2, None)]
    )
    log_ratios = fit_log_ratios(create_documents_df(spark, []), documents_df)
    actual = collect_sorted_rows(
        score_quality(documents_df, log_ratios).select("doc_id", "kept")
    )
    assert actual == [(None, True), (1, True), (1, True), (2, False)]
