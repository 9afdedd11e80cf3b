"""Toxic passages are detected at any position in a document. The insults are nonsense words made up for the tests."""

from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillmart.llm.toxicity import fit_toxicity, maximal_segments

INSULTS = ["grumk", "snarv", "blörk", "zixx", "plugh"]


def toxic(seed):
    words = prose(f"toxic {seed}").split(" ")
    rng = Random(seed)
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def fit_test_model(spark, labelled_texts, **options):
    labels_df = create_df(
        spark,
        [(doc_id, 1, label) for doc_id, (_, label) in enumerate(labelled_texts)],
        LABELS_SCHEMA,
    )
    return fit_toxicity(
        create_documents_df(spark, [text for text, _ in labelled_texts]),
        labels_df,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(f"{toxic(0)} harmless rarity", 1)] * 300
    edge_cases = [(None, 0), ("", 1), (toxic(1), None)]
    return fit_test_model(
        spark,
        [
            *((toxic(n), 1) for n in range(80)),
            *((prose(n), 0) for n in range(500)),
            *duplicates,
            *edge_cases,
        ],
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    prefix_sums = [0, *accumulate(scores)]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    spans = [
        (
            positive_indices[segment.first],
            positive_indices[segment.last],
            segment.after - segment.before,
        )
        for segment in segments
    ]
    assert spans == brute_force.maximal_segments(scores)


def test_classifies_unseen_documents(spark, model):
    texts = [*map(toxic, range(1000, 1050)), *map(prose, range(1000, 1150))]
    scored_by_id = collect_by_id(model.score(create_documents_df(spark, texts)))
    assert [scored_by_id[doc_id].score >= 0.3 for doc_id in range(200)] == [
        True
    ] * 50 + [False] * 150


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Grumk, you SNARV blörk"
    second = "zixx and plugh"
    text = " ".join(
        [prose(1, 20_000, "de"), "İ🙂", first, prose(2, 20_000, "fr"), second]
    )
    scored_row = collect_by_id(
        model.score(create_documents_df(spark, ["é grumk", text]).coalesce(1))
    )[1]
    assert [
        text[span.start : span.start + span.length] for span in scored_row.passages
    ] == [first, second]
    assert scored_row.score > 0.9


@pytest.mark.parametrize("gap", [0, 29])
def test_counts_every_occurrence_of_repeated_insult(spark, model, gap):
    passage = (" and" * gap + " ").join(["grumk"] * 100)
    text = f"{prose(1, 2000)} {passage} {prose(2, 2000)}"
    scored_row = collect_by_id(model.score(create_documents_df(spark, [text])))[0]
    assert [
        text[span.start : span.start + span.length] for span in scored_row.passages
    ] == [passage]
    assert scored_row.score > 0.9


def test_benign_words_from_duplicated_toxic_document_are_not_flagged(spark, model):
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, ["harmless rarity " * 20])).select(
            "passages"
        )
    ) == [([],)]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = model.score(
        with_conflicting_columns(
            create_documents_df(spark, [*EDGE_CASE_TEXTS, (None, "a"), (0, None)])
        )
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 < row.score < 0.05 and not row.passages for row in rows
    )


@pytest.mark.parametrize(("label", "expected"), [(0, 0), (1, 1), (None, 0.5)])
def test_score_is_defined_for_single_class_or_null_labels(spark, label, expected):
    model = fit_test_model(
        spark, [(prose(seed), label) for seed in range(30)], max_examples=20
    )
    assert model.score(
        create_documents_df(spark, [prose(99)])
    ).first().score == pytest.approx(expected, abs=0.05)
