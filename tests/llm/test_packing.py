"""Packing preserves every document's tokens and needs about as few sequences as a single global best-fit pass."""

import json
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillmart.llm.packing import (
    PackingSettings,
    assemble_sequences,
    best_fit_decreasing,
    pack,
    pack_documents,
)
from tillmart.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_validated_sequence_lengths(packed_df, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit the capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    fragments = [
        *"ab Z 1 .,'\n\t\r-é日🙂\xa0\x85 \x1c",
        "'s",
        "'ll",
        "  ",
        "\n\n",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(Random(seed).choices(fragments, k=seed % 40)) for seed in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000, "fr"), *random_texts]
    token_ids_by_doc = defaultdict(list)
    pieces_df = pack_documents(
        create_documents_df(spark, texts).coalesce(2), get_tokenizer_path(name)
    )
    for doc_id, piece_index, start, length, token_bytes, _, _ in collect_sorted_rows(
        pieces_df
    ):
        assert start == len(token_ids_by_doc[doc_id]) and (
            length == 1024 if piece_index else 0 < length <= 1024
        )
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ], json.dumps(text)


def test_sequences_decode_to_original_texts(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], *(prose(seed, 7 * seed) for seed in range(20))]
    documents_df = with_conflicting_columns(create_documents_df(spark, texts)).coalesce(
        2
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_documents(documents_df, settings=PackingSettings(capacity=64))
    ).collect():
        token_ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(token_ids) == sequence.length <= 64
        for part in sequence.pieces:
            pieces_by_doc[part.doc_id][part.piece] = token_ids[
                part.offset : part.offset + part.length
            ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    for doc_id, text in enumerate(texts):
        token_ids = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert tokenizer.decode(token_ids[:-1], skip_special_tokens=False) == (
            text or ""
        )


def test_empty_texts_and_duplicate_rows_each_produce_one_piece(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [(None, None), (1, ""), (1, "")]).coalesce(1),
        end_id=7,
    )
    assert collect_sorted_rows(pieces_df) == [
        (doc_id, 0, 0, 1, b"\x07\0\0\0", 0, offset)
        for offset, doc_id in enumerate((None, 1, 1))
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 20)))
def test_best_fit_matches_brute_force(sizes):
    bins, _ = best_fit_decreasing(np.array(sizes, int), 20)
    assert sorted(np.bincount(bins, sizes)) == brute_force.best_fit_fills(sizes, 20)


def test_underfull_bins_merge_across_all_tree_levels(spark):
    one_row_per_partition_df = spark.range(8, numPartitions=8).selectExpr(
        "id", "12L AS length"
    )
    assert get_validated_sequence_lengths(
        pack(one_row_per_partition_df, PackingSettings(capacity=100, fan_in=2)), 100
    ) == [96]


def test_many_partitions_pack_nearly_as_well_as_one(spark):
    lengths = [
        None,
        0,
        *[100] * 200,
        *np.random.default_rng(0).integers(1, 70, 1500).tolist(),
    ]
    pieces_df = with_conflicting_columns(
        create_df(spark, [(length, -1) for length in lengths], "length int, offset int")
    )
    packed_df = pack(
        pieces_df.repartition(9),
        PackingSettings(capacity=100, fan_in=3, carried_bins=4),
    )
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(pieces_df.drop("offset"))
    assert len(get_validated_sequence_lengths(packed_df, 100)) <= 1.02 * len(
        brute_force.best_fit_fills(lengths[1:], 100)
    )


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="capacity"):
        best_fit_decreasing(np.array([3, 21]), 20)
