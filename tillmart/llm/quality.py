"""Quality filtering by the likelihood ratio of hashed n-grams (based on Xie et al., 2023).

Two multinomials are fitted over hashed unigrams and bigrams, one on trusted texts and one on the
whole raw corpus. A text's score is the mean log ratio of its n-grams: about 0 or above if it resembles
the trusted texts, and far below if its n-grams occur only in the raw corpus. Runs of punctuation are
separate tokens and case is preserved, since that is where low-quality text differs most.

No text is shuffled. Tasks pre-aggregate their counts, and the model has `NUM_BUCKETS` weights
regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillmart.llm.texts import (
    NEWLINE,
    TextBlock,
    pair_hashes,
    find_true_runs,
    text_blocks,
)

NUM_BUCKETS = 1 << 14
# Additive smoothing for each trusted bucket, applied proportionally to the raw counts, so rare n-grams score near 0.
PSEUDO_COUNT = 4.0
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet: `min_words`, at most `max_repeat_percent` of words in repeated trigrams, and `min_score`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.4


def _hash_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    char_classes = block.is_visible().view(np.int8) + block.is_alphanumeric()
    boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)) != 0)
    tokens = np.flatnonzero(char_classes[boundaries] != 0)
    hashes = block.hashes(boundaries[tokens], boundaries[tokens + 1])
    text_idx = block.owners(boundaries[tokens])
    is_same_text = text_idx[1:] == text_idx[:-1]
    buckets = np.concatenate([hashes, pair_hashes(hashes)[is_same_text]]) & (
        NUM_BUCKETS - 1
    )
    return np.concatenate([text_idx, text_idx[1:][is_same_text]]), buckets.view(
        np.int64
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            counts += np.bincount(_hash_ngrams(block)[1], minlength=NUM_BUCKETS)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Count the n-grams of the `text` column per hash bucket."""
    partial_counts = texts.select("text").mapInArrow(
        _count_ngrams, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), NUM_BUCKETS
    )


def fit_log_ratios(trusted: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio of `trusted` to `raw`, or all zeros if either has no words."""
    target = ngram_counts(trusted)
    background = ngram_counts(raw)
    if not target.any() or not background.any():
        return np.zeros(NUM_BUCKETS)
    return np.log(
        (target + PSEUDO_COUNT)
        / (background * target.sum() / background.sum() + PSEUDO_COUNT)
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize(left * (int(right.max(initial=0)) + 1) + right)[0]


def _repeated_trigram_mask(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a trigram that occurs more than once. Texts must not share word codes."""
    trigrams = _factorize_pairs(
        _factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    is_repeated = np.bincount(trigrams)[trigrams] > 1
    mask = np.zeros(len(word_codes), bool)
    for shift in range(3):
        mask[shift : shift + len(is_repeated)] |= is_repeated
    return mask


def _count_duplicate_lines(block: TextBlock, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = find_true_runs(block.data != NEWLINE)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text_idx = block.owners(starts)
    _, first_idx = np.unique(
        _factorize_pairs(text_idx, block.codes(starts, ends)), return_index=True
    )
    return block.per_text(text_idx) - block.per_text(text_idx[first_idx])


def _compute_block_metrics(block: TextBlock, log_ratios: np.ndarray) -> pa.StructArray:
    is_visible = block.is_visible()
    starts, ends = find_true_runs(is_visible)
    text_idx = block.owners(starts)
    is_symbol = np.logical_or.reduce([block.data == symbol for symbol in SYMBOLS])
    is_repeated = _repeated_trigram_mask(
        _factorize_pairs(text_idx, block.codes(starts, ends))
    )
    ngram_text_idx, buckets = _hash_ngrams(block)
    metrics = {
        "n_words": block.per_text(text_idx),
        "word_chars": np.add.reduceat(
            is_visible & block.starts_character(), block.bounds[:-1], dtype=np.int64
        ),
        "n_symbols": block.per_text(block.owners(np.flatnonzero(is_symbol))),
        "n_dup_lines": _count_duplicate_lines(block, starts),
        "n_repeat_words": block.per_text(text_idx[is_repeated]),
        "score": block.per_text(ngram_text_idx, log_ratios[buckets])
        / np.maximum(block.per_text(ngram_text_idx), 1),
    }
    return pa.record_batch(metrics).to_struct_array()


def _metrics_column(text: Column, log_ratios: np.ndarray) -> Column:
    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_block_metrics(block, log_ratios) for block in text_blocks(texts)]
        )

    return compute_metrics(text)


def _quality_flags(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    num_words = metrics["n_words"]
    base_failed = (num_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * num_words
    )
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["score"] >= rules.min_score),
    }


def score_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `doc_id`, quality metrics, `base_failed`, `kept` and `score` for each row of `documents`.

    Words are runs of characters other than ASCII whitespace. `word_chars` counts their code points,
    `n_symbols` counts occurrences of `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in trigrams that occur more than once in the text.

    Texts are not truncated. A null or empty text gets 0 for every metric and is not kept. A score equal
    to the threshold passes. Duplicate rows and null ids are scored like any other row; other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    with_metrics = documents.select(
        "doc_id", _metrics_column(col("text"), log_ratios).alias("measures")
    )
    flagged = with_metrics.withColumns(_quality_flags(col("measures"), rules))
    count_columns = [
        f"measures.{name}"
        for name in with_metrics.schema["measures"].dataType.names
        if name != "score"
    ]
    return flagged.select(
        "doc_id", *count_columns, "base_failed", "kept", "measures.score"
    )


def filter_by_quality(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with the input schema unchanged."""
    return documents.where(
        _quality_flags(_metrics_column(col("text"), log_ratios), rules)["kept"]
    )
