"""Detect toxic passages as maximal-scoring segments of token log-odds.

1. Each token is scored by its log-odds of occurring in a toxic rather than a clean example, under a
   Dirichlet prior pooled from both classes (Monroe et al., 2008). Tokens that are not clearly toxic
   get a small gap penalty instead, so the cumulative score decreases over clean text.
2. A linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999). A toxic passage's
   score is independent of the amount of surrounding clean text.
3. Random segments in clean text follow an extreme-value distribution: n tokens contain about
   K n exp(-L s) segments scoring above s (Karlin and Altschul, 1990). This is a segment's E-value;
   K and L are fitted to the clean examples. A text's evidence sums the surprisal of its segments,
   and logistic regression calibrates it to a probability. Both fits use leave-one-out token counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    size,
    transform,
    xxhash64,
)

from tillmart.llm.frames import sample_labelled_texts
from tillmart.llm.texts import TextBlock, pair_hashes, find_true_runs, text_blocks
from tillmart.storage.scratch import materialize

# Number of token hash buckets, which bounds the lexicon size.
NUM_BUCKETS = 1 << 24
# Prior pseudo-count per token, split between the classes in proportion to their sizes.
PRIOR_EXAMPLES = 1.0
# Odds threshold for a token to score, applied after discounting for sampling error.
MIN_ODDS = 6.0
# Penalty for a non-scoring token, on top of offsetting the mean gain of clean text.
GAP_COST = 0.02

_SCAN_SCHEMA = (
    "struct<n_tokens:long,segments:array<struct<start:long,length:long,score:double>>>"
)


class Segment(NamedTuple):
    """An inclusive index range, `first` to `last`, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(
    scores_before: list[float], scores_after: list[float]
) -> list[Segment]:
    """Find all maximal-scoring segments, given the cumulative score before and after each positive item.

    A segment's `lower` indexes the nearest earlier one with a lower starting score, keeping the search linear.
    """
    segments: list[Segment] = []
    for index, (before, after) in enumerate(zip(scores_before, scores_after)):
        first, lower = index, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            merged = segments[lower]
            del segments[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        segments.append(Segment(first, index, before, after, lower))
    return segments


class _Tokens:
    """The alphanumeric tokens in a text block, with their offsets, text indices and hashes."""

    def __init__(self, block: TextBlock):
        self.block = block
        self.starts, self.ends = find_true_runs(block.is_alphanumeric())
        self.owners = block.owners(self.starts)
        self.hashes = block.hashes(self.starts, self.ends)
        self.buckets = (self.hashes & (NUM_BUCKETS - 1)).view(np.int64)


def _tokenize(texts: pa.Array) -> Iterator[_Tokens]:
    return map(_Tokens, text_blocks(pc.utf8_lower(texts)))


@dataclass(frozen=True)
class Lexicon:
    """The sorted hash `buckets` of scoring tokens, and the gap penalty (`cost`) for all other tokens.

    `gains` has three rows, computed by leaving out one clean example containing the token, one toxic, or none.
    """

    buckets: np.ndarray
    gains: np.ndarray
    cost: float

    def scan(self, text: Column, left_out: Column | None = None) -> Column:
        """Return a text's token count and maximal segments. Pass a training example's label as `left_out`."""

        @arrow_udf(_SCAN_SCHEMA)
        def scan_texts(texts: pa.Array, gain_rows: pa.Array) -> pa.Array:
            rows = gain_rows.to_numpy()
            return pa.concat_arrays(
                [
                    self._scan_block(tokens, rows[tokens.block.rows])
                    for tokens in _tokenize(texts)
                ]
            )

        return scan_texts(
            make_valid_utf8(text), lit(2) if left_out is None else left_out
        )

    def _hits(
        self, tokens: _Tokens, gain_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gains of tokens with a positive gain."""
        hits = np.flatnonzero(
            pc.is_in(tokens.buckets, pa.array(self.buckets)).to_numpy(
                zero_copy_only=False
            )
        )
        gains = self.gains[
            gain_rows[tokens.owners[hits]],
            np.searchsorted(self.buckets, tokens.buckets[hits]),
        ]
        return hits[gains > 0], gains[gains > 0]

    def _scan_block(self, tokens: _Tokens, gain_rows: np.ndarray) -> pa.Array:
        block, (hits, gains) = tokens.block, self._hits(tokens, gain_rows)
        continuation_offsets = np.flatnonzero(~block.starts_character())
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (block.bounds, tokens.starts[hits], tokens.ends[hits])
        )
        segments = [[] for _ in range(len(block))]
        text_indices, first_hits = np.unique(tokens.owners[hits], return_index=True)
        for text_index, indices in zip(
            text_indices, np.split(np.arange(len(hits)), first_hits[1:])
        ):
            scores_after = np.cumsum(gains[indices]) - self.cost * (
                hits[indices] - hits[indices[0]] - np.arange(len(indices))
            )
            for segment in maximal_segments(
                (scores_after - gains[indices]).tolist(), scores_after.tolist()
            ):
                start = starts[indices[segment.first]]
                end = ends[indices[segment.last]]
                segments[text_index].append(
                    (
                        start - text_starts[text_index],
                        end - start,
                        segment.after - segment.before,
                    )
                )
        segment_type = pa.struct(
            {"start": pa.int64(), "length": pa.int64(), "score": pa.float64()}
        )
        columns = {
            "n_tokens": block.per_text(tokens.owners),
            "segments": pa.array(segments, pa.list_(segment_type)),
        }
        return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class NullDistribution:
    """Segment distribution in clean text: `rate` segments per token, with exponential score `decay`."""

    rate: float
    decay: float

    def log_e_value(self, scan: Column, segment: Column) -> Column:
        """Return the log of the expected number of segments scoring at least this high in equally long clean text."""
        return log(self.rate * scan["n_tokens"]) - self.decay * segment["score"]

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the sum of log(1 + 1/E) over a text's segments, or 0 if it has none."""
        log_e_values = transform(
            scan["segments"], lambda segment: self.log_e_value(scan, segment)
        )
        surprisals = transform(
            log_e_values, lambda x: greatest(-x, lit(0.0)) + log1p(exp(-F.abs(x)))
        )
        return log1p(
            aggregate(surprisals, lit(0.0), lambda acc, surprisal: acc + surprisal)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float

    def score(self, documents: DataFrame, max_e_value: float = 0.01) -> DataFrame:
        """Return `doc_id`, the toxicity probability `score` and the toxic `passages` for each input row.

        A passage is a segment with an `e_value` of at most `max_e_value`; its zero-based `start` and
        `length` are in code points. Scoring uses the full text and ignores other columns. Null or empty
        text scores the same as text without toxic tokens. Duplicate rows and null ids are scored
        normally. Empty input produces empty output.
        """
        scan = col("scan")
        segments = transform(
            scan["segments"],
            lambda s: s.withField("e_value", exp(self.law.log_e_value(scan, s))),
        )
        return documents.select(
            "doc_id", self.lexicon.scan(col("text")).alias("scan")
        ).select(
            "doc_id",
            (
                1 / (1 + exp(-self.intercept - self.slope * self.law.evidence(scan)))
            ).alias("score"),
            F.filter(segments, lambda segment: segment["e_value"] <= max_e_value).alias(
                "passages"
            ),
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash of 3-token shingles, so near-duplicates do not inflate token counts."""

    @arrow_udf("long")
    def minhash(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        for tokens in _tokenize(texts):
            shingles = pair_hashes(pair_hashes(tokens.hashes)).view(np.int64)
            same_text = tokens.owners[2:] == tokens.owners[:-2]
            np.minimum.at(
                min_hashes[tokens.block.rows],
                tokens.owners[2:][same_text],
                shingles[same_text],
            )
        return pa.array(min_hashes, mask=min_hashes == np.iinfo(np.int64).max)

    texts = examples.select(make_valid_utf8("text").alias("text"), "label")
    hashed = texts.withColumn("family", coalesce(minhash("text"), xxhash64("text")))
    return (
        hashed.groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's document frequencies by hash bucket and label."""
    for batch in batches:
        labels, block_keys = batch["label"].to_numpy(), []
        for tokens in _tokenize(batch["text"]):
            text_indices, buckets = np.divmod(
                pc.unique(tokens.owners * NUM_BUCKETS + tokens.buckets).to_numpy(),
                NUM_BUCKETS,
            )
            block_keys.append(
                (2 * buckets + labels[tokens.block.rows][text_indices]).astype(np.int32)
            )
        keys, counts = np.unique(np.concatenate(block_keys), return_counts=True)
        yield pa.record_batch(
            {
                "bucket": keys >> 1,
                "toxic": counts * (keys & 1),
                "clean": counts * (~keys & 1),
            }
        )


def _token_log_odds(
    toxic: np.ndarray, clean: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Return smoothed log-odds above `MIN_ODDS`, or 0, after shifting counts one standard error against toxicity."""
    toxic = np.maximum(toxic, 0)
    clean = np.maximum(clean, 0)
    smoothed_toxic = (toxic - np.sqrt(toxic)) / toxic_fraction + PRIOR_EXAMPLES
    smoothed_clean = (clean + np.sqrt(clean + 1)) / (
        1 - toxic_fraction
    ) + PRIOR_EXAMPLES
    return np.maximum(np.log(smoothed_toxic / smoothed_clean / MIN_ODDS), 0)


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    batch_counts = examples.mapInArrow(
        _count_document_frequencies, "bucket int, toxic long, clean long"
    )
    counts = materialize(
        batch_counts.groupBy("bucket").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    is_candidate = (col("toxic") > 1) & (
        col("toxic") / total_toxic > MIN_ODDS * col("clean") / total_clean
    )
    buckets, toxic, clean = (
        column.to_numpy()
        for column in counts.filter(is_candidate).toArrow().sort_by("bucket")
    )
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    gains = np.stack(
        [
            _token_log_odds(toxic, clean - 1, toxic_fraction),
            _token_log_odds(toxic - 1, clean, toxic_fraction),
            _token_log_odds(toxic, clean, toxic_fraction),
        ]
    )
    has_gain = gains[0] > 0
    return Lexicon(
        buckets[has_gain].astype(np.int64),
        gains[:, has_gain],
        GAP_COST + gains[0] @ clean / total_clean,
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit intercept and slope by Newton's method. A weak Gaussian prior keeps them finite on separable or empty data."""
    features = np.column_stack([np.ones(len(labels)), evidence])
    weights = np.zeros(2)
    precision = 0.01
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + precision * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - precision * weights
        )
    return weights


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Null labels are ignored. With single-class training data, every text scores close to that class's label.
    With no training data, every text scores 0.5.
    """
    binary_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    examples = materialize(
        _deduplicate_examples(
            sample_labelled_texts(documents, binary_labels, "toxic", max_examples)
        )
    )
    lexicon = _fit_lexicon(examples)
    scan = col("scan")
    scans = materialize(
        examples.select(
            "label", lexicon.scan(col("text"), left_out=col("label")).alias("scan")
        )
    )

    total_score = aggregate(
        "scan.segments.score", lit(0.0), lambda acc, score: acc + score
    )
    clean_totals = scans.filter(col("label") == 0).agg(
        *map(F.sum, ["scan.n_tokens", size("scan.segments"), total_score])
    )
    num_tokens, num_segments, score_sum = (
        (total or 0) + 1 for total in clean_totals.first()
    )
    null_dist = NullDistribution(
        rate=num_segments / num_tokens, decay=num_segments / score_sum
    )

    calibration_data = (
        scans.select(null_dist.evidence(scan).alias("evidence"), "label")
        .toArrow()
        .sort_by("evidence")
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic(*(column.to_numpy() for column in calibration_data)).tolist(),
    )
