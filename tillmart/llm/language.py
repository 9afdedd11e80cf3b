"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page) ~ P(text | language) * P(declared language | language) * P(language | host)

The first factor comes from a byte trigram model trained on labelled texts. The other two are estimated
from the pages themselves, using each page's text posterior as a soft vote. Votes are smoothed
hierarchically (host, domain, top-level domain, whole crawl), so hosts with few pages back off to the
broader levels. The text likelihood dominates for long texts; short texts rely on the other signals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillmart.llm.frames import let
from tillmart.llm.texts import SPACE, TextBlock, text_blocks
from tillmart.llm.urls import extract_host
from tillmart.operators.skew import lookup_join
from tillmart.storage.scratch import materialize

UNDETERMINED = "und"
BUCKET_BITS = 16
# Probability mass spread uniformly across buckets, so an unseen trigram favours no language.
UNSEEN_SHARE = 0.01
# Each byte appears in three trigrams, so scale down to avoid triple-counting its evidence.
TRIGRAM_WEIGHT = 1 / 3

_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z))"
)
_MAIN_CONTENT_PATTERN = r"(?is)<(article|main)\b[^<>]*>(.*(?=</\1)|.*)"
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class FusionSettings:
    """Prior settings. `prior_pages` is the strength of each level's prior, as a pseudocount of pages.

    `declared_trust` is the prior probability that a page's declared language is correct.
    """

    prior_pages: float = 10.0
    declared_trust: float = 0.8


def _hash_trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash bucket of the trigram centred on each byte of a word."""
    in_word = block.is_alphanumeric() & (block.data > ord("9"))
    padded = np.pad(
        np.where(in_word, block.data, SPACE), 1, constant_values=SPACE
    ).astype(np.uint32)
    positions = np.flatnonzero(in_word)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[positions]
    return positions, (trigrams * 0x9E3779B1 >> (32 - BUCKET_BITS)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for block in text_blocks(
                pc.utf8_lower(batch["text"].filter(pc.equal(batch["label"], language)))
            ):
                counts += np.bincount(_hash_trigrams(block)[1], minlength=len(counts))
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )


@dataclass(frozen=True)
class TextModel:
    """Byte trigram model holding the log probability of each hash bucket for each of the sorted `languages`."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of the text's log likelihood per language, or zeros if the text has no letters."""

        @arrow_udf("array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            sums = np.zeros((len(texts), len(self.languages)))
            for block in text_blocks(pc.utf8_lower(texts)):
                positions, buckets = _hash_trigrams(block)
                text_indices = block.owners(positions)
                sums[block.rows].T[:] = [
                    block.per_text(text_indices, log_probs[buckets])
                    for log_probs in self.log_probabilities
                ]
            offsets = np.arange(0, sums.size + 1, len(self.languages))
            return pa.ListArray.from_arrays(offsets, TRIGRAM_WEIGHT * sums.ravel())

        return score_texts(make_valid_utf8(text))


def fit_text_model(examples: DataFrame) -> TextModel:
    """Fit a trigram model on `text` and its language `label`. With no examples, the only class is `UNDETERMINED`."""
    texts = examples.select(make_valid_utf8("text").alias("text"), "label").dropna()
    batch_counts = texts.mapInArrow(
        _count_trigrams, "label string, bucket long, count long"
    )
    totals = (
        batch_counts.groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    if not len(totals):
        return TextModel([UNDETERMINED], np.zeros((1, 1 << BUCKET_BITS), np.float32))
    languages, language_indices = np.unique(
        totals["label"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    probabilities = (1 - UNSEEN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + UNSEEN_SHARE / counts.shape[1]
    return TextModel(languages.tolist(), np.log(probabilities).astype(np.float32))


def extract_page_text(html: Column) -> Column:
    """Extract page text, from `<article>` or `<main>` if present, stripping boilerplate, tags and entities."""
    content = let(
        regexp_replace(html, _BOILERPLATE_PATTERN, " "),
        lambda page: when(
            page.rlike(_MAIN_CONTENT_PATTERN),
            regexp_extract(page, _MAIN_CONTENT_PATTERN, 2),
        ).otherwise(page),
    )
    return regexp_replace(content, r"<[^<>]*+>|&#?\w{1,8};", " ")


def declared_language(html: Column) -> Column:
    """Extract the primary language subtag from `<html lang>` or a Content-Language `<meta>`; empty if absent."""
    attribute_pattern = (
        r"html\b[^<>]*?\blang|meta\b(?=[^<>]*content-language)[^<>]*?\bcontent"
    )
    pattern = rf"""(?i)<(?:{attribute_pattern})\s*=\s*["']?\s*([a-z]{{2,3}})(?![a-z])"""
    return lower(regexp_extract(coalesce(html, lit("")), pattern, 1))


def _softmax(logits: Column) -> Column:
    def normalize(weights: Column) -> Column:
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total, lambda total: transform(weights, lambda weight: weight / total)
        )

    def shift_and_exponentiate(logits: Column) -> Column:
        return let(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        )

    return let(let(logits, shift_and_exponentiate), normalize)


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract per-page features. `votes` holds the text posterior, or zeros if the text has no letters."""
    host = regexp_replace(extract_host(col("url")), r"^.*@|:\d*$", "")
    declared = declared_language(col("html"))
    features = pages.select(
        "page_id",
        host.alias("host"),
        substring_index(host, ".", -2).alias("domain"),
        substring_index(host, ".", -1).alias("suffix"),
        declared.alias("declared"),
        model.log_likelihoods(extract_page_text(col("html"))).alias("text_logs"),
    )
    has_letters = array_min("text_logs") < 0
    zero_votes = array_repeat(lit(0.0), len(model.languages))
    return features.withColumn(
        "votes", when(has_letters, _softmax(col("text_logs"))).otherwise(zero_votes)
    )


def _sum_votes(num_languages: int) -> Column:
    return array(*(F.sum(col("votes")[i]) for i in range(num_languages))).alias("votes")


def _estimate_crawl_distributions(
    features: DataFrame, languages: Sequence[str], settings: FusionSettings
) -> tuple[Column, Column]:
    """Return the crawl-wide language prior and each page's log P(declared language | language) as array columns."""
    num_languages = len(languages)
    declared_index = array_position(lit(list(languages)), col("declared")).cast("int")
    votes = np.zeros((num_languages + 1, num_languages))
    for index, sums in (
        features.groupBy(declared_index).agg(_sum_votes(num_languages)).collect()
    ):
        votes[index] = sums
    crawl_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_languages)
    confusion_prior = settings.declared_trust * np.eye(
        num_languages + 1, num_languages, -1
    ) + (1 - settings.declared_trust) / (num_languages + 1)
    confusion = (votes + settings.prior_pages * confusion_prior) / (
        votes.sum(axis=0) + settings.prior_pages
    )
    return lit(crawl_prior), array(*map(lit, np.log(confusion)))[declared_index]


def _smooth_language_shares(
    group_votes: Column, parent_prior: Column, prior_pages: float
) -> Column:
    """Estimate a group's leave-one-out language distribution under a Dirichlet prior with mean `parent_prior`."""
    other_votes = zip_with(
        group_votes,
        "votes",
        lambda total, page_vote: greatest(total - page_vote, lit(0.0)),
    )
    return _softmax(
        zip_with(
            other_votes,
            parent_prior,
            lambda votes, prob: log(votes + prior_pages * prob),
        )
    )


def identify_languages(
    pages: DataFrame, model: TextModel, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Predict the most likely `language` and its `confidence` for each row of `pages` (`page_id`, `url`, `html`).

    `text_language`, `declared_language` and `host_language` give the result of each signal on its own.
    Only the model's languages can be predicted, and ties are broken alphabetically. A page with null
    HTML or no letters has a null `text_language` and is classified from the other signals. Pages without
    a host are grouped as a single host. Duplicate rows each contribute a vote and get the same prediction.
    Other columns are ignored, and empty input produces an empty result.
    """
    features = materialize(_extract_page_features(pages, model))
    num_languages = len(model.languages)
    prior, declared_log_probs = _estimate_crawl_distributions(
        features, model.languages, settings
    )
    host_votes = materialize(
        features.groupBy(*_HOST_LEVELS).agg(_sum_votes(num_languages))
    )
    vote_totals = host_votes.withColumnRenamed("votes", "host_votes")
    for level in _HOST_LEVELS[:-1]:
        level_votes = materialize(
            host_votes.groupBy(level).agg(
                _sum_votes(num_languages).alias(f"{level}_votes")
            )
        )
        vote_totals = lookup_join(
            vote_totals, level_votes, level, skewed_like=host_votes
        )
    for level in _HOST_LEVELS:
        prior = _smooth_language_shares(
            col(f"{level}_votes"), prior, settings.prior_pages
        )

    def get_top_language(scores_col: str) -> Column:
        return lit(list(model.languages))[
            array_position(scores_col, array_max(scores_col)).cast("int") - 1
        ]

    log_likelihoods = zip_with(
        "text_logs", declared_log_probs, lambda text, declaration: text + declaration
    )
    posterior = _softmax(
        zip_with(
            log_likelihoods,
            "prior",
            lambda log_likelihood, prob: log_likelihood + log(prob),
        )
    )
    features_with_prior = lookup_join(
        features, materialize(vote_totals.drop(*_HOST_LEVELS[:-1])), "host"
    ).withColumn("prior", prior)
    return features_with_prior.withColumn("posterior", posterior).select(
        "page_id",
        get_top_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(array_max("votes") > 0, get_top_language("votes")).alias("text_language"),
        nullif("declared", lit("")).alias("declared_language"),
        get_top_language("prior").alias("host_language"),
    )
