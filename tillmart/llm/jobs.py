"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillmart.llm.frames import sample_labelled_texts, read_table
from tillmart.llm.language import fit_text_model, identify_languages
from tillmart.llm.licenses import scan_licenses
from tillmart.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from tillmart.llm.neighbours import group_near_duplicate_embeddings
from tillmart.llm.packing import pack_documents, with_checksums
from tillmart.llm.quality import fit_log_ratios, score_quality
from tillmart.llm.secret_scan import fit_scanner
from tillmart.llm.simhash import simhash_groups
from tillmart.llm.starter_findings import generate_starter_findings
from tillmart.llm.toxicity import fit_toxicity
from tillmart.llm.urls import classify_urls, create_rule_table

# Maximum number of labelled documents used to train a model. All other steps process every row.
MAX_EXAMPLES = 50_000
TOXICITY_THRESHOLD = 0.3
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the 25% holdout split, whose labels are excluded from toxicity training."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def fit_quality_log_ratios(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> np.ndarray:
    """Fit the quality model by comparing documents labelled high quality with all `documents`."""
    positive_examples = sample_labelled_texts(
        documents, labels.filter(col("quality") == 1), "quality", max_examples
    )
    return fit_log_ratios(positive_examples, documents)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3, ..."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return plan_mix(sizes, assign_cyclic_weights(sizes)).usage(sizes)


def page_languages(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Identify each page's language using a text model trained on the documents' `lang` labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_text_model(
        sample_labelled_texts(documents, documents, "lang", max_examples)
    )
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact credentials in each document, using `source` as the document path."""
    return fit_scanner(generate_starter_findings(spark)).scan(
        read_table(spark, data_dir, "documents"), path="source"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences; return each chunk's position and a checksum instead of token ids."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)
    ).drop("ids")


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's toxicity and locate toxic passages, training only on labels outside the holdout split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out), max_examples
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, directly or through an alias."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Compute each document's quality metrics and flag whether it is suitable for training."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(
        documents,
        fit_quality_log_ratios(
            documents, read_table(spark, data_dir, "labels"), max_examples
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at a cosine similarity threshold of 0.98."""
    return group_near_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster at a Hamming distance threshold of 3."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
