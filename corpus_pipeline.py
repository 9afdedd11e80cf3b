"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except
the last preserve the input schema. `run` materializes each result as Parquet in the shared
checkpoint directory, so upstream stages are never recomputed.

Every stage processes texts without truncation, returns empty output for empty input, and avoids name
collisions between extra input columns and its internal columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillmart.llm.frames import read_table
from tillmart.llm.jobs import fit_quality_log_ratios
from tillmart.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from tillmart.llm.packing import pack_documents, with_checksums
from tillmart.llm.quality import filter_by_quality
from tillmart.llm.secret_scan import fit_scanner
from tillmart.llm.simhash import drop_near_duplicates
from tillmart.llm.starter_findings import generate_starter_findings
from tillmart.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled high quality.

    Null and empty texts count as too short. Duplicate rows get the same verdict, and nulls in other
    columns have no effect.
    """
    return filter_by_quality(
        docs, fit_quality_log_ratios(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Texts with no words form a single group. Identical rows are deduplicated, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker and recompute `n_chars`.

    All rows are preserved, including duplicates, and null texts remain null.
    """
    redacted_df = fit_scanner(generate_starter_findings(spark)).redact(
        docs, path="source"
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the input's total word count, with source weights cycling through 1, 2, 3.

    A document appears once for each time it is sampled. Null is treated as its own source, and a null
    text counts as zero words.
    """
    sizes_df = compute_document_sizes(docs)
    return (
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df))
        .draw(docs)
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of up to 1024 tokens.

    A document sampled twice is packed twice, and a null text is encoded as a single end-of-text token.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
