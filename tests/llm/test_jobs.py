"""Tests for the corpus jobs and pipeline on sample tables, a synthetic corpus and empty tables."""

import zlib
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tillmart.concurrency import map_concurrently
from tillmart.llm import __main__ as command_line
from tillmart.llm import jobs
from tillmart.llm.frames import bounded_sample, read_table
from tillmart.storage.scratch import materialize

LEADING_COLUMNS = {
    jobs.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    jobs.page_languages: "page_id:bigint,language:string,confidence:double",
    jobs.secret_findings: "doc_id:bigint,n_candidates:int",
    jobs.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    jobs.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    jobs.document_licenses: "doc_id:bigint,license:string,category:string",
    jobs.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    jobs.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    jobs.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
}


def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path):
    embeddings_schema = "vec_id long, embedding array<float>, label int"
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "embeddings": embeddings_schema,
    }.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    def assert_empty_result(job):
        result_df = job(spark, str(tmp_path))
        assert (
            result_df.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")
            and not result_df.collect()
        )

    map_concurrently(spark, assert_empty_result, LEADING_COLUMNS, threads=4)


def test_bounded_sample_selects_rows_with_lowest_hashes(spark):
    df = spark.range(20_000)
    expected_df = df.filter(xxhash64("id") >= 0).orderBy(xxhash64("id")).limit(50)
    assert collect_sorted_rows(bounded_sample(df, 50, "id")) == collect_sorted_rows(
        expected_df
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "document_licenses",
            "--data-dir",
            sample_dir,
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_table(spark, sample_dir, "documents").count()
    )
    assert {*command_line.JOBS, corpus_pipeline.run} == set(LEADING_COLUMNS)


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir, max_examples=100).filter(
        "NOT base_failed"
    )
    outcomes_df = (
        verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .select("quality", "kept")
        .distinct()
    )
    assert collect_sorted_rows(outcomes_df) == [(0, False), (1, True)]


def test_detected_languages_match_declared_languages(spark, sample_dir):
    pages = jobs.page_languages(spark, sample_dir).collect()
    assert (
        np.mean(
            [
                page.text_language == page.declared_language == page.language
                for page in pages
            ]
        )
        > 0.99
    )


def test_toxicity_model_generalizes_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    toxic_col = col("toxic")
    flipped_col = when(jobs.is_held_out(col("doc_id")), 1 - toxic_col).otherwise(
        toxic_col
    )
    labels_df.withColumn("toxic", flipped_col).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample_dir, "documents").drop("lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = sorted(jobs.toxicity_scores(spark, sample_dir).collect())
    flipped_label_scores = sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in scores] == pytest.approx(
        [row.score for row in flipped_label_scores]
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )

    true_labels = dict(collect_sorted_rows(labels_df.select("doc_id", "toxic")))
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # Synthetic test data: a fake credential and deliberately corrupted texts.
    token = sha1(b"made up").hexdigest()
    doc_with_secret = (100, f'{prose(100)} token = "{token}" {prose(101)}')
    low_quality_docs = [
        (200 + i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, " | ".join(prose(7, 900).split())])
    ]
    duplicate_docs = [
        (300, prose(1)),
        (301, prose(2).replace(" ", "  ")),
        (3, prose(3)),
    ]
    web_df = create_documents_df(
        spark, [*map(prose, range(60)), *low_quality_docs, *duplicate_docs]
    )
    null_source_df = create_documents_df(
        spark,
        [*((doc_id, prose(doc_id)) for doc_id in range(60, 90)), doc_with_secret],
        source=None,
    )
    labels_df = create_df(
        spark, [(doc_id, 1, 0) for doc_id in range(0, 90, 2)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    outputs = [with_conflicting_columns(web_df.union(null_source_df)).coalesce(2)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    filtered, deduplicated, redacted, mixed, packed = (
        output.collect() for output in outputs[1:]
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*range(90), 3, 100, 300, 301]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(90), 100]
    [changed_row] = set(redacted) - set(deduplicated)
    assert (
        changed_row.doc_id == 100
        and token not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    assert len(redacted) == len(deduplicated) and set(mixed) <= set(redacted)
    assert np.mean([row.source is None for row in mixed]) == pytest.approx(
        2 / 3, abs=0.03
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
