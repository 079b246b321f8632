import hashlib
import os
import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import add_conflicting_columns, prose
from wishlens.llm import queries, sql
from wishlens.llm.__main__ import main
from wishlens.llm.corpus import SCHEMAS, read_corpus
from wishlens.scaling.scratch import materialize


def write_corpus(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_reference_query(name, data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql.build_query(name))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    "name", ["exact_dedup", "decontamination", "near_dedup", "substring_dedup"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    expected = run_reference_query(name, sample_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_quality_classifier_recall_on_held_out_documents(spark, sample_dir):
    scored = queries.quality_classifier(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    recall = dict(
        scored.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] > 0.97 and recall[0] > 0.85


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.language_id(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.expr("avg(int(lang_pred = lang))"))
        .first()[0]
        > 0.98
    )


def test_baseline_scores_match_sql_and_held_out_bits_per_byte_is_low(
    spark, sample_dir, tmp_path
):
    main(["lm_scoring", "--data", sample_dir, "--output", f"{tmp_path}/scores"])
    scores = spark.read.parquet(f"{tmp_path}/scores")
    baseline = run_reference_query("unigram_scores", sample_dir)
    assert_same_rows(scores.select(baseline.columns).collect(), baseline.fetchall())
    held_out = scores.filter("held_out")
    bits_per_byte, correlation = held_out.agg(
        F.median("bits_per_byte"), F.corr("score", "base_score")
    ).first()
    assert bits_per_byte < 2.3 and correlation > 0.95


def test_rows_with_duplicate_ids_are_scored_independently(spark, tmp_path):
    texts = [" ".join(prose(length, length)) for length in (5, 20, 80)]
    rows = [
        (doc_id, text, None, None, None)
        for i, text in enumerate(texts)
        for doc_id in (i, 7, 7, None)
    ]
    result = queries.lm_scoring(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()
    expected_by_length = {
        row.n_tokens: row[2:] for row in result if row.doc_id in range(len(texts))
    }
    assert len(result) == len(rows) and len(expected_by_length) == len(texts)
    assert all(
        row[2:] == pytest.approx(expected_by_length[row.n_tokens]) for row in result
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    texts = {doc_id: " ".join(prose(doc_id, 100)) for doc_id in range(40)}
    # Synthetic low-quality documents.
    texts |= {doc_id: "$$$ ".join(prose(doc_id, 100)) for doc_id in range(40, 60)}
    texts |= {
        60: texts[1].replace("w", "W", 1),
        61: texts[2] + " w1",
        62: None,
        63: "",
        64: None,
        65: "",
    }
    rows = [
        (doc_id, text, None, "source", None)
        for doc_id, text in [*texts.items(), (4, texts[4])]
    ]
    labels = [(doc_id, int(not 40 <= doc_id < 60), None) for doc_id in texts]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(0, " ".join(prose(3, 20)))],
    )

    docs = add_conflicting_columns(read_corpus(spark, folder, "documents"))
    remaining_ids = set(texts)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [range(40, 60), [1, 62, 63, 64], [61], [3]], strict=True
    ):
        filtered_docs, remaining_ids = materialize(
            stage(spark, docs, folder)
        ), remaining_ids - set(dropped_ids)
        assert filtered_docs.dtypes == docs.dtypes
        assert {row.doc_id for row in filtered_docs.collect()} == remaining_ids
        docs = filtered_docs
    tokens = tokenize(spark, docs, folder).collect()
    assert sorted(row.doc_id for row in tokens) == sorted(remaining_ids)
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in tokens
    )
