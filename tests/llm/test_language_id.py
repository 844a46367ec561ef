"""Tests for language identification, evaluated by accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gripelens.llm import queries
from gripelens.llm.documents import read_table
from gripelens.llm.ftrl import Ftrl, fit_temperature, softmax
from gripelens.llm.language_id import train_language_model
from tests.llm import corpus


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {n for n in true_labels if zlib.crc32(str(n).encode()) % 4 == 2}
    masked_labels = [
        "xx" if n in held_out_ids else lang for n, lang in true_labels.items()
    ]
    table = table.drop_columns("lang").append_column("lang", [masked_labels])
    pq.write_table(table, tmp_path / "documents.parquet")

    actual = queries.language_predictions(spark, str(tmp_path)).collect()
    assert (
        len(actual) == len(true_labels)
        and {row.doc_id for row in actual if row.held_out} == held_out_ids
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "xx" for row in actual)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out]
        )
        >= 0.98
    )


def test_sharded_training_is_accurate_and_l1_increases_sparsity(spark, tiny_dir):
    docs_df = read_table(spark, tiny_dir, "documents")
    dense_model, sparse_model = (
        train_language_model(
            docs_df.filter("doc_id % 2 = 0"), optimiser=Ftrl(l1=l1, shard_examples=30)
        )
        for l1 in (0.0, 0.04)
    )
    assert 0 < len(sparse_model.features) < len(dense_model.features) / 2
    is_correct = sparse_model.predict("text")["lang"] == F.col("lang")
    assert (
        docs_df.filter("doc_id % 2 = 1").agg(F.avg(is_correct.cast("int"))).first()[0]
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    rows = corpus.with_edge_case_rows(
        [(1, corpus.generate_text(100_000, 1)), (2, "漢字 かな 漢"), (3, "12 !?")]
    )
    lang = F.expr(
        "CASE doc_id WHEN 1 THEN 'en' WHEN 2 THEN 'ja' WHEN 10000 THEN 'none' END"
    )
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows)
    ).withColumn("lang", lang)
    model = train_language_model(docs_df, max_examples=100)
    actual = docs_df.select("text", model.predict("text")).collect()
    assert model.languages == ["en", "ja"] and len(actual) == len(rows)
    for text, prediction in actual:
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in model.languages and 0.5 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0.0)


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(
        corpus.create_documents_df(spark, []).withColumn("lang", F.lit("en"))
    )
    prediction = (
        corpus.create_documents_df(spark, [(1, "words")])
        .select(model.predict("text"))
        .first()[0]
    )
    assert prediction == ("und", 0)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(6)
    logits = 2 * rng.standard_normal((5000, 4))
    labels = np.array(
        [rng.choice(4, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
