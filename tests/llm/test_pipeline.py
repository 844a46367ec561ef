"""Tests for the corpus pipeline end to end, and for each stage on edge-case and empty input."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gripelens.llm import queries
from tests.llm import corpus

FOOTER = "all rights reserved to the authors of this site"
SECRET = "0123456789abcdef" * 2  # Fake credential for testing.


def with_metadata_columns(docs_df):
    columns = {"lang": F.lit("en"), "source": F.lit(None).cast("string")}
    return docs_df.withColumns({**columns, "n_chars": F.length("text").cast("bigint")})


def test_packed_tokens_decode_to_filtered_deduplicated_and_redacted_text(
    spark, tmp_path
):
    a, b, c, d = (corpus.generate_text(900, seed) for seed in "abcd")
    rows = [
        (1, f"{a}\n{FOOTER}"),
        (2, f"{b} token = {SECRET}\n{FOOTER}"),
        (3, "1234 ???"),
        (4, a.replace(" ", "  ")),
        (5, f"{c}\n{FOOTER}"),
        (6, d),
    ]
    with_metadata_columns(corpus.create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path(queries.TOKENIZER_FILE)))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == {1: a, 2: f"{b} token = [SECRET]", 5: f"{c}\n{FOOTER}", 6: d}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage):
    rows = corpus.with_edge_case_rows(
        [(1, corpus.generate_text(30_000, 1)), (2, f"passwd={SECRET}")]
    )
    docs_df = corpus.with_conflicting_columns(
        with_metadata_columns(corpus.create_documents_df(spark, rows))
    )
    docs_df = docs_df.withColumn("n_dropped", F.lit("mine"))
    result_df = stage(spark, docs_df, "")
    actual = result_df.collect()
    assert {1, None} <= {row.doc_id for row in actual}
    assert stage(spark, docs_df.limit(0), "").collect() == []
    if stage is not corpus_pipeline.pack_sequences:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row.n_dropped == "mine" for row in actual)
        assert all(
            row.n_chars == len(row.text) for row in actual if row.text is not None
        )
        corpus.assert_conflicting_columns_preserved(actual)


def test_language_filter_on_unlabelled_data_drops_only_texts_without_letters(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df.withColumn("lang", F.lit(None)), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
