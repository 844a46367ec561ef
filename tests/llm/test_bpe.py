"""Tests for BPE encoding and decoding, using tiktoken as the reference."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gripelens.errors import InvalidModelError
from gripelens.llm import bpe, fragments, queries
from tests.llm import corpus

TEXT_FRAGMENTS = [*"aab  \n\t'stlrev1.-é漢  \x85\x1c", "'ll", "the", "  ", "👩"]


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=fragments.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(queries.tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rows = [
        (1, corpus.generate_text(60_000, 1)),
        (2, "x" * 5001),
        (3, "漢" * 3000),
        (4, " " * 999),
    ]
    rows = corpus.with_edge_case_rows(rows)
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    encoded_df = docs_df.withColumn(
        "ids", bpe.encode("text", vocabulary, block_bytes=500)
    )
    actual = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_encoding_matches_tiktoken_for_whitespace_and_contractions(
    vocabulary, library, texts
):
    actual = bpe.encode_block(pa.array([text.encode() for text in texts]), vocabulary)
    assert actual.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_planes(vocabulary, library):
    code_points = [*range(0x3400), *range(0xE000, 0x110000, 97)]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}1 " for code_point in code_points]
    actual = bpe.encode_block(pa.array([text.encode() for text in texts]), vocabulary)
    assert actual.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_encoding_matches_tiktoken_with_multilingual_vocabulary():
    path = queries.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.Vocabulary.from_rank_file(path)
    text = b"".join(vocabulary.tokens.to_pylist()[::3]).decode(errors="ignore")
    actual = bpe.encode_block(pa.array([text.encode()]), vocabulary)
    assert actual.to_pylist() == [
        build_tiktoken_encoding(vocabulary).encode_ordinary(text)
    ]


def test_round_trip_preserves_invalid_utf8(spark, vocabulary):
    invalid_utf8 = b"caf\xe9 \xff\xfe x"  # Synthetic, deliberately corrupted text.
    docs_df = spark.range(1).select(F.lit(invalid_utf8).cast("string").alias("text"))
    encoded_df = docs_df.select(bpe.encode("text", vocabulary).alias("ids"))
    assert encoded_df.select(bpe.decode("ids", vocabulary)).first()[0] == invalid_utf8


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert (
        corpus.create_documents_df(spark, [])
        .select(bpe.encode("text", vocabulary))
        .collect()
        == []
    )
    null_ids = F.lit(None).cast("array<int>")
    assert spark.range(1).select(bpe.decode(null_ids, vocabulary)).first()[0] == b""


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(InvalidModelError):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_query_matches_tiktoken_on_sample_data(spark, tiny_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        serialized = " ".join(map(str, ids)).encode()
        return (
            doc_id,
            len(ids),
            sha256(serialized).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = queries.bpe_round_trip(spark, tiny_dir).collect()
    assert corpus.to_multiset(actual) == corpus.to_multiset(
        build_expected_row(*row) for row in corpus.read_sample_rows(tiny_dir)
    )
