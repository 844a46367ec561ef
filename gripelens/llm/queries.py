"""Named queries that run the corpus operators over full tables.

Each query takes the directory containing ``documents.parquet`` or ``embeddings.parquet`` and returns
row-level results. Texts and token ids are hashed so that runs can be compared cheaply. Tokenizer
files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gripelens.errors import ConfigurationError
from gripelens.llm import bpe, packing
from gripelens.llm.documents import read_table, utf8
from gripelens.llm.embedding_dedup import near_duplicate_vectors
from gripelens.llm.language_id import train_language_model
from gripelens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from gripelens.llm.nearest import nearest_neighbours
from gripelens.llm.randomness import labelled_samples, train_randomness_model
from gripelens.llm.secret_scan import RULE_KINDS, find_secrets
from gripelens.llm.simhash import near_duplicate_groups
from gripelens.llm.substring_dedup import remove_repeated_passages
from gripelens.llm.suffix_dedup import remove_repeated_bytes
from gripelens.operators.relational import with_columns_no_pushdown

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

_ROUND_TRIP_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of the tokenizer file ``name`` on the driver."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    tokens = vocabulary.tokens
    id_strings = pa.array([b"%d " % rank for rank in range(len(tokens))])

    def summarize(ids: pa.ListScalar, ids_text: pa.Scalar, decoded: pa.Scalar) -> tuple:
        return len(ids), *(
            sha256(x).hexdigest() for x in (ids_text.as_py()[:-1], decoded.as_py())
        )

    # Spark runs this UDF in the same Python worker as the encoder, so the ids bypass the JVM.
    @F.arrow_udf(from_arrow_type(_ROUND_TRIP_TYPE))
    def summarize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            texts = (
                chain.from_iterable(bpe.decode_blocks(ids, table))
                for table in (id_strings, tokens)
            )
            yield pa.array(map(summarize, ids, *texts), _ROUND_TRIP_TYPE)

    round_trip = summarize_udf(bpe.encode("text", vocabulary)).alias("round_trip")
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "round_trip.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based findings, plus all spans as text."""
    docs = _read_texts(spark, data_dir)
    model = train_randomness_model(labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        parts = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return with_columns_no_pushdown(docs, secrets=find_secrets("text", model)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text.

    A line of 20+ characters found in 3+ documents is kept only in the one with the largest id.
    """
    docs = _read_texts(spark, data_dir)
    deduped = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars=20, min_docs=3, keep="largest")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(utf8(), 256).alias("kept_sha256")
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token id checksum and position in a 1024-token sequence."""
    docs = _read_texts(spark, data_dir)
    tokenizer = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    chunks = packing.tokenize_and_split(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_bytes")).drop(
        "token_bytes"
    )
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return removal stats and a digest per document.

    Passages match at 50 or more words and a Jaccard similarity of at least 0.8 on 5-word shingles.
    """
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        _total_span_length("removed_spans").alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2(utf8(), 256).alias("kept_sha256"),
        "removed_spans",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal stats and digests."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_bytes=50).select(
        "doc_id",
        F.octet_length(utf8()).cast("bigint").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = train_language_model(docs.where(fold != 2))
    return docs.withColumn("guess", model.predict("text")).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links (cosine similarity >= 0.98) and duplicate group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("bigint")


def _total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
