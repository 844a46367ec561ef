"""Helpers for reading a corpus and joining per-document results back to its rows.

Operators shuffle hashes and positions rather than texts. Results are joined back on ``KEY``, the id
plus a hash of the text, so rows with the same id but different texts get separate results.
"""

from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.operators.relational import join_lookup
from gripelens.sources.folders import Folder
from gripelens.sources.scratch import pin_with_metrics

KEY = ["doc_key", "text_hash"]
KEY_SCHEMA = "doc_key bigint, text_hash int"

_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning it if it is too small for one split per core."""
    location = Folder(spark, str(data_dir)) / f"{table}.parquet"
    df = spark.read.parquet(location.path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores) if location.size() < n_cores * _MIN_SPLIT_BYTES else df
    )


def utf8(text: Column | str = "text") -> Column:
    """Cast ``text`` to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def nest_columns(docs_df: DataFrame, *top_level_cols: str) -> DataFrame:
    """Nest all but ``top_level_cols`` in a struct to avoid name clashes with temporary columns."""
    nested_cols = [
        _quoted_col(name) for name in docs_df.columns if name not in top_level_cols
    ]
    return docs_df.select(
        *top_level_cols,
        *([F.struct(*nested_cols).alias("others")] if nested_cols else []),
    )


def unnest_columns(df: DataFrame, columns: list[str], **outputs: Column) -> DataFrame:
    """Undo ``nest_columns``: restore ``columns`` in order, then overwrite or append ``outputs``."""
    nested_names = df.schema["others"].dataType.names if "others" in df.columns else []
    projection = {
        name.lower(): (
            F.col("others")[name] if name in nested_names else F.col(name)
        ).alias(name)
        for name in columns
    }
    projection |= {name: column.alias(name) for name, column in outputs.items()}
    return df.select(*projection.values())


def with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Nest extra columns and add the ``KEY`` columns, which are never null to avoid skew."""
    text_hash = F.hash("text")
    key_cols = {
        "doc_key": F.coalesce(F.col("doc_id").cast("bigint"), text_hash),
        "text_hash": text_hash,
    }
    return nest_columns(docs_df, "doc_id", "text").withColumns(key_cols)


def select_comparable(keyed_df: DataFrame) -> DataFrame:
    """Select the id, text and ``KEY`` of rows with a non-null id and text."""
    return keyed_df.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "text", *KEY
    )


def join_findings(
    keyed_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the narrow ``findings_df`` on ``KEY`` with a shuffle hash join to avoid sorting text."""
    return join_lookup(keyed_df, findings_df.hint("shuffle_hash"), KEY, how)


def find_exact_duplicates(keyed_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``KEY`` and ``first_id`` of rows whose text duplicates a lower-id document.

    Also returns the total size in bytes of all comparable texts, computed in the same pass.
    """
    digests_df = select_comparable(keyed_df).select(
        *KEY,
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("size"),
    )
    digests_df, metrics = pin_with_metrics(digests_df, n_bytes="coalesce(sum(size), 0)")
    groups_df = digests_df.groupBy("digest").agg(
        F.min("doc_key").alias("first_id"), F.count("*").alias("n")
    )
    duplicates_df = join_lookup(
        digests_df, groups_df.filter("n > 1"), ["digest"], "inner"
    )
    return (
        duplicates_df.filter("doc_key > first_id").select(*KEY, "first_id").distinct(),
        metrics["n_bytes"],
    )


def distinct_texts(
    batch: pa.RecordBatch, *extra_keys: str
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield index, ``KEY`` and text of rows with an id, deduplicated by key and ``extra_keys``."""
    keys = zip(*(batch[name].to_pylist() for name in (*KEY, *extra_keys)))
    texts = batch["text"].cast(pa.binary())
    rows_with_id = compress(enumerate(keys), batch["doc_id"].is_valid().to_pylist())
    for (doc_key, text_hash, *_), row in {
        key: row for row, key in rows_with_id
    }.items():
        yield row, doc_key, text_hash, texts[row].as_py() or b""


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
