"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  a\tdog's  life   isn't it?\r\n  'LL 've \x1c x \x85 ",
    "ΟΔΟΣ İstanbul ǅ straße 漢字かな 👩‍👩‍👧 ٣٤٥ é ﻿",
    "nul \x00\x00 inside \x00",
    "=" * 300,
    "ab " * 400,
    "<|endoftext|> is only text here",
]

# Names that collide with the operators' temporary columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "others doc_key text_hash node component bucket position rank count row_no cell part spans "
    "passages outcome keep_bitmap draw vector leader shard a.b `odd`"
).split()


def generate_text(n_words: int, seed: object) -> str:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(str(seed))
    word_chars = (
        rng.choices("etaoinshrdlué", k=rng.randint(2, 7)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_chars))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add each edge-case text twice, a duplicate row, and duplicate, null and extreme IDs."""
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS * 2, 10_000))
    (first_id, first_text), (_, second_text) = rows[:2]
    duplicates = [
        rows[-1],
        (first_id, second_text),
        (None, first_text),
        (None, first_text),
    ]
    return [
        *rows,
        *edge_case_rows,
        *duplicates,
        (None, None),
        (-(2**62), generate_text(70, "low")),
        (2**62, second_text),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_rows(data_dir: str) -> list[tuple]:
    """Read the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_multiset(rows: Iterable) -> Counter:
    return Counter(map(tuple, rows))
