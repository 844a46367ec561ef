"""Tests for line deduplication, using Python and SQL reference implementations."""

import random
from collections import defaultdict

import duckdb
import pytest

from gripelens.llm import queries
from gripelens.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from gripelens.llm.queries_sql import DEDUPLICATED_LINES
from tests.compare import settings
from tests.llm import corpus

# Force the occurrences of each frequent line to span partition and Arrow batch boundaries.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def brute_force_dedup(
    rows: list[tuple], min_docs: int, select_retained_id
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            doc_id is None
            or len(doc_ids) < min_docs
            or doc_id == select_retained_id(doc_ids)
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def deduplicate_lines(docs_df, **options) -> list:
    return apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, **options)).collect()


@pytest.mark.parametrize(
    "min_docs, keep, choose", [(3, "largest", max), (2, "smallest", min)]
)
def test_frequent_and_rare_lines_across_partitions(spark, min_docs, keep, choose):
    rng = random.Random(1)
    lines = [corpus.generate_text(6, n) for n in range(120)] + [
        "A footer that nearly all pages have"
    ] * 60
    formatters = [str, str.title, " \t{}\r".format]
    rows = [
        (n, "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=6)))
        for n in range(70)
    ]
    rows = corpus.with_edge_case_rows(rows)
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    with settings(spark, SMALL_PARTITION_CONF):
        result_rows = deduplicate_lines(docs_df, min_docs=min_docs, keep=keep)
    actual = ((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result_rows)
    assert corpus.to_multiset(actual) == corpus.to_multiset(
        brute_force_dedup(rows, min_docs, choose)
    )
    corpus.assert_conflicting_columns_preserved(result_rows)


def test_min_length_counts_code_points_and_selected_document_retains_duplicates(spark):
    short_line, long_line = "é" * 19, "é" * 20
    text = "\n".join([long_line, short_line, long_line] * 20_000)
    actual = deduplicate_lines(
        corpus.create_documents_df(
            spark, [(1, text), (2, long_line), (3, text), (0, short_line)]
        )
    )
    assert corpus.to_multiset(actual) == corpus.to_multiset(
        [
            (0, short_line, 1, 0),
            (1, "\n".join([short_line] * 20_000), 60_000, 40_000),
            (2, "", 1, 1),
            (3, text, 60_000, 0),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(corpus.create_documents_df(spark, [])) == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(DEDUPLICATED_LINES).fetchall()
    assert corpus.to_multiset(
        queries.line_dedup(spark, sample_dir).collect()
    ) == corpus.to_multiset(expected)
