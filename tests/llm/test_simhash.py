"""Tests for SimHash near-duplicate grouping, using all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from gripelens.llm import queries, simhash
from tests.llm import corpus, graphs


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_components(fingerprints: set[int], max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return graphs.find_connected_components(fingerprints, edges)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    rows_with_id = sorted(row for row in hashed_rows if row[0] is not None)
    component_ids = find_near_duplicate_components(
        {fingerprint for _, fingerprint in rows_with_id}, 2
    )
    min_doc_ids = {
        component_ids[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(rows_with_id)
    }
    return [
        (n, fingerprint, None if n is None else min_doc_ids[component_ids[fingerprint]])
        for n, fingerprint in hashed_rows
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = corpus.generate_text(1500, 0)
    near_duplicates = [
        (n, f"{base_text} {corpus.generate_text(n, n)}") for n in range(1, 25)
    ]
    other_rows = [
        (50, base_text.replace("e", "E")),
        (51, "two words"),
        (52, corpus.generate_text(20_000, "long")),
    ]
    return corpus.with_edge_case_rows(near_duplicates + other_rows)


def test_groups_match_brute_force(spark, rows):
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = simhash.near_duplicate_groups(docs_df).collect()
    unsigned_rows = (
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    )
    assert corpus.to_multiset(unsigned_rows) == corpus.to_multiset(
        brute_force_dedup(rows)
    )
    assert len({row.fingerprint for row in actual if row.component_id == 1}) > 2


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    representative_ids = {
        component_id for _, _, component_id in brute_force_dedup(rows)
    } - {None}
    assert corpus.to_multiset([row.doc_id] for row in actual) == corpus.to_multiset(
        zip([*representative_ids, *[None] * 3])
    )
    assert deduplicated_df.columns == docs_df.columns and all(
        row[:2] in rows for row in actual
    )
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    "distance, shard_size, max_broadcast",
    [(2, 8192, 10**6), (2, 24, 0), (3, 64, 10**6), (0, 8, 0)],
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, distance, shard_size, max_broadcast
):
    rng = random.Random(3)
    fingerprints = set()
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        variable_bits = [63, *rng.sample(range(63), 17)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 6))
            for _ in range(200)
        }
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = spark.createDataFrame(
        zip([*fingerprints, *fingerprints]), "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_links(
        fingerprints_df, distance, shard_size, max_broadcast
    ).collect()
    assert graphs.find_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_components(fingerprints, distance)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.near_duplicate_groups(corpus.create_documents_df(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    reference_rows = brute_force_dedup(corpus.read_sample_rows(tiny_dir))
    expected = (
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    )
    assert corpus.to_multiset(
        queries.simhash_groups(spark, tiny_dir).collect()
    ) == corpus.to_multiset(expected)
