"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before the search. With the bits split into ``max_distance + 1`` bands,
any pair within the distance matches on at least one band, so each fingerprint is assigned to one
bucket per band. Oversized buckets are split recursively in the same way. Buckets are grouped into
shards of BK-trees, which are joined to the query blocks with a broadcast join if small enough and
a sort-merge join otherwise. The search has no false negatives.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gripelens.llm import documents
from gripelens.llm.arrays import splitmix64
from gripelens.llm.bk_trees import Forest, build_forest, search_radius
from gripelens.llm.components import LINK_SCHEMA, build_link_batch, with_component
from gripelens.llm.documents import KEY
from gripelens.operators.relational import join_lookup
from gripelens.session import get_shuffle_partitions
from gripelens.sources.frames import union_all
from gripelens.sources.scratch import pin, pin_with_metrics

SHARD_SIZE = 8192
# A node takes at most 32 bytes, so a broadcast stays below 32 MB.
MAX_BROADCAST_NODES = 1_000_000

_SEED = 42
_QUERY_BLOCKS = 8
_QUERIES_PER_STEP = 256


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has a
    fingerprint of zero.
    """

    def compute_simhash(text: pa.BinaryScalar) -> int:
        words = text.as_py().lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return int.from_bytes(
            np.packbits(votes > len(hashes) // 2), "little", signed=True
        )

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_simhash, texts), pa.int64())

    return simhash_udf(documents.utf8(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the smallest id in its component).

    Blank texts are matched like any others. Rows with the same id are grouped independently by
    text. Rows with a null id are never linked and have a null component_id.
    """
    nodes, representatives = _assign_components(
        documents.with_doc_key(docs), shingle_words, max_distance
    )
    return join_lookup(nodes, representatives, ["component"], "left").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.when(F.isnotnull("doc_id"), F.col("leader.doc_key")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id per group, plus all rows with a null id."""
    keyed_docs = documents.with_doc_key(docs)
    docs_with_id = keyed_docs.filter("doc_id IS NOT NULL")
    _, representatives = _assign_components(docs_with_id, shingle_words, max_distance)
    deduped = documents.join_findings(
        docs_with_id.dropDuplicates(KEY), representatives.select("leader.*"), "semi"
    )
    return documents.unnest_columns(
        deduped.unionByName(keyed_docs.filter("doc_id IS NULL")), docs.columns
    )


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return links giving the same components as all ``fingerprint`` pairs within ``max_distance``.

    ``shard_size`` and ``max_broadcast_nodes`` affect only the query plan, not the components.
    """
    if max_distance < 0 or shard_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the base-2 logarithm of shard_size"
        )
    members, n_members = _bucket_fingerprints(
        fingerprints.distinct(), max_distance + 1, shard_size
    )
    members = members.withColumn(
        "shard", F.pmod("bucket", F.lit(n_members // shard_size + 1))
    )

    def build_shard_index(shard: pa.Table) -> pa.Table:
        buckets = shard["bucket"].to_numpy()
        values = shard["fingerprint"].to_numpy()
        order = np.argsort(splitmix64(values.view(np.uint64)))
        forest = build_forest(buckets[order], values[order])
        columns = {name: [array] for name, array in forest._asdict().items()}
        return pa.table({"shard": shard["shard"][:1], **columns})

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            forest = Forest(*(block[name].values.to_numpy() for name in Forest._fields))
            queries = block["queries"].values
            for start in range(0, len(queries), _QUERIES_PER_STEP):
                columns = (
                    col.to_numpy()
                    for col in queries.slice(start, _QUERIES_PER_STEP).flatten()
                )
                yield build_link_batch(*search_radius(forest, *columns, max_distance))

    schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in Forest._fields)]
    )
    trees = members.groupBy("shard").applyInArrow(build_shard_index, schema)
    blocks = (
        members.withColumn(
            "block", F.pmod(F.xxhash64("fingerprint"), F.lit(_QUERY_BLOCKS))
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "shard", "block")
        .groupBy("shard", "block")
        # Sort the queries so that task retries produce identical links.
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "fingerprint"))).alias(
                "queries"
            )
        )
    )
    join_hint = "broadcast" if n_members <= max_broadcast_nodes else "merge"
    return blocks.join(trees.hint(join_hint), "shard").mapInArrow(
        search_blocks, LINK_SCHEMA
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each keyed row's connected component and each component's representative ``KEY``."""
    nodes = pin(
        docs.select("doc_id", *KEY, fingerprint("text", shingle_words).alias("node"))
    )
    fingerprints = nodes.filter("doc_id IS NOT NULL").selectExpr("node AS fingerprint")
    nodes = with_component(nodes, find_near_duplicate_links(fingerprints, max_distance))
    by_component = nodes.filter("doc_id IS NOT NULL").groupBy("component")
    return nodes, by_component.agg(F.min(F.struct(*KEY)).alias("leader"))


def _bucket_fingerprints(
    fingerprints: DataFrame, n_bands: int, max_size: int
) -> tuple[DataFrame, int]:
    """Return (bucket, fingerprint) rows and their count. Every near-duplicate pair shares a bucket.

    Each bucket holds between 2 and ``max_size`` of the distinct ``fingerprints``.
    """
    masks = [
        sum(1 << bit for bit in range(band, 63, n_bands)) for band in range(n_bands)
    ]
    pending = fingerprints.withColumns({"bucket": F.lit(0), "masks": F.lit(masks)})
    completed, n_completed = [], 0
    while True:
        bucketed = pending.withColumn("mask", F.explode("masks")).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        candidate_buckets = bucket_stats.filter("size > 1").select(
            "bucket",
            F.when(F.col("size") > max_size, _split_bit_mask("varying", n_bands)).alias(
                "masks"
            ),
        )
        members, counts = pin_with_metrics(
            join_lookup(bucketed, candidate_buckets, ["bucket"], "inner"),
            all="count(*)",
            crowded="count(masks)",
        )
        completed.append(members.filter("masks IS NULL").drop("masks"))
        n_completed += counts["all"] - counts["crowded"]
        if not counts["crowded"]:
            return union_all(completed), n_completed
        pending = members.filter("masks IS NOT NULL")


def _split_bit_mask(mask_col: str, n_bands: int) -> Column:
    """Distribute the set bits of ``mask_col`` round-robin across ``n_bands`` masks."""
    positions = f"filter(sequence(0, 63), place -> getbit({mask_col}, place) = 1)"
    band_positions = f"filter({positions}, (place, turn) -> turn % {n_bands} = part)"
    mask = (
        f"aggregate({band_positions}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    return F.expr(f"transform(sequence(0, {n_bands - 1}), part -> {mask})")
