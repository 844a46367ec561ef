"""Tests for distributed connected components, using union-find as the reference."""

import random
from itertools import pairwise

from gripelens.llm import components
from tests.compare import settings
from tests.llm import graphs


def test_chain_star_and_random_edges_match_union_find_across_partitions(
    spark, monkeypatch
):
    rng = random.Random(2)
    chain_nodes = rng.sample(range(-100, 100), 200)
    star_edges = [(1000, leaf) for leaf in range(700, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ]
    edges = [*pairwise(chain_nodes), *star_edges, *random_edges, *random_edges[:5]]
    monkeypatch.setattr(components, "_BLOCK_LINKS", 100)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_partition_conf):
        edges_df = spark.createDataFrame(edges, components.LINK_SCHEMA)
        actual = components.with_component(
            spark.range(-100, 2400).toDF("node"), edges_df
        ).collect()
    assert dict(actual) == graphs.find_connected_components(range(-100, 2400), edges)
