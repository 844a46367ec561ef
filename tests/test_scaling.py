"""Tests for query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from gripelens.operators import relational
from gripelens.operators.classifier import Classifier
from gripelens.operators.corpus import sampling_hash, split_dataset
from gripelens.operators.relational import join_lookup, number_rows
from gripelens.operators.responses import (
    filter_detractor_comments,
    filter_unpublished,
    with_normal_text,
)
from gripelens.operators.tfidf import Vocabulary, count_terms
from gripelens.plans import (
    etl,
    etl_sql,
    monitoring,
    publishing,
    publishing_sql,
    reports,
    satisfaction,
    scoring,
    streams,
    streams_sql,
)
from gripelens.sources.scratch import pin
from gripelens.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, settings
from tests.tables import published, response

# Low thresholds make Spark plan the test data as if it were a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_row_numbering_spreads_skewed_group_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "-id AS id", "IF(id % 10 = 0, 'cold', 'hot') AS label"
    )
    with settings(spark, LARGE_SCALE_CONF):
        result = number_rows(df, [F.desc("id")], "label")
    assert result.sizes == {"cold": 600, "hot": 5400}
    expected = [
        (-n, "hot", n - n // 10 - 1) if n % 10 else (-n, "cold", n // 10)
        for n in range(6000)
    ]
    assert_same_rows(result.rows, expected)
    assert (
        result.rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hot_join_key_triggers_skew_join(spark, plan_of, how):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, LARGE_SCALE_CONF):
        lookup_df = spark.range(30_000).selectExpr("id div 2 AS key").distinct()
        joined_df = join_lookup(df, lookup_df, ["key"], how)
        assert (
            len(joined_df.collect())
            == {"inner": 30_000, "left": 60_000, "left_anti": 30_000}[how]
        )
        assert "skew=true" in plan_of(joined_df)


def test_order_skewed_on_both_join_sides_is_split_across_partitions(
    spark, workspace_with
):
    rows = (
        [response(1)] * 2000
        + [response(2), response(3, order_id=None)]
        + [response(4)] * 600
    )
    workspace = workspace_with(
        survey_responses=rows,
        reason_predictions=[published(1)] * 1500 + [published(2)] * 700,
    )
    joined_df = monitoring.detractors_with_publish_state(
        spark, workspace.inputs.root.path
    )
    partition_counts = (
        joined_df.groupBy("order_dup", F.spark_partition_id()).count().toPandas()
    )
    counts_by_order = partition_counts.groupby("order_dup")["count"]
    assert counts_by_order.sum().to_dict() == {1: 3_000_000, 2: 700, -1: 601}
    assert counts_by_order.size()[1] >= 4 and counts_by_order.max()[1] < 1_500_000


def test_null_order_ids_are_not_shuffled_to_one_partition(spark):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS order_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unpublished_df = filter_unpublished(df, spark.range(100).toDF("ord_order_id"))
        null_counts_df = unpublished_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.isnull("order_id"))
        )
        assert sorted(n for _, n in null_counts_df.collect() if n) == [2500] * 8


def test_large_class_is_split_exactly_without_shuffle(spark, plan_of):
    dataset_df = spark.range(200_003).selectExpr(
        "id AS example_id", "IF(id < 3, 'a', 'b') AS label"
    )
    split = split_dataset(dataset_df)
    assert split.test_sizes == {"a": 1, "b": 60_000}
    assert "Exchange" not in plan_of(split.rows)
    expected_df = dataset_df.where("label = 'b'").orderBy(sampling_hash()).limit(60_000)
    assert_same_rows(split.test.where("label = 'b'").drop("split"), expected_df)


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="must not repeat"):
        split_dataset(spark.range(10).selectExpr("1L AS example_id", "'a' AS label"))


def test_checkpointed_result_is_not_broadcast_based_on_size_estimate(spark, plan_of):
    exploded_df = pin(spark.range(1).selectExpr("explode(sequence(0L, 1000L)) AS id"))
    assert "Broadcast" not in plan_of(spark.range(10**9).join(exploded_df, "id"))


@pytest.mark.parametrize(
    "max_keys", [relational.MAX_BROADCAST_KEYS, 0], ids=["few", "many"]
)
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (etl.extract_daily_es, etl_sql.DAILY_BATCH_ES),
        (publishing.score_with_affect_and_publish, publishing_sql.APPEND_WITH_AFFECT),
        (streams.stream_extract_pending, streams_sql.DISTINCT_PENDING),
    ],
    ids=["batch", "affect", "stream"],
)
def test_prefiltering_large_history_preserves_results(
    spark, odd_dir, monkeypatch, query, sql, max_keys
):
    monkeypatch.setattr(relational, "is_small_scan", lambda table: False)
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", max_keys)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("keys", [[], [None], [3, 3, 900, None]])
def test_prefilter_keeps_only_matching_join_keys(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    returned_keys_df, filtered_df = relational.prefilter_for_join(
        keys_df, "key", spark.range(1000), "id"
    )
    assert_same_rows(returned_keys_df, keys_df)
    assert_same_rows(filtered_df, [(key,) for key in set(keys) - {None}])


def test_scoring_does_not_shuffle(spark, tiny_dir, plan_of):
    warehouse = Warehouse(spark, tiny_dir)
    comments_df = filter_detractor_comments(
        warehouse.read("survey_responses"), warehouse.site_routes()
    )
    texts_df = with_normal_text(comments_df, warehouse.stop_words())
    assert "Exchange" not in plan_of(Classifier(warehouse.model()).predict(texts_df))


def test_filters_on_predictions_do_not_reevaluate_udfs(spark, tiny_dir, plan_of):
    plan = plan_of(scoring.rerank_rule_hits(spark, tiny_dir))
    assert plan.count("stem_pieces(") == plan.count("margins(") == 1
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query", [satisfaction.nps_by_quarter, satisfaction.repeat_detractors]
)
def test_satisfaction_reports_prune_comments_column(spark, tiny_dir, plan_of, query):
    assert "comments" not in plan_of(query(spark, tiny_dir), "formatted")


@pytest.mark.parametrize("query", [reports.newest_comments_by_reason])
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, tiny_dir)))


def test_large_vocabulary_is_not_collected_to_driver(spark, monkeypatch):
    terms_df = spark.range(30_000).selectExpr(
        "IF(id = 0, 'mal', lpad(id, 999, '0')) AS term"
    )
    monkeypatch.setattr(type(terms_df), "toArrow", lambda df: pytest.fail("collected"))
    vocabulary = Vocabulary(terms_df.withColumn("idf", F.lit(2.0)))
    texts_df = spark.createDataFrame(
        [(1, "muy mal"), (2, None)], "example_id int, normal_text string"
    )
    assert_same_rows(
        vocabulary.vectors(texts_df), [(1, "muy mal", {29_999: 1.0}), (2, None, {})]
    )


def test_terms_are_counted_without_grouping_by_term(spark, plan_of):
    rows = [
        (1, "mal mal mal"),
        (1, "mal"),
        (None, "no x va"),
        (None, "no"),
        (2, None),
        (3, "x"),
    ]
    counts_df = count_terms(
        spark.createDataFrame(rows, "id int, normal_text string"), "id"
    )
    assert not re.search(r"keys=\[[^]]*term", plan_of(counts_df))
    null_id_rows = [(None, "no", 1, 2), (None, "va", 1, 1), (None, "no va", 2, 1)]
    assert_same_rows(
        counts_df,
        [
            (1, "mal", 1, 4),
            (1, "mal mal", 2, 2),
            (1, "mal mal mal", 3, 1),
            *null_id_rows,
        ],
    )
