"""Tests for tables, model artifacts, the day-partitioned store and delimited files.

The corrupt files used here are synthetic.
"""

import math
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gripelens import errors
from gripelens.model import RouteClasses, Model
from gripelens.operators import text_rules
from gripelens.sources import schemas
from gripelens.sources.day_store import DayPartitionedStore
from gripelens.sources.delimited import read_delimited, write_delimited
from gripelens.sources.folders import Folder
from gripelens.sources.frames import collect_small
from gripelens.sources.model_store import ModelStore
from gripelens.sources.scratch import (
    OUTPUT_DIR_KEY,
    new_output_folder,
    new_scratch_folder,
)
from gripelens.sources.tables import Table, TableVersion, Versions
from gripelens.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.tables import response

ID_SCHEMA = schemas.columns(id=schemas.BIGINT)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "with space"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_small_model(spark, weights=(0.1, 0.0)) -> Model:
    terms_df = spark.createDataFrame(
        [("es", "año mal", 1.5, list(weights))], schemas.MODEL_TERMS
    )
    return Model(
        {
            "es": RouteClasses(("a", "Í"), (0.5, -1.0)),
            "pt": RouteClasses(("b",), (0.0,)),
        },
        terms_df,
    )


def test_table_append_and_replace(spark, folder):
    table = Table(folder, ID_SCHEMA)
    assert not table.exists() and ids(table.read()) == []
    table.append(spark.range(2))
    assert ids(table.append(spark.range(1, 3))) == [1, 2]
    assert ids(table.read()) == [0, 1, 1, 2]
    table.replace(table.read().distinct())
    assert ids(Table(folder).read()) == [0, 1, 2]
    assert len(table.unused_folders()) == 2


def test_append_with_load_id_is_idempotent(spark, folder):
    table = Table(folder, ID_SCHEMA)
    table.append(spark.range(2), "monday")
    assert ids(table.append(spark.range(5), "monday")) == ids(table.read()) == [0, 1]


def test_load_id_is_retained_after_compaction_and_many_commits(spark, folder):
    table = Table(folder, ID_SCHEMA)
    commit_log = Versions(folder)
    table.append(spark.range(2), "daily-2024/01:06")
    table.append(spark.range(2, 3))
    table.replace(table.read())
    latest_version = commit_log.current()
    for batch_id in range(1005):
        loads = {f"stream-{batch_id}": latest_version.folders[0]}
        commit_log.commit(latest_version, latest_version.folders, loads)
        latest_version = TableVersion(
            latest_version.number + 1, latest_version.folders, loads
        )
    assert commit_log.current() == latest_version and len(table.load_ids()) == 1006
    assert ids(table.append(spark.range(9), "daily-2024/01:06")) == [0, 1]
    assert ids(table.read()) == [0, 1, 2]
    (unused_folder,) = table.unused_folders()
    assert ids(spark.read.parquet(unused_folder)) == [2]


def test_named_table_exposes_current_rows_to_sql(spark, folder):
    table = Table(folder, ID_SCHEMA, "named_ids")
    for write, expected in (
        (table.append, [0]),
        (table.append, [0, 0]),
        (table.replace, [0]),
    ):
        write(spark.range(1))
        assert ids(spark.newSession().sql("SELECT * FROM named_ids")) == expected


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder, ID_SCHEMA)
    table.append(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('stopped')) AS id"
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
        assert ids(table.read()) == [0, 1]


def test_write_based_on_stale_version_is_rejected(spark, folder):
    table = Table(folder, ID_SCHEMA)
    stale_version = table.version()
    Table(folder, ID_SCHEMA).append(spark.range(1))
    with pytest.raises(errors.ConcurrentWriteError):
        table.append(spark.range(1), after=stale_version)
    assert ids(table.read()) == [0]


def test_writing_to_shallow_clone_leaves_source_unchanged(spark, folder, tmp_path):
    source_path = str(tmp_path / "original")
    spark.range(3).write.parquet(source_path)
    clone = Table(folder, ID_SCHEMA).start_from([source_path])
    clone.replace(clone.read().filter("id > 0"))
    assert ids(clone.start_from([source_path]).read()) == [1, 2]
    assert ids(spark.read.parquet(source_path)) == [0, 1, 2]
    assert clone.unused_folders() == []


def test_append_rejects_schema_mismatch(spark, folder):
    with pytest.raises(errors.SchemaError):
        Table(folder, ID_SCHEMA).append(spark.range(1).selectExpr("string(id) AS id"))


@pytest.mark.parametrize(
    "columns", [{"site": ["MLA"]}, {"site": ["MLA"], "route": [1]}]
)
def test_input_with_missing_or_mistyped_column_is_rejected(spark, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "site_routes.parquet")
    with pytest.raises(errors.SchemaError, match="route is"):
        Warehouse(spark, tmp_path).check("site_routes")


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), "ids", 5)) == 5
    with pytest.raises(errors.TooManyRowsError):
        collect_small(spark.range(6), "ids", 5)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_output_folder_is_under_output_or_warehouse_dir(spark):
    assert new_output_folder(spark, "test").path.startswith(
        spark.conf.get(OUTPUT_DIR_KEY)
    )
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.sql.warehouse.dir": "hdfs://w"},
    )
    assert new_output_folder(cluster_session, "test").path.startswith("hdfs://w/")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(errors.ConfigurationError):
        new_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")


def test_load_returns_latest_saved_model(spark, folder):
    store = ModelStore(folder)
    store.save(make_small_model(spark))
    latest_model = make_small_model(spark, (1 / 3, 5e-324))
    store.save(latest_model)
    loaded_model = store.load("es", "pt")
    assert (loaded_model.classes, loaded_model.terms.collect()) == (
        latest_model.classes,
        latest_model.terms.collect(),
    )


@pytest.mark.parametrize(
    "weights", [(0.1,), (0.1, math.nan), (0.1, -math.inf), (0.1, None)]
)
def test_model_with_invalid_weights_is_not_saved(spark, folder, weights):
    with pytest.raises(errors.InvalidModelError):
        ModelStore(folder).save(make_small_model(spark, weights))
    with pytest.raises(errors.InvalidModelError, match="no model"):
        ModelStore(folder).load("es")


@pytest.mark.parametrize(
    "second", [(2, "b", 0.0), (1, "a", 0.0), (1, "b", math.nan), (1, None, 0.0)]
)
def test_invalid_classes_are_rejected(spark, second):
    classes_df = spark.createDataFrame(
        [("es", 0, "a", 0.0), ("es", *second)], schemas.MODEL_CLASSES
    )
    with pytest.raises(errors.InvalidModelError):
        Model.from_tables(classes_df, make_small_model(spark).terms)


def test_incomplete_artifact_is_not_loaded(spark, folder):
    store = ModelStore(folder)
    store.save(make_small_model(spark))
    next(Path(folder.path).glob("es/*/model_terms/*.parquet")).write_bytes(b"")
    with pytest.raises(errors.InvalidModelError, match="incomplete"):
        store.load("es")


def test_all_model_versions_stay_loadable_and_only_one_is_active(spark, folder):
    store = ModelStore(folder)
    store.save(make_small_model(spark, (1.0, 0.0)))
    assert store.add(make_small_model(spark, (2.0, 0.0))) == {"es": 2, "pt": 2}
    for version in (1, 2, 1):
        assert store.load_version("es", version).terms.first().weights[0] == version
        if store.version_in_service("es") != version:
            store.put_in_service("es", version)
        assert store.load("es").terms.first().weights[0] == version
    with pytest.raises(errors.InvalidModelError):
        store.put_in_service("es", 3)


def test_model_store_persists_text_rules_and_rejects_unknown_rules(
    spark, folder, monkeypatch
):
    rules = {"pt": text_rules.TextRules("portuguese", True, ["não", "a"])}
    ModelStore(folder).save(replace(make_small_model(spark), text_rules=rules))
    assert ModelStore(folder).load("es", "pt").text_rules == rules
    monkeypatch.setattr(text_rules, "NORMALISERS", ("shared",))
    with pytest.raises(errors.InvalidModelError, match="unknown text rules"):
        ModelStore(folder).load("pt")


def test_day_store_incremental_load_ingests_each_row_once(spark, folder):
    initial_rows = [
        response(1),
        response(2, end_date=datetime(2023, 5, 1)),
        response(3, loaded_at=None),
    ]
    new_rows = [
        response(1),
        response(4, end_date=None),
        response(3, loaded_at=None, nps=0),
    ]
    store = DayPartitionedStore(folder)
    loads = [
        ("a", initial_rows, 3),
        ("b", initial_rows + new_rows, 3),
        ("c", initial_rows + new_rows, 0),
    ]
    for load_id, source_rows, n_new in loads:
        responses_df = spark.createDataFrame(source_rows, schemas.RESPONSES)
        assert store.catch_up(responses_df, load_id).count() == n_new
    store.catch_up(responses_df, "b")
    assert_same_rows(store.read().select(*schemas.RESPONSES.names), responses_df)


def test_day_store_load_is_idempotent_and_writes_only_affected_partitions(
    spark, folder
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(folder.path).rglob("*.parquet")
        }

    def create_responses_df(rows):
        return spark.createDataFrame(rows, schemas.RESPONSES)

    initial_rows = [
        response(1),
        response(1),
        response(2, end_date=datetime(2023, 5, 1)),
    ]
    late_rows = [response(1), response(3, end_date=None)]
    store = DayPartitionedStore(folder)
    store.add(create_responses_df(initial_rows), "old")
    initial_mtimes = get_file_mtimes()
    for _ in range(2):
        store.add(create_responses_df(late_rows), "late")
    assert initial_mtimes.items() <= get_file_mtimes().items()
    assert not any(
        "2023-05-01" in str(path)
        for path in get_file_mtimes().keys() - initial_mtimes.keys()
    )
    assert_same_rows(
        store.read().select(*schemas.RESPONSES.names),
        create_responses_df(initial_rows + late_rows),
    )
    single_day_df = store.read_days(date(2024, 1, 2), date(2024, 1, 3))
    assert_same_rows(single_day_df, create_responses_df([response(1)] * 3))
    assert all("2024-01-03" in path for path in single_day_df.inputFiles())
    assert store.read_days(date(2020, 1, 1), date(2020, 1, 1)).isEmpty()


def test_delimited_round_trip_is_lossless(spark, folder):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "|",
        "\\",
        r"\N",
        r"\n",
        r"\134",
        "null",
        "#x",
        "text",
    ]
    texts += ["a\r\nb\rc\n", "\0"]
    texts += ["\N{ZERO WIDTH NO-BREAK SPACE}x\N{LINE SEPARATOR}😡", '\\"|' * 50_000]
    numbers = [None, math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2]
    timestamps = [None, datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59, 999999)]
    rows = [
        (text, numbers[n % 6], timestamps[n % 3], text) for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "text string, x double, at timestamp_ntz, last string"
    )
    write_delimited(df, folder.path)
    loaded_df = read_delimited(spark, folder.path, df.schema)
    assert sorted(map(repr, loaded_df.collect())) == sorted(map(repr, df.collect()))
    for path in Path(folder.path).glob("*.csv"):
        assert path.read_text().startswith("text|x|at|last\n")


@pytest.mark.parametrize(
    "content", ["a|b\n1|x\n", "a|b\n1\n", "a|b\n1|2|3\n", "b|a\n1|2\n"]
)
def test_read_delimited_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    schema = schemas.columns(a=schemas.BIGINT, b=schemas.BIGINT)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, str(tmp_path), schema).collect()
