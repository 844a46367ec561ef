"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from gripelens.session import build_session
from gripelens.sources.scratch import OUTPUT_DIR_KEY
from gripelens.sources.workspace import Workspace
from tests import tables


def _get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        OUTPUT_DIR_KEY: str(tmp_path_factory.mktemp("outputs")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """The smallest sample tables, extended with rows for every edge case in the rules."""
    return tables.write_edge_case_inputs(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """Input tables with settings and models, but no responses, scores or corpora."""
    return tables.write_inputs(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace_with(spark, tiny_dir, tmp_path):
    """Return a factory for workspaces containing only the given rows, plus settings and models."""

    def build_workspace(**rows_by_table: list[dict]) -> Workspace:
        data_dir = tables.write_inputs(tiny_dir, tmp_path / "data", **rows_by_table)
        return Workspace(spark, data_dir, str(tmp_path / "work"))

    return build_workspace
