"""Shared folders: ``spark.checkpoint.dir`` for intermediate results, and another for outputs."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gripelens.errors import ConfigurationError
from gripelens.sources.folders import Folder

OUTPUT_DIR_KEY = "spark.gripelens.output.dir"


def new_output_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path for results that must survive checkpoint cleanup.

    The root is configured by ``OUTPUT_DIR_KEY``. If unset, it falls back to the SQL warehouse
    directory on a cluster, or to the system temporary directory in local mode.
    """
    default_dir = (
        tempfile.gettempdir()
        if _is_local(spark)
        else spark.conf.get("spark.sql.warehouse.dir")
    )
    root = Folder(
        spark, spark.conf.get(OUTPUT_DIR_KEY, None) or f"{default_dir}/gripelens"
    )
    return root / f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch path accessible to all executors."""
    return Folder(spark, _get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse without recomputation. The result survives executor loss.

    A checkpoint inherits Spark's size estimate, which ignores rows added by an explode and could
    cause a large result to be broadcast. The union with an empty DataFrame of unknown size
    discards that estimate, so the result is only broadcast based on runtime statistics.
    """
    spark = rows.sparkSession
    _get_shared_root(spark)
    empty_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema)
    return rows.union(empty_df).checkpoint()


def pin_with_metrics(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` with ``pin``, computing the named SQL ``aggregates`` in the same pass."""
    observation = Observation()
    metric_cols = [
        F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    return pin(rows.observe(observation, *metric_cols)), observation.get


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not _is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that executors share"
            )
        root = _folder_of_this_process()
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def _folder_of_this_process() -> str:
    """Create a temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="gripelens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
