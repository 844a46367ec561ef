"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same plans daily, so cache generated code and share it with streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Tasks are short in local mode, so per-task overhead dominates.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    merged_settings = {**SETTINGS, **local_settings, **(settings or {})}
    builder = SparkSession.builder.appName("gripelens").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the table timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism.

    CPU-intensive steps pass this count explicitly, since adaptive query execution would
    otherwise coalesce their partitions by size.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` concurrently and return their results in order.

    Waits for all steps to finish before returning or raising the first failure.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
