"""Shared helpers for running and deduplicating streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gripelens.session import get_shuffle_partitions
from gripelens.sources.frames import create_small_df
from gripelens.sources.workspace import Workspace

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings: stop once caught up (the default), or keep running at an ``interval``."""

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    trigger_config: Pace,
    extra_settings: Mapping[str, str] | None = None,
) -> None:
    """Run the streaming query ``name``, resuming from its checkpoint.

    State grows with the data, so it defaults to RocksDB with one partition per core; session
    settings take precedence. The query copies the config at startup, after which it is restored.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint_dir = workspace.root / "streams" / name
    writer = writer.option("checkpointLocation", checkpoint_dir.path).trigger(**trigger)
    conf = workspace.spark.conf
    defaults = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": get_shuffle_partitions(workspace.spark),
    }
    defaults.update(extra_settings or {})
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    workspace: Workspace,
    name: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and a load ID that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream's session disables AQE, and with it skew join handling. A union runs in the
        # session of its left side, so this rebinds the batch to the main session.
        rebound_df = create_small_df(workspace.spark, [], batch_df.schema).union(
            batch_df
        )
        batch_handler(rebound_df, f"{name}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_stream(writer, workspace, name, trigger_config)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping the first occurrence of each.

    The state holds only a SHA-256 digest per row. Streaming ``dropDuplicates`` sends all copies of
    a row to one task, so each Arrow batch is deduplicated before the shuffle. Only the digests
    leave the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(digests: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(digests, digests), np.arange(len(digests)))

    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return (
        stream_df.withColumn("digest", F.unhex(F.sha2(row_json, 256)))
        .filter(is_first_in_batch.asNondeterministic()("digest"))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
