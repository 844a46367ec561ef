"""Helpers for moving small datasets between DataFrames and the driver, with size checks."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gripelens.errors import TooManyRowsError

MAX_SMALL_ROWS = 100_000


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as sites or classes, to the driver.

    Raises ``TooManyRowsError`` instead of truncating if it has more than ``max_rows`` rows.
    """
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"more than {max_rows} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_small_scan(df: DataFrame) -> bool:
    """Return whether the scan for ``df`` has fewer partitions than the default parallelism."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of CPU-intensive work.

    Predicate pushdown and column pruning still apply. Large tables are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_small_scan(df) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
