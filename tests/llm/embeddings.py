"""Helpers for building small synthetic embedding tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, np.nan],
    [np.inf, 1.0],
    [-np.inf],
]


def create_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (vec_id, embedding, label) tuples."""
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T
