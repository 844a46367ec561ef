"""Embedding validation and normalisation for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gripelens.llm.arrays import flatten_lists


def is_finite_nonzero(vector_col: str) -> Column:
    """Check that cosine similarity is defined: the vector is non-null, non-zero and all finite."""
    min_value = F.array_min(vector_col)
    max_value = F.array_max(vector_col)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_no_nulls = F.size(F.array_compact(vector_col)) == F.size(vector_col)
    return F.coalesce(
        is_finite & ((min_value < 0) | (max_value > 0)) & has_no_nulls, F.lit(False)
    )


def l2_normalise(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Scale ``vectors`` to unit L2 norm in double precision, zero-padding shorter ones."""
    values, offsets = flatten_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), dimensions or sizes.max()))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
