"""Class balancing by interpolating between nearest neighbours (SMOTE, Chawla et al. 2002).

Every random draw is a hash of the seed, the label and the row number, so the result is
deterministic regardless of input order or task retries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gripelens.functions.literals import lookup
from gripelens.operators.corpus import SEED
from gripelens.operators.neighbours.dense import DenseSearch
from gripelens.operators.neighbours.search import NeighbourSearch
from gripelens.operators.neighbours.sparse import ExactSearch
from gripelens.operators.relational import join_lookup, number_rows

_INTERPOLATE_MAPS_SQL = """map_filter(
    map_zip_with(base, neighbour, (term, a, b) -> nvl(a, 0) + u * (nvl(b, 0) - nvl(a, 0))),
    (term, value) -> value != 0)"""
_INTERPOLATE_ARRAYS_SQL = "zip_with(base, neighbour, (a, b) -> a + u * (b - a))"
_DRAWS_PER_TASK = 1_000_000


def compute_class_deficits(class_sizes: Mapping) -> dict:
    """Return the number of rows each minority class needs to match the majority class."""
    majority_size = max(class_sizes.values(), default=0)
    return {
        label: majority_size - size
        for label, size in class_sizes.items()
        if size < majority_size
    }


def oversample_sparse(
    vectors: DataFrame,
    class_sizes: Mapping[str, int],
    search: NeighbourSearch = ExactSearch(),
    seed: int = SEED,
) -> DataFrame:
    """Oversample (example_id, label, map vector) rows so every class matches the majority class.

    Returns each label's original rows, then its synthetic rows, as (label, row_no, synthetic,
    base_id, neighbour_id, u, vector). ``vectors`` is read several times, so materialise it with
    ``pin`` first.
    """
    originals = number_rows(vectors, ["example_id"], "label").rows
    draws = _generate_draws(vectors.sparkSession, class_sizes, "string", seed)
    neighbours = _find_base_neighbours(originals, class_sizes, draws, search)
    synthetic = _interpolate(
        draws, originals, neighbours, _INTERPOLATE_MAPS_SQL
    ).withColumns(
        {
            "row_no": F.col("row_no") + lookup(class_sizes, "label", "bigint"),
            "synthetic": F.lit(True),
        }
    )
    return originals.selectExpr(
        "label",
        "position + 1 AS row_no",
        "false AS synthetic",
        "example_id AS base_id",
        "CAST(NULL AS bigint) AS neighbour_id",
        "CAST(NULL AS double) AS u",
        "vector",
    ).unionByName(synthetic)


def generate_synthetic_dense_rows(
    vectors: DataFrame, search: NeighbourSearch = DenseSearch(), seed: int = SEED
) -> DataFrame:
    """Generate synthetic rows that balance the classes of (example_id, label, array vector) rows.

    Returns (label, row_no, base_id, neighbour_id, u, vector).
    """
    originals, class_sizes = number_rows(vectors, ["example_id"], "label")
    label_type = vectors.schema["label"].dataType.simpleString()
    draws = _generate_draws(vectors.sparkSession, class_sizes, label_type, seed)
    neighbours = _find_base_neighbours(originals, class_sizes, draws, search)
    return _interpolate(draws, originals, neighbours, _INTERPOLATE_ARRAYS_SQL)


def _find_base_neighbours(
    originals: DataFrame,
    class_sizes: Mapping,
    draws: DataFrame,
    search: NeighbourSearch,
) -> DataFrame:
    """Find nearest neighbours only for the sampled base rows."""
    base_positions = draws.select("label", "position").distinct()
    base_ids = originals.join(base_positions, ["label", "position"]).select(
        "example_id"
    )
    return search.find(
        originals,
        {label: class_sizes[label] for label in compute_class_deficits(class_sizes)},
        base_ids,
    )


def _generate_draws(
    spark: SparkSession, class_sizes: Mapping, label_type: str, seed: int
) -> DataFrame:
    """Draw a base position, a neighbour selector and an interpolation weight u per synthetic row."""
    deficits = compute_class_deficits(class_sizes)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, sum(deficits.values()) // _DRAWS_PER_TASK
    )
    labels = F.lit(list(deficits)).cast(f"array<{label_type}>")

    def random_int_sql(salt: str) -> str:
        return f"shiftrightunsigned(xxhash64({seed:d}, '{salt}', label, row_no), 11)"

    return (
        spark.range(
            1, max(deficits.values(), default=0) + 1, numPartitions=num_partitions
        )
        .select(F.explode(labels).alias("label"), F.col("id").alias("row_no"))
        .filter(F.col("row_no") <= lookup(deficits, "label", "bigint"))
        .withColumn("size", lookup(class_sizes, "label", "bigint"))
        .selectExpr(
            "label",
            "row_no",
            f"{random_int_sql('base')} % size AS position",
            f"{random_int_sql('neighbour')} AS pick",
            f"{random_int_sql('u')} / {2**53}D AS u",
        )
    )


def _interpolate(
    draws: DataFrame,
    originals: DataFrame,
    neighbours: DataFrame,
    interpolation_sql: str,
) -> DataFrame:
    base_vectors = originals.join(neighbours.drop("label"), "example_id").selectExpr(
        "label",
        "position",
        "example_id AS base_id",
        "vector AS base",
        "nearest.neighbour_id AS near",
    )
    # In a single-row class, the row is used as its own neighbour.
    paired = join_lookup(draws, base_vectors, ["label", "position"], "left").withColumn(
        "neighbour_id",
        F.expr("IF(size(near) = 0, base_id, near[int(pick % size(near))])"),
    )
    neighbour_vectors = originals.selectExpr(
        "example_id AS neighbour_id", "vector AS neighbour"
    )
    return join_lookup(paired, neighbour_vectors, ["neighbour_id"], "left").selectExpr(
        "label",
        "row_no",
        "base_id",
        "neighbour_id",
        "u",
        f"{interpolation_sql} AS vector",
    )
