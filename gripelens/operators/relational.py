"""General-purpose relational operators that stay parallel under key skew."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gripelens.functions.literals import typed_literal, lookup
from gripelens.session import get_shuffle_partitions
from gripelens.sources.frames import MAX_SMALL_ROWS, collect_small, is_small_scan
from gripelens.sources.scratch import pin, pin_with_metrics

Columns = Sequence[Column | str]

MAX_BROADCAST_KEYS = 4_000_000

# Number of low bits in which monotonically_increasing_id stores a row's offset in its partition.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """Rows with their position, and the number of rows in each group."""

    rows: DataFrame
    sizes: dict


def number_rows(
    rows: DataFrame,
    order_by: Columns,
    group_by: str | None = None,
    name: str = "position",
) -> NumberedRows:
    """Number rows from 0 within each group. Groups must be few, and ``order_by`` must have no ties.

    ``row_number`` would sort each group in one task. Here a range shuffle sorts in parallel, and
    only row counts per partition and group are collected, to convert local offsets to positions.
    """
    sort_keys = [group_by, *order_by] if group_by else order_by
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_ids = pin(sorted_rows.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    partition_stats = with_ids.groupBy(partition_id, group_by or F.lit(None)).agg(
        F.min(name), F.count("*")
    )
    partition_stats = collect_small(
        partition_stats,
        "groups",
        get_shuffle_partitions(rows.sparkSession) + MAX_SMALL_ROWS,
    )

    partition_sizes = Counter()
    group_sizes = Counter()
    group_offsets = {}
    offset = 0
    for index, key, _, count in sorted(partition_stats, key=lambda row: row[2]):
        group_offsets.setdefault(key, offset)
        group_sizes[key] += count
        partition_sizes[index] += count
        offset += count
    ordered_sizes = (
        partition_sizes[index] for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = typed_literal(
        list(accumulate(ordered_sizes, initial=0)), "array<bigint>"
    )

    position = (
        F.get(partition_offsets, partition_id) + F.col(name) % 2**_ROW_OFFSET_BITS
    )
    if group_by:
        position -= lookup(group_offsets, group_by, "bigint")
    return NumberedRows(with_ids.withColumn(name, position), dict(group_sizes))


def top_k_per_group(
    rows: DataFrame,
    group_by: Columns,
    order_by: Columns,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(name, rank).filter(f"{name} <= {k}")


def max_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Column | str,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each ``key``.

    Ties are broken by the greatest remaining values, in column order. Null sorts lowest and NaN
    highest. Each task shuffles one row per key.
    """
    value_columns = [name for name in rows.columns if name not in key]
    if isinstance(order_by, str) and not count_as:
        # A window has narrower rows than the aggregate, which nests them and repeats ``order_by``.
        sort_order = [F.desc(name) for name in (order_by, *value_columns)]
        return top_k_per_group(rows, key, sort_order, 1, "place_in_key").drop(
            "place_in_key"
        )
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    max_rows = rows.groupBy(*key).agg(
        F.max(F.struct(sort_key.alias("rank"), *value_columns)).alias("row"),
        F.count("*").alias("n_rows"),
    )
    columns = [name if name in key else f"row.{name}" for name in rows.columns]
    return max_rows.selectExpr(
        *columns, *([f"n_rows AS {count_as}"] if count_as else [])
    )


def join_lookup(
    rows: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed or null, to a ``lookup_table`` aggregated by those keys.

    Adaptive query execution (AQE) broadcasts ``lookup_table`` if it is small at runtime, and
    otherwise splits skewed partitions. Splitting requires both sides to come directly from a
    shuffle, which fails if one side reuses the partitioning of its aggregation. Wrapping the keys
    in an expression that is opaque to the optimiser forces a separate shuffle on that side.
    """
    opaque_keys = {
        key: F.expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END") for key in on
    }
    joined = rows.join(lookup_table.withColumns(opaque_keys), list(on), how)
    return joined.selectExpr(
        *rows.columns, *(c for c in joined.columns if c not in rows.columns)
    )


def skewed_left_join(
    left: DataFrame, key: str, right: DataFrame, right_key: str, tile_size: int = 512
) -> DataFrame:
    """Left join two scans whose join keys may be skewed on either or both sides.

    AQE splits partitions by input size, so it misses small inputs that produce very many output
    rows. The keys are therefore counted first, and any key with more than ``tile_size`` rows on a
    side is salted into a grid of tiles, which are hash partitioned like ordinary keys.
    """
    all_keys = left.selectExpr(f"{key} AS hot_key", "true AS is_left")
    all_keys = all_keys.union(right.selectExpr(right_key, "false")).dropna()
    grid_sizes = all_keys.groupBy("hot_key").agg(
        F.ceil(F.count_if("is_left") / tile_size).alias("n_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_size).alias("n_columns"),
    )
    grid_sizes, metrics = pin_with_metrics(
        grid_sizes.filter("n_rows > 1 OR n_columns > 1"), n="count(*)"
    )
    grid_sizes = grid_sizes.hint(
        "broadcast" if metrics["n"] <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    salted_key = ["tile_key", "row", "column"]

    def salt_rows(
        rows: DataFrame, join_key: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            F.greatest(f"n_{name}s", F.lit(1)) for name in (salt_axis, replica_axis)
        )
        row_id = F.col("turn")
        with_ids = rows.withColumn("turn", F.monotonically_increasing_id())
        salted = with_ids.join(
            grid_sizes, F.expr(f"{join_key} = hot_key"), "left"
        ).select(
            *rows.columns,
            F.col(join_key).alias("tile_key"),
            # Null keys never match, so they can be spread across partitions.
            F.when(F.isnull(join_key), row_id)
            .otherwise(row_id % n_salts)
            .alias(salt_axis),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_axis),
            (n_replicas > 1).alias(f"in_many_{replica_axis}s"),
        )
        return salted.repartition(
            get_shuffle_partitions(rows.sparkSession), *salted_key
        )

    salted_right = salt_rows(
        right.filter(F.isnotnull(right_key)), right_key, "column", "row"
    )
    joined = salt_rows(left, key, "row", "column").join(
        salted_right.hint("merge"), salted_key, "left"
    )
    # A replicated left row always matches in some tile, so drop its unmatched replicas.
    result = joined.filter(f"{right_key} IS NOT NULL OR NOT in_many_columns")
    return result.select(*left.columns, *right.columns)


def except_all_by_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply EXCEPT ALL on ``key``, returning a representative from ``rows`` per surplus occurrence."""
    # Wrap the key in a struct to make the join null-safe.
    key_struct = F.struct(*key).alias("whole_key")
    surplus_keys = rows.select(key_struct).exceptAll(other.select(key_struct))
    representatives = max_row_per_key(
        rows.select("*", key_struct), ["whole_key"], F.lit(0)
    )
    return join_lookup(surplus_keys, representatives, ["whole_key"], "inner").drop(
        "whole_key"
    )


def prefilter_for_join(
    rows: DataFrame, key: str, table: DataFrame, table_key: str
) -> tuple[DataFrame, DataFrame]:
    """Prefilter a large stored ``table`` for a join with one day or micro-batch of ``rows``.

    Returns the rows and a subset of the table that covers all of their integer keys. Files outside
    the key range are skipped. If the row count is small enough, a broadcast semi join filters the
    rest, which avoids shuffling the table's full history on every run.
    """
    if is_small_scan(table):
        return rows, table
    rows, key_stats = pin_with_metrics(
        rows, n=f"count({key})", lowest=f"min({key})", highest=f"max({key})"
    )
    filtered = table.filter(
        F.col(table_key).between(key_stats["lowest"], key_stats["highest"])
    )
    if key_stats["n"] <= MAX_BROADCAST_KEYS:
        broadcast_keys = F.broadcast(rows.selectExpr(f"{key} AS wanted_key"))
        filtered = filtered.join(
            broadcast_keys, F.expr(f"{table_key} = wanted_key"), "left_semi"
        )
    return rows, filtered


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns``, preventing predicate pushdown from re-evaluating them in filters."""
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def share_of_total(count_column: str, *group_by: str) -> Column:
    """Return ``count_column`` as a fraction of its group total. Intended for pre-aggregated rows."""
    return F.col(count_column) / F.sum(count_column).over(Window.partitionBy(*group_by))
