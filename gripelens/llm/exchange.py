"""Shuffle large numbers of tiny records as compressed packs, and find duplicates among them.

A Spark row for every few bytes of text would take several times the corpus size. Instead, a block
of records is partitioned into one pack per cell, a cell being the unit a task processes at once.
If there are too many cells for the packs to stay large, several share a bin, which the receiving
task splits. Records are shuffled in multiple hops only if there are also too many bins.

A record's destination can depend on the block it is in. A task that is retried after executor loss
must therefore form the same blocks, so every task first sorts its input deterministically.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gripelens.llm import arrays
from gripelens.llm.documents import KEY
from gripelens.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

PACK_SCHEMA = "address bigint, size bigint, pack binary"

# The leading fields of every mark (a record of one fingerprint occurrence).
MARK_FIELDS = [
    ("fingerprint", "i8"),
    ("crowded", "?"),
    ("doc_key", "i8"),
    ("text_hash", "i4"),
]


@dataclass(frozen=True)
class ExchangeSizing:
    """Partition sizing parameters for an exchange.

    A task decompresses one cell at a time, and holds up to ``cells_per_task`` more compressed.
    """

    cell_bytes: int = 20 * 2**20
    fan_out: int = 512
    crowd: int = 4096
    cells_per_task: int = 24

    def cell_records(self, dtype: np.dtype) -> int:
        """Return the number of records per cell, which is also the partitioning block size."""
        return max(1, self.cell_bytes // dtype.itemsize)

    def route(self, df: DataFrame, n_records: float, dtype: np.dtype) -> "Route":
        """Plan a route with enough cells for ``n_records`` and the cores available to ``df``."""
        spark = df.sparkSession
        block_records = self.cell_records(dtype)
        n_cells = max(
            2, spark.sparkContext.defaultParallelism, n_records / block_records
        )
        n_hops = max(
            1, math.ceil(math.log(n_cells / self.cells_per_task, self.fan_out))
        )
        base = min(self.fan_out, math.ceil(n_cells ** (1 / n_hops)))
        n_bins = base**n_hops
        cells_per_bin = math.ceil(n_cells / n_bins)
        bins_per_task = max(1, self.cells_per_task // cells_per_bin)
        n_tasks = min(
            n_bins,
            max(get_shuffle_partitions(spark), math.ceil(n_bins / bins_per_task)),
        )
        return Route(base, n_hops, cells_per_bin, block_records, n_tasks)


@dataclass(frozen=True)
class Route:
    """A radix partitioning plan whose bin ids have ``hops`` digits in ``base``.

    Each hop takes one more digit from the key. The rest of the key then selects a cell within the
    bin, which needs no further shuffle.
    """

    base: int
    hops: int
    cells_per_bin: int
    block_records: int
    tasks: int

    @property
    def n_cells(self) -> int:
        """The total number of cells. Keys that are equal modulo this number share a cell."""
        return self.base**self.hops * self.cells_per_bin

    def deal(self, keys: np.ndarray, hop: int) -> Iterator[tuple[int, np.ndarray]]:
        """Partition a block's ``keys`` for this hop, yielding (address, key indices) in order."""
        n_bins = self.base**self.hops
        if hop < self.hops:
            modulus = self.base ** (hop + 1)
            addresses = keys % modulus + modulus * (
                zlib.crc32(keys.tobytes()) % (n_bins // modulus)
            )
        else:
            addresses = keys // n_bins % self.cells_per_bin
        entries = np.sort(addresses << 32 | np.arange(len(keys)))
        addresses = entries >> 32
        indices = entries.astype(np.uint32)
        for start, end in pairwise(arrays.run_offsets(addresses).tolist()):
            yield int(addresses[start]), indices[start:end]

    def deliver(
        self,
        packs_df: DataFrame,
        repartition_block: Callable[[pa.Table, int], pa.Table],
        reduce_cell: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Shuffle packs to their cells and apply ``reduce_cell`` to each cell.

        ``packs_df`` must already be addressed for the first hop. A pack has an ``address`` and a
        ``size`` in records. ``repartition_block`` repartitions a block of packs for a given hop.
        """

        def make_hop_mapper(hop: int) -> Callable[[Batches], Batches]:
            def repartition_batches(batches: Batches) -> Batches:
                for bin_batches in _group_by_address(batches):
                    for block in self._blocks(bin_batches):
                        yield from repartition_block(block, hop).to_batches()

            return repartition_batches

        def reduce_partition(batches: Batches) -> Batches:
            for bin_batches in _group_by_address(batches):
                for cell in self._cells(bin_batches, repartition_block):
                    yield from reduce_cell(cell).to_batches()

        for hop in range(1, self.hops):
            packs_df = self._shuffled(packs_df).mapInArrow(
                make_hop_mapper(hop), packs_df.schema
            )
        return self._shuffled(packs_df).mapInArrow(reduce_partition, schema)

    def _shuffled(self, packs_df: DataFrame) -> DataFrame:
        """Assign bins to tasks round-robin. Hashing would give some twice as many as others."""
        partition_id = (F.col("address") % self.tasks).cast("int")
        return packs_df.repartitionById(self.tasks, partition_id).sortWithinPartitions(
            *packs_df.columns
        )

    def _cells(
        self,
        bin_batches: Batches,
        repartition_block: Callable[[pa.Table, int], pa.Table],
    ) -> Iterator[pa.Table]:
        """Split the packs of one bin into its cells, one block at a time."""
        if self.cells_per_bin == 1:
            yield pa.Table.from_batches(bin_batches)
            return
        packs = pa.concat_tables(
            repartition_block(block, self.hops) for block in self._blocks(bin_batches)
        )
        for cell_id in packs["address"].unique():
            yield packs.filter(pc.equal(packs["address"], cell_id))

    def _blocks(self, packs: Batches) -> Iterator[pa.Table]:
        """Group consecutive packs into blocks, regardless of batch boundaries."""
        buffer, remaining = [], self.block_records
        for batch in packs:
            while len(batch):
                cumulative_sizes = np.cumsum(batch["size"].to_numpy())
                n_packs = min(cumulative_sizes.searchsorted(remaining) + 1, len(batch))
                buffer.append(batch[:n_packs])
                batch = batch[n_packs:]
                remaining = remaining - cumulative_sizes[n_packs - 1]
                if remaining <= 0:
                    yield pa.Table.from_batches(buffer)
                    buffer, remaining = [], self.block_records
        if buffer:
            yield pa.Table.from_batches(buffer)


def find_duplicate_marks(
    texts_df: DataFrame,
    extract_marks: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    mark_dtype: np.dtype,
    expected_marks: float,
    sizing: ExchangeSizing,
    build_output: Callable[[np.ndarray], pa.Table] = arrays.as_table,
) -> DataFrame:
    """Apply ``build_output`` to each cell's marks whose fingerprint is duplicated in ``texts_df``.

    A mark is flagged ``crowded`` if and only if its fingerprint is a hot key, occurring at least
    ``sizing.crowd`` times. Once a block has that many, they are sent together under a salted key,
    so that no fingerprint can overload its cell. Only a copy of the earliest keeps the original
    key, to be grouped with the remaining occurrences.
    """
    route = sizing.route(texts_df, expected_marks, mark_dtype)

    def partition_marks(marks: np.ndarray, hop: int) -> pa.Table:
        _count_and_flag_frequent(marks, sizing.crowd)
        hot_marks, earliest = sort_by_fingerprint(marks.compress(marks["crowded"]))
        representatives = hot_marks.take(np.unique(earliest))
        unsalted = arrays.joined([marks.compress(~marks["crowded"]), representatives])
        salted_keys = (
            hot_marks["fingerprint"] + hot_marks["doc_key"][earliest] + len(marks)
        ).view("u8")
        keys = np.append(
            unsalted["fingerprint"], arrays.splitmix64(salted_keys).view(np.int64)
        )
        marks = arrays.joined([unsalted, hot_marks])
        rows = (
            (address, len(idx), pack(marks.take(idx)))
            for address, idx in route.deal(keys, hop)
        )
        return pa.table(list(zip(*rows)), names=["address", "size", "pack"])

    def unpack_marks(packs: pa.Table) -> np.ndarray:
        return arrays.joined(
            [unpack(packed.as_py(), mark_dtype) for packed in packs["pack"]]
        )

    def emit_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in extract_marks(batch))
        for block in arrays.coalesce_chunks(chunks, route.block_records):
            yield from partition_marks(block, 0).to_batches()

    def report_duplicates(cell: pa.Table) -> pa.Table:
        marks = unpack_marks(cell)
        counts = _count_and_flag_frequent(marks, sizing.crowd)
        return build_output(marks.compress((counts > 1) | marks["crowded"]))

    packs_df = texts_df.sortWithinPartitions(*KEY).mapInArrow(emit_packs, PACK_SCHEMA)
    schema = from_arrow_schema(build_output(np.empty(0, mark_dtype)).schema)
    return route.deliver(
        packs_df,
        lambda block, hop: partition_marks(unpack_marks(block), hop),
        report_duplicates,
        schema,
    )


def sort_by_fingerprint(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``marks`` sorted by all fields, and for each the first index of its fingerprint."""
    marks = marks.take(
        np.lexsort([marks[name] for name in reversed(marks.dtype.names)])
    )
    bounds = arrays.run_offsets(marks["fingerprint"])
    return marks, np.repeat(bounds[:-1], np.diff(bounds))


def pack(records: np.ndarray) -> bytes:
    """Byte-transpose and compress ``records``, so that their unused bits compress away."""
    columns = records.view(np.uint8).reshape(len(records), records.itemsize).T
    return zstandard.compress(columns.tobytes(), 1)


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of ``pack`` into records of ``dtype``."""
    columns = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return columns.T.flatten().view(dtype)


def _group_by_address(batches: Batches) -> Iterator[Batches]:
    """Split packs that are sorted by address into one stream per address."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            arrays.run_offsets(batch["address"].to_numpy()).tolist()
        )
    )
    return (group for _, group in groupby(runs, lambda run: run["address"][0].as_py()))


def _count_and_flag_frequent(marks: np.ndarray, hot_key_threshold: int) -> np.ndarray:
    """Update the ``crowded`` flag in place, and return how often each mark's fingerprint occurs."""
    _, group_ids, counts = np.unique(
        marks["fingerprint"], return_inverse=True, return_counts=True
    )
    is_hot = counts >= hot_key_threshold
    is_hot[group_ids[marks["crowded"]]] = True
    marks["crowded"] = is_hot[group_ids]
    return counts[group_ids]
