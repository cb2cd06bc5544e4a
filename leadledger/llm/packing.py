"""Pack token pieces into training sequences using best-two-fit bin packing.

The method is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from leadledger.functions.quoting import quote_identifiers

_PLACEMENT = ("sequence_id", "offset")
_SEQUENCES_PER_TASK = 1 << 36


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_size: int = 20_000, epochs: int = 1
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Every piece must have a ``length`` between 1 and ``capacity``, or the job fails. Other columns
    are passed through, and existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate
    rows are packed as separate pieces, and copies of a row that occurs at most ``epochs`` times
    never share a sequence. Sequences are contiguous from offset 0, with unique but arbitrary ids.

    A single shuffle hash-partitions the pieces, so every task sees the same length distribution
    regardless of input order. Each task packs about ``pool_size`` pieces at a time, which bounds
    memory use but wastes about half a sequence per pool and epoch. Partitions are sorted first so
    that placement is deterministic across retries.
    """
    if min(pool_size, epochs) < 1:
        raise ValueError("pool_size and epochs must be positive")
    pieces = pieces.drop(*_PLACEMENT)
    output_schema = StructType(
        [*pieces.schema, *(StructField(name, LongType()) for name in _PLACEMENT)]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _iter_pools(batches, pool_size):
            lengths = pool["length"].to_pylist()
            placement = np.empty((len(_PLACEMENT), len(lengths)), np.int64)
            for piece_indices in _bins_by_epoch(lengths, capacity, epochs):
                offset = 0
                for piece_idx in piece_indices:
                    placement[:, piece_idx] = sequence_id, offset
                    offset += lengths[piece_idx]
                sequence_id += 1
            for name, values in zip(_PLACEMENT, placement, strict=True):
                pool = pool.append_column(name, pa.array(values))
            yield from pool.to_batches()

    # Salt with the input partition id to spread heavily duplicated rows across tasks.
    return (
        pieces.select(struct(*quote_identifiers(pieces.columns)).alias("piece"))
        .withColumns({"lot": xxhash64("piece"), "salt": spark_partition_id()})
        .repartition("lot", "salt")
        .sortWithinPartitions("lot")
        .select("piece.*")
        .mapInArrow(pack_partition, output_schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin as a list of indices into ``lengths``.

    Each bin is filled greedily with the longest piece that fits. Its smallest piece is then swapped
    for the best-fitting pair of pending pieces, if that leaves less free space.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    pending = _PendingPieces(lengths)
    while pending.longest_within(capacity):
        piece_indices, free_space = [], capacity
        while length := pending.longest_within(free_space):
            piece_indices.append(pending.take(length))
            free_space -= length
        smallest = lengths[piece_indices[-1]]
        # Skip the swap for a single piece: nothing else fits with it, so it needs its own bin anyway.
        if (
            free_space
            and len(piece_indices) > 1
            and sum(pair := pending.best_pair(free_space + smallest)) > smallest
        ):
            pending.put(piece_indices.pop(), smallest)
            piece_indices.extend(pending.take(length) for length in pair)
        yield piece_indices


class _PendingPieces:
    """Pieces not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._pieces: dict[int, list[int]] = defaultdict(list)
        self._lengths: list[int] = []
        for piece_idx, length in enumerate(lengths):
            self.put(piece_idx, length)

    def put(self, piece_idx: int, length: int) -> None:
        if not self._pieces[length]:
            insort(self._lengths, length)
        self._pieces[length].append(piece_idx)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self._lengths[bisect_left(self._lengths, length)]
        return self._pieces[length].pop()

    def longest_within(self, free_space: int) -> int:
        """Return the largest pending length that fits in ``free_space``, or 0 if none does."""
        num_fitting = bisect_right(self._lengths, free_space)
        return self._lengths[num_fitting - 1] if num_fitting else 0

    def best_pair(self, free_space: int) -> tuple[int, int]:
        """Return the lengths of the pair that best fills ``free_space``, or zeros if none fits.

        Ties go to the most balanced pair, which saves short pieces for later gaps.
        """
        best = (0, 0)
        for shorter in reversed(
            self._lengths[: bisect_right(self._lengths, free_space // 2)]
        ):
            longer = self.longest_within(free_space - shorter)
            if shorter + longer > sum(best) and (
                longer > shorter or len(self._pieces[longer]) > 1
            ):
                best = (longer, shorter)
                if sum(best) == free_space:
                    break
        return best


def _bins_by_epoch(
    lengths: Sequence[int], capacity: int, epochs: int
) -> Iterator[list[int]]:
    """Assign pieces to epochs round-robin to separate adjacent duplicates, then pack each epoch."""
    for epoch in range(epochs):
        for piece_indices in best_two_fit(lengths[epoch::epochs], capacity):
            yield [epoch + epochs * piece_idx for piece_idx in piece_indices]


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= pool_size:
            yield table[:pool_size]
            table = table[pool_size:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
