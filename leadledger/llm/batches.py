"""Limit the memory usage of tasks that process batches of text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split non-null texts into consecutive slices of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
        yield slice(start, end)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()
