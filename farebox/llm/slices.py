"""Arrow batches cut so that a task holds a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold up to ``most_bytes`` in one text column.

    A longer text makes a slice of its own; no text is cut.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        end = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(end):
            before = end[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(end, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def releasing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task``, which maps batches, and then gives back the memory that Arrow keeps for later.

    Python workers live on between tasks and stages, beside stages that run without them.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run
