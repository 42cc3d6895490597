"""Executor-side helpers for Arrow record batches of text.

This module is pickled by value for the executors, so it must not import from this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices whose `text` exceeds `block_bytes` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in iter_run_bounds((np.cumsum(sizes) - sizes) // block_bytes):
            yield batch.slice(start, end - start)
            # Release unused memory: workers are reused across tasks and share executor memory.
            pa.default_memory_pool().release_unused()


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) offsets of each run of equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        zip([0, *boundaries], [*boundaries, len(values)]) if len(values) else iter(())
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size) into one array."""
    positions = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    positions += np.arange(len(positions))
    return positions
