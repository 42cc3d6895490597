"""Shuffle many small integer records as a few compressed rows.

Each task batches all its records for a destination into one message: a matrix with a row per field.
This takes a third of the bytes, and a fraction of the time, of one Spark row per record.
"""

from __future__ import annotations

import math
import struct
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from ledgermart.llm.batches import iter_run_bounds
from ledgermart.llm.seating import splitmix64

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_FIELDS = "target long, content binary"

# Above this fan-out, messages get so small that a second shuffle costs less than serialising them.
MAX_FAN_OUT = 2**12

_HEADER_FORMAT = "<iii"
_RECORDS_PER_CHUNK = 2**19


@dataclass(frozen=True)
class ShuffleRouter:
    """Route records from any task to any of `destinations` targets.

    Above `max_fan_out` destinations, records are rebatched at intermediate relays, which limits
    each task's fan-out to roughly the square root of the destination count. Both routes deliver
    the same records.
    """

    destinations: int
    max_fan_out: int = MAX_FAN_OUT
    hashes: int = 0

    @property
    def is_direct(self) -> bool:
        """Whether messages go directly to their targets, without a relay."""
        return self.destinations <= self.max_fan_out

    def send(self, targets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Build the messages for the first shuffle. Call this from within a Spark task."""
        if self.is_direct:
            return send(targets, records, self.hashes)
        fan_out = math.isqrt(self.destinations)
        # The relay depends only on the partition ID and target, so task retries pick the same one.
        relays = (
            TaskContext.get().partitionId() % fan_out * fan_out
            + splitmix64(targets) % fan_out
        )
        return send(relays, np.vstack([records, targets]), self.hashes)

    def delivered(self, messages_df: DataFrame) -> DataFrame:
        """Return messages addressed to their final targets, forwarding through relays if needed."""

        def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in chunks(
                payload for batch in batches for payload in batch["content"]
            ):
                yield send(records[-1], records[:-1], self.hashes)

        if self.is_direct:
            return messages_df
        return messages_df.groupBy("target").applyInArrow(forward, MESSAGE_FIELDS)


def pack(rows: Iterable[np.ndarray], num_hashes: int = 0) -> bytes:
    """Serialise an integer matrix to compressed bytes.

    Rows after the first `num_hashes` should hold small values. They are split into byte planes,
    least significant first, so that their zero bytes form long runs.
    """
    matrix = np.ascontiguousarray(rows, "<i8")
    data = matrix.view(np.uint8).reshape(*matrix.shape, 8)
    encoded = np.concatenate(
        [data[:num_hashes], data[num_hashes:].swapaxes(1, 2)], axis=None
    )
    return struct.pack(_HEADER_FORMAT, *matrix.shape, num_hashes) + pa.compress(
        encoded, "zstd", asbytes=True
    )


def unpack(payload: bytes) -> np.ndarray:
    """Deserialise a matrix written by `pack`."""
    num_rows, num_cols, num_hashes = struct.unpack_from(_HEADER_FORMAT, payload)
    data = pa.decompress(
        payload[struct.calcsize(_HEADER_FORMAT) :], 8 * num_rows * num_cols, "zstd"
    )
    rows = np.frombuffer(data, np.uint8).reshape(num_rows, 8 * num_cols)
    matrix = np.zeros((num_rows, num_cols, 8), np.uint8)
    matrix[:num_hashes] = rows[:num_hashes].reshape(num_hashes, num_cols, 8)
    for row in range(num_hashes, num_rows):
        for byte, plane in enumerate(rows[row].reshape(8, num_cols)):
            if plane.any():
                matrix[row, :, byte] = plane
    return matrix.view("<i8").reshape(num_rows, num_cols)


def send(
    targets: np.ndarray, records: np.ndarray, num_hashes: int = 0
) -> pa.RecordBatch:
    """Build one message per target, preserving the input order of its records."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    groups = [order[start:end] for start, end in iter_run_bounds(targets[order])]
    payloads = [pack(records.take(group, axis=1), num_hashes) for group in groups]
    group_targets = [targets[group[0]] for group in groups]
    return pa.record_batch(
        {
            "target": pa.array(group_targets, pa.int64()),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def chunks(payloads: Iterable[pa.BinaryScalar]) -> Iterator[np.ndarray]:
    """Deserialise message payloads and yield their records in matrices of bounded size."""
    buffer, num_records = [], 0
    for payload in payloads:
        buffer.append(unpack(payload.as_py()))
        num_records += buffer[-1].shape[1]
        if num_records >= _RECORDS_PER_CHUNK:
            yield np.hstack(buffer)
            buffer, num_records = [], 0
    if buffer:
        yield np.hstack(buffer)
