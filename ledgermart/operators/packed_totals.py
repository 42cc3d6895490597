"""Aggregation over high-cardinality, unclustered keys, where map-side aggregation saves few rows.

Shuffled row by row, the partial aggregates take nearly as many bytes as the input. Sorted and
packed into columnar Parquet buffers, they take a fraction of that.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64

# A task partially aggregates and packs its rows whenever it has buffered this many bytes.
_GATHERED_BYTES = 32 * 2**20

# With more buckets, a Parquet buffer holds too few rows to offset its metadata overhead.
_MAX_SLICES = 4096

_KEY_ENCODINGS = {"string": "DELTA_BYTE_ARRAY", "bigint": "DELTA_BINARY_PACKED"}
_SLICE = "_slice"


def aggregate_packed_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, str], rows_per_task: int
) -> DataFrame:
    """Group a materialized input by key, with the `sum`, `min` or `max` of each column in `totals`.

    Keys must be strings or longs, and null keys form groups. Keys are hashed into one bucket per
    `rows_per_task` rows. A hot key contributes only one partial aggregate per Parquet buffer.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(df.count() // rows_per_task + 1, num_cores)
    aggregates = (
        call_function(func, col(name)).alias(name) for name, func in totals.items()
    )
    fallback_df = df.groupBy(*keys).agg(*aggregates)
    if num_buckets > _MAX_SLICES:
        return fallback_df

    dtypes = dict(df.dtypes)
    options = {
        "compression": "zstd",
        "column_encoding": {key: _KEY_ENCODINGS[dtypes[key]] for key in keys},
        "use_dictionary": list(totals),
        "write_statistics": False,
    }

    def aggregate(table: pa.Table, group_keys: Sequence[str]) -> pa.Table:
        grouped = table.group_by(group_keys, use_threads=False).aggregate(
            list(totals.items())
        )
        agg_columns = (f"{name}_{func}" for name, func in totals.items())
        return grouped.select([*group_keys, *agg_columns]).rename_columns(
            [*group_keys, *totals]
        )

    def pack_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        group_keys = [_SLICE, *keys]
        subtotals = aggregate(pa.Table.from_batches(batches), group_keys)
        ordered = subtotals.sort_by([(name, "ascending") for name in group_keys])
        bucket_ranges = np.unique(
            ordered[_SLICE].to_numpy(), return_index=True, return_counts=True
        )
        payloads = []
        for _, start, length in zip(*bucket_ranges):
            sink = pa.BufferOutputStream()
            pq.write_table(
                ordered.slice(start, length).drop_columns(_SLICE), sink, **options
            )
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            [pa.array(bucket_ranges[0]), pa.array(payloads)], [_SLICE, "pack"]
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _GATHERED_BYTES:
                yield pack_batches(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield pack_batches(buffered)

    def merge(bucket: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for payload in bucket["pack"]
        )
        return aggregate(
            pa.concat_tables(file.read(use_threads=False) for file in files), keys
        )

    bucketed = df.select(
        *keys, *totals, pmod(xxhash64(*keys), lit(num_buckets)).alias(_SLICE)
    )
    packed = bucketed.mapInArrow(pack, f"{_SLICE} long, pack binary").repartition(
        num_buckets, _SLICE
    )
    return packed.groupBy(_SLICE).applyInArrow(merge, fallback_df.schema.toNullable())
