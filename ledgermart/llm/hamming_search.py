"""Exact Hamming k-NN search using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Each binary code is split into m segments, each with its own hash table. A query probes the tables
round-robin, increasing the radius by one after each round. After step r it has seen every code
within r bits, so it stops as soon as its k-th verified distance is at most r.

The corpus is hash-partitioned into blocks of bounded size. Each task indexes one block and searches
it for one batch of queries, and the top k results from all blocks are merged.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    isnotnull,
    lit,
    nanvl,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgermart.errors import SettingError
from ledgermart.functions.bits import WORD_BITS, bit_mask, word_index
from ledgermart.llm.batches import concat_ranges
from ledgermart.llm.text import indices
from ledgermart.operators.staging import stage, stage_result

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_NEIGHBOURS = 10
CODES_PER_BLOCK = 2**18
QUERIES_PER_BLOCK = 2**12


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as 64-bit words, setting a bit for each positive component."""

    def pack_word(word_idx: Column) -> Column:
        def encode_bit(value: Column, bit_idx: Column) -> Column:
            return when(nanvl(value, lit(0.0)) > 0, bit_mask(bit_idx)).otherwise(0)

        bits = transform(
            F.slice(vector, word_idx * WORD_BITS + 1, WORD_BITS), encode_bit
        )
        return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))

    words = transform(indices(word_index(F.size(vector) + WORD_BITS - 1)), pack_word)
    return when(isnotnull(vector), words)


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    *,
    key: str = "vec_id",
    code: str = "code",
    codes_per_block: int = CODES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's k nearest rows as `query_id`, 1-based `rank`, `neighbour_id`, `distance`.

    Codes are arrays of longs, and shorter ones are zero-padded. Ties go to the smaller key, and a
    query that is in the corpus matches itself. Rows with a null key or code are dropped, and both
    inputs are deduplicated.
    """
    if k < 1:
        raise SettingError("A search must ask for at least one neighbour")
    schema = (
        StructType()
        .add("query_id", queries.schema[key].dataType)
        .add("neighbour_id", corpus.schema[key].dataType)
        .add("distance", "integer")
    )

    def prepare_codes(df: DataFrame) -> DataFrame:
        return (
            df.select(col(key).alias("id"), col(code).alias("code")).dropna().distinct()
        )

    def run_search() -> DataFrame:
        # Of the rows that share a code, only the k smallest IDs can appear in any top-k result.
        corpus_df = stage(_first(k, prepare_codes(corpus), "code", ["id"]).drop("rank"))
        query_df = stage(prepare_codes(queries))
        num_blocks = max(1, math.ceil(corpus_df.count() / codes_per_block))
        num_batches = max(1, math.ceil(query_df.count() / queries_per_block))
        left = _replicate_across_blocks(
            query_df, "batch", num_batches, "block", num_blocks
        ).groupBy("block", "batch")
        right = _replicate_across_blocks(
            corpus_df, "block", num_blocks, "batch", num_batches
        ).groupBy("block", "batch")
        candidates = left.cogroup(right).applyInArrow(
            lambda batch, block: _search_block(batch, block, k), schema
        )
        top_k = _first(k, candidates, "query_id", ["distance", "neighbour_id"])
        return top_k.select("query_id", "rank", "neighbour_id", "distance")

    return stage_result(corpus.sparkSession, run_search)


class MultiIndex:
    """Per-segment hash tables over a matrix of codes, with about one code per bucket."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._bits = WORD_BITS * codes.shape[1]
        segments_per_word = math.ceil(
            WORD_BITS / max(4, math.ceil(math.log2(len(codes))))
        )
        boundaries = np.linspace(0, WORD_BITS, segments_per_word + 1).astype(np.uint64)
        self._shifts = boundaries[:-1]
        self._sizes = 1 << np.diff(boundaries)
        table_sizes = np.tile(self._sizes, codes.shape[1]).tolist()
        self._tables = list(map(_SegmentTable, self._segments(codes).T, table_sizes))

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the k nearest codes; lower indices win ties."""
        num_codes = len(self._codes)
        segments = self._segments(query[None])[0]
        top_k = np.empty(0, np.int64)
        for covered_radius in range(self._bits + 1):
            radius, table_idx = divmod(covered_radius, len(self._tables))
            rows = self._tables[table_idx].rows_at(segments[table_idx], radius)
            distances = np.bitwise_count(self._codes[rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            sort_keys = distances * num_codes + rows
            top_k = np.union1d(
                top_k,
                sort_keys[sort_keys < top_k[-1]] if len(top_k) == k else sort_keys,
            )[:k]
            if (
                len(top_k) == min(k, num_codes)
                and top_k[-1] // num_codes <= covered_radius
            ):
                break
        return top_k % num_codes, top_k // num_codes

    def _segments(self, codes: np.ndarray) -> np.ndarray:
        segments = (codes[:, :, None] >> self._shifts) % self._sizes
        return segments.reshape(len(codes), -1).astype(np.int64)


class _SegmentTable:
    def __init__(self, values: np.ndarray, size: int) -> None:
        self._rows = np.argsort(values)
        self._counts = np.bincount(values, minlength=size)
        self._starts = np.cumsum(self._counts) - self._counts
        self._flips: dict[int, np.ndarray] = {}

    def rows_at(self, value: int, radius: int) -> np.ndarray:
        """Return the rows whose segment differs from `value` in exactly `radius` bits."""
        if radius not in self._flips:
            weights = np.bitwise_count(np.arange(len(self._counts)))
            self._flips[radius] = np.flatnonzero(weights == radius)
        buckets = self._flips[radius] ^ value
        return self._rows[concat_ranges(self._starts[buckets], self._counts[buckets])]


def _first(k: int, df: DataFrame, partition_by: str, order_by: list[str]) -> DataFrame:
    """Return the top k rows per group. Spark limits groups before the shuffle, avoiding skew."""
    rank = row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def _replicate_across_blocks(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash each row into a block, then replicate it once per block on the cogroup's other side."""
    bucketed = df.withColumn(
        block_col, pmod(xxhash64("id", "code"), num_blocks).cast("int")
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    k = min(k, len(block))
    neighbours = np.empty((len(queries), 2, k), np.int64)
    if neighbours.size:
        codes = _to_code_matrix(
            pa.concat_arrays(block["code"].chunks + queries["code"].chunks)
        )
        index = MultiIndex(codes[: len(block)])
        neighbours[:] = [index.nearest(query, k) for query in codes[len(block) :]]
    return pa.table(
        {
            "query_id": queries["id"].take(np.repeat(np.arange(len(queries)), k)),
            "neighbour_id": block["id"].take(neighbours[:, 0].ravel()),
            "distance": neighbours[:, 1].ravel().astype(np.int32),
        }
    )


def _to_code_matrix(codes: pa.Array) -> np.ndarray:
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        codes.flatten().fill_null(0).to_numpy()
    )
    return matrix.view(np.uint64)
