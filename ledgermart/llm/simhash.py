"""Near-duplicate detection using 64-bit SimHash and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 2,
one segment matches exactly (pigeonhole principle) and the next differs in at most two bits, so they
share a blocking key made of that segment and a Golay codeword near the next. Fingerprints are
self-joined on these 33-bit keys and the candidate pairs are verified. Fingerprints are deduplicated
first, so only distinct values are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgermart.errors import SettingError
from ledgermart.llm import golay
from ledgermart.llm import text as T
from ledgermart.llm.identity import with_unique_id
from ledgermart.operators.components import connected_components
from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import stage, stage_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more fingerprints than this skip the self-join; see `_build_large_bucket_edges`.
LARGE_BUCKET_THRESHOLD = 16

_BITS = 64

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key and SimHash `fingerprint`, the bitwise majority of its shingle hashes.

    Shingles are ASCII-lowercased, weighted by frequency and hashed with XXH64 (seed 42). Tied bits
    are 0. A text shorter than `shingle_words` is one shingle, and a null or wordless text gives 0.
    """

    def hash_shingles(words: Column) -> Column:
        is_short = size(words).between(1, shingle_words - 1)
        shingles = when(is_short, array(array_join(words, " ")))
        shingles = shingles.otherwise(T.shingles(words, shingle_words))
        return transform(shingles, lambda shingle: xxhash64(shingle))

    def compute_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hash_lists in (batch.columns for batch in batches):
            hashes = hash_lists.flatten().to_numpy()
            sizes = hash_lists.value_lengths().to_numpy()
            non_empty = sizes > 0
            offsets = (np.cumsum(sizes) - sizes)[non_empty]
            fingerprints = np.zeros(len(sizes), np.int64)
            for bit in range(_BITS):
                bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
                fingerprints[non_empty] |= (2 * bit_counts > sizes[non_empty]).astype(
                    np.int64
                ) << bit
            yield pa.record_batch({key: ids, "fingerprint": fingerprints})

    hashed = docs.select(
        key, T.let(T.split_words(T.ascii_lower(text)), hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(
        compute_simhash, StructType([docs.schema[key]]).add("fingerprint", "long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the smallest key in its component.

    Fingerprints within Hamming distance `max_distance` are connected. Null and empty texts all have
    fingerprint 0 and so form one group. Rows with a null key are grouped but never supply the ID.
    """

    def build_groups() -> DataFrame:
        fingerprints = compute_fingerprints(docs, shingle_words, key=key, text=text)
        return _with_components(
            stage(fingerprints.toDF("id", "fingerprint")), max_distance
        )

    return stage_result(docs.sparkSession, build_groups).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, preserving all columns.

    Exactly one row per group is kept, even with duplicate or null keys. Null keys sort last, and
    ties are broken by a hash of the row.
    """
    indexed_docs = with_unique_id(docs, key)
    texts = indexed_docs.select("id", col("row")[text].alias("text"))
    groups = find_near_duplicate_groups(
        texts, shingle_words=shingle_words, max_distance=max_distance, key="id"
    )
    canonical_ids = groups.where(col("id") == col("component_id")).select("id")
    return indexed_docs.join(canonical_ids, "id", "left_semi").select("row.*")


def build_fingerprint_edges(
    distinct: DataFrame,
    max_distance: int = MAX_DISTANCE,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return verified edges (`a`, `b`) forming a path between any pair within `max_distance` bits."""
    if not 0 <= max_distance <= golay.TOLERATED_ERRORS:
        raise SettingError(
            f"Golay keys cover distances from 0 to {golay.TOLERATED_ERRORS}"
        )
    keyed = distinct.select(
        "fingerprint", explode(blocking_keys(col("fingerprint"))).alias("key")
    )
    bucket_sizes = stage(keyed.groupBy("key").count().where(col("count") > 1))
    collisions = stage(
        lookup(keyed, bucket_sizes, ["key"], spread_by="fingerprint", how="inner")
    )
    is_large_bucket = col("count") > large_bucket_threshold
    left, right = (
        collisions.where(~is_large_bucket).select(
            "key", col("fingerprint").alias(endpoint)
        )
        for endpoint in "ab"
    )
    candidates = left.join(right, "key").where(col("a") < col("b")).drop("key")
    large_bucket_edges = _build_large_bucket_edges(
        collisions.where(is_large_bucket).select("fingerprint").distinct()
    )
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    return candidates.unionByName(large_bucket_edges).where(distance <= max_distance)


def blocking_keys(fingerprint: Column) -> Column:
    """Return 3 to 18 blocking keys. Fingerprints within two bits share at least one key."""
    segments = [
        shiftright(fingerprint, offset).bitwiseAND(2**width - 1)
        for offset, width in _SEGMENTS
    ]

    def build_segment_keys(i: int) -> Column:
        prefix = shiftleft(segments[i] + (i << golay.WORD_BITS), golay.INDEX_BITS)
        codeword_indices = golay.nearby_codewords(segments[(i + 1) % len(segments)])
        return transform(codeword_indices, lambda index: prefix + index)

    return concat(*map(build_segment_keys, range(len(segments))))


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    components = connected_components(build_fingerprint_edges(distinct, max_distance))
    members = stage(
        components.toDF("fingerprint", "component").join(distinct, "fingerprint")
    )
    min_ids = stage(members.groupBy("component").agg(F.min("first").alias("smallest")))
    labelled = lookup(
        members.drop("first"), min_ids, ["component"], spread_by="fingerprint"
    )
    groups = distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint", coalesce("smallest", "first").alias("component_id")
    )
    return lookup(fingerprints, stage(groups), ["fingerprint"], spread_by="id")


def _build_large_bucket_edges(fingerprints: DataFrame) -> DataFrame:
    """Build edges for large buckets with exact connectivity, at a cost linear in their size.

    Two fingerprints are within two bits if and only if some probe key is within one bit of both. At
    most 65 fingerprints share a probe key. They are connected as a star graph, centred on the
    fingerprint equal to the key if there is one.
    """
    fingerprint = col("fingerprint")
    probe_key = col("meeting")
    bit_flips = (
        fingerprint.bitwiseXOR(shiftleft(lit(1).cast("long"), bit))
        for bit in range(_BITS)
    )
    probes = fingerprints.select(
        fingerprint, explode(array(fingerprint, *bit_flips)).alias("meeting")
    )
    hub = first(fingerprint).over(
        Window.partitionBy(probe_key).orderBy(fingerprint != probe_key, fingerprint)
    )
    return probes.select(hub.alias("a"), fingerprint.alias("b")).where(
        col("a") != col("b")
    )
