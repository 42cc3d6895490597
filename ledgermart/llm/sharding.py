"""Partitions documents into shards of similar byte size using a k-d tree over their metadata.

Each node covers a contiguous range of shards. It is split along its widest dimension at the
byte-weighted median (or the nearest quantile for an odd shard count) until each leaf is one shard.
Shards therefore have small metadata bounding boxes, which lets readers skip most of them. One
distributed sort splits all nodes of a level, and texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    crc32,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgermart.errors import SettingError
from ledgermart.llm.text import null_as_empty, total
from ledgermart.operators.numbering import with_running_offset
from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import release, stage, stage_result

ROW_OVERHEAD_BYTES = 16

# Identical texts form one point in the tree. Both thresholds are fractions of the shard size: a
# point above the first is heavy, and a group above the second is salted into light points.
_LIGHT_POINT_FRACTION = 0.02
_MAX_GROUP_FRACTION = 0.5

_POINT_KEY = ["content", "part"]


def stored_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus a fixed per-row overhead."""
    return octet_length(null_as_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def category(column: Column | str) -> Column:
    """Hash each categorical value, including null, to a stable coordinate for use as a dimension."""
    return F.hash(column)


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[Column],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a shard, returning its key, `size`, `text_crc32`, `shard` and `slot`.

    Pass either the number of `shards` or the `target_bytes` per shard. Dimensions must be finite
    numbers (null is treated as 0), and their widths are normalised by their global range. Null text
    is treated as empty. Identical texts share a shard unless they would fill more than half of it.
    Slots are consecutive from 0 within a shard, in key order, and duplicate rows each get their own.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise SettingError(
            "Give either a positive number of shards or positive target bytes"
        )
    if not dimensions:
        raise SettingError("A k-d tree needs at least one dimension")
    position = array(*(coalesce(axis.cast("double"), lit(0.0)) for axis in dimensions))
    metadata = docs.select(
        col(key).alias("id"),
        stored_size(text).alias("size"),
        crc32(null_as_empty(text)).alias("text_crc32"),
        xxhash64(null_as_empty(text)).alias("content"),
        position.alias("position"),
    )

    def build_assignments() -> DataFrame:
        indexed = stage(metadata.withColumn("number", monotonically_increasing_id()))
        total_bytes, spans = indexed.agg(
            F.sum("size"), _dimension_spans(len(dimensions))
        ).first()
        total_bytes = total_bytes or ROW_OVERHEAD_BYTES
        num_shards = shards or math.ceil(total_bytes / target_bytes)
        doc_points = stage(_assign_points(indexed, total_bytes / num_shards))
        points = doc_points.groupBy(*_POINT_KEY, "position").agg(
            F.sum("size").alias("size")
        )
        point_shards = _assign_shards(
            points, num_shards, total_bytes / num_shards, spans
        )
        assignments = lookup(
            doc_points.drop("position"), point_shards, _POINT_KEY, spread_by="number"
        )
        return _with_slots(stage(assignments)).select(
            "id", "size", "text_crc32", "shard", "slot"
        )

    return stage_result(docs.sparkSession, build_assignments).withColumnRenamed(
        "id", key
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, output_dir: str, key: str = "doc_id"
) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard. Keys must be unique."""
    sharded_docs = docs.drop("shard", "slot").join(
        assignments.select(key, "shard", "slot"), key
    )
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _dimension_spans(num_dimensions: int) -> Column:
    axes = (col("position")[axis] for axis in range(num_dimensions))
    return array(*(F.max(axis) - F.min(axis) for axis in axes))


def _assign_points(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Assign identical texts their group's minimum position, and salt oversized groups into parts."""
    shard_fraction = F.sum("size") / shard_bytes
    num_parts = when(
        shard_fraction > _MAX_GROUP_FRACTION,
        ceil(2 * shard_fraction / _LIGHT_POINT_FRACTION),
    ).otherwise(1)
    groups = df.groupBy("content").agg(
        F.min("position").alias("position"), num_parts.alias("parts")
    )
    joined = lookup(df.drop("position"), stage(groups), ["content"], spread_by="number")
    return joined.withColumn("part", pmod(xxhash64("id"), "parts")).drop("parts")


def _assign_shards(
    points: DataFrame, shards: int, shard_bytes: float, spans: list[float]
) -> DataFrame:
    """Assign each point a `shard`. A tree node covers the shard range [`first`, `end`)."""
    level = stage(points.withColumns({"first": lit(0), "end": lit(shards)}))
    for _ in range(math.ceil(math.log2(shards))):
        parent = level
        level = stage_result(
            points.sparkSession, lambda: _split_nodes(parent, shard_bytes, spans)
        )
        release(parent)
    return level.select(*_POINT_KEY, col("first").alias("shard"))


def _split_nodes(
    points: DataFrame, shard_bytes: float, spans: list[float]
) -> DataFrame:
    """Split every node in two. Splits use global byte offsets, so errors do not accumulate."""
    scales = lit([span or 1.0 for span in spans])
    widths = zip_with(
        _dimension_spans(len(spans)), scales, lambda width, scale: width / scale
    )
    widest_axis = array_position(widths, array_max(widths)).cast("int")
    split_axes = stage(points.groupBy("first").agg(widest_axis.alias("axis")))
    projected = lookup(points, split_axes, ["first"], spread_by="content").withColumn(
        "coordinate", element_at("position", col("axis"))
    )
    sort_cols = ["first", "coordinate", "position", *_POINT_KEY]
    ranked = with_running_offset(projected, sort_cols, col("size"), "before")

    first, end = col("first"), col("end")
    mid = shiftright(first + end, 1)
    with_side = _with_split_side(
        ranked.withColumn("cut", mid * shard_bytes), shard_bytes
    )
    in_left_child = (mid > first) & col("is_left")
    child_bounds = {
        "first": when(in_left_child, first).otherwise(mid),
        "end": when(in_left_child, mid).otherwise(end),
    }
    return with_side.withColumns(child_bounds).select(*points.columns)


def _with_split_side(ranked: DataFrame, shard_bytes: float) -> DataFrame:
    """Add `is_left`, each point's side of its node's `cut`, based on the byte offset `before`.

    A heavy point is assigned to the side holding most of its bytes, and the boundary for light
    points shifts to compensate. At most 100 heavy points are close enough to a split to affect it.
    """
    split_offset = col("cut")
    is_heavy = col("size") > _LIGHT_POINT_FRACTION * shard_bytes
    centre = (col("before") + col("size") / 2).alias("centre")
    near_split = ranked.where(
        is_heavy & (F.abs(centre - split_offset) < shard_bytes)
    ).groupBy("first")
    heavy_points = stage(
        near_split.agg(collect_list(struct(centre, "size")).alias("heavy"))
    )

    def compute_offset_shift(heavy_point: Column) -> Column:
        is_left, is_earlier = (
            (heavy_point["centre"] < bound).cast("int")
            for bound in (split_offset, centre)
        )
        return (is_left - is_earlier) * heavy_point["size"]

    shift = zeroifnull(when(~is_heavy, total(transform("heavy", compute_offset_shift))))
    joined = lookup(ranked, heavy_points, ["first"], spread_by="content")
    return joined.withColumn("is_left", centre + shift < split_offset)


def _with_slots(df: DataFrame) -> DataFrame:
    ranked = stage(with_running_offset(df, ["shard", "id", "number"], lit(1), "rank"))
    shard_offsets = stage(ranked.groupBy("shard").agg(F.min("rank").alias("start")))
    joined = lookup(ranked, shard_offsets, ["shard"], spread_by="number")
    return joined.withColumn("slot", col("rank") - col("start"))
