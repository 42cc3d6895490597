"""Exact co-occurrence counts for item pairs that share at least k baskets of any size.

Three optimizations avoid a full self-join of large baskets:

* Support pruning: items in fewer than k baskets are dropped, as they cannot form a frequent pair.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item skips its k - 1 largest
  oversized baskets. A pair with k common baskets still co-occurs in the smallest of them. Skipped
  baskets are counted afterwards, and only for candidate pairs that can still reach k.
* Tiling: the remaining items of a basket are split into tiles of bounded size and distributed
  across tasks, where pair counts are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
)

from ledgermart.operators.sizing import shuffle_partitions
from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import stage
from ledgermart.parallel import run_concurrently

TILE_ITEMS = 128
OVERSIZED_ITEMS = 2_000

_SIDES = (("a", "b"), ("b", "a"))


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    tile_items: int = TILE_ITEMS,
    oversized_items: int = OVERSIZED_ITEMS,
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets.

    `basket_items` must hold materialized, distinct (`basket`, `item`) rows. The output columns are
    `item_a` (the smaller item), `item_b`, `pair_baskets`, `baskets_a` and `baskets_b`.
    `tile_items` and `oversized_items` only tune performance and never change the result.
    """
    size = col("size")
    item_supports = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    items, large_baskets = run_concurrently(
        basket_items.sparkSession,
        lambda: stage(
            item_supports.where(col("baskets") >= min_baskets).withColumn(
                "id", monotonically_increasing_id()
            )
        ),
        lambda: stage(basket_sizes.where(size > min(tile_items, oversized_items))),
    )
    pruned = lookup(
        basket_items, items.drop("baskets"), ["item"], spread_by="basket", how="inner"
    )
    members = lookup(
        pruned, large_baskets, ["basket"], spread_by="id", probe=basket_items
    )

    is_oversized = size > oversized_items
    if large_baskets.where(is_oversized).isEmpty():
        pair_counts = _count_in_tiles(members.withColumn("spare", lit(0)), tile_items)
    else:
        pair_counts = _count_with_prefixes(
            stage(members), is_oversized, min_baskets, tile_items
        )

    pairs = stage(
        pair_counts.where(col("shared") >= min_baskets).select("a", "b", "shared")
    )
    return _with_items(pairs, items)


def _with_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Resolve both ids of each pair to the item and its basket count, smaller item first."""
    enriched = pairs
    for side, other_side in _SIDES:
        details = items.select("id", struct("item", "baskets")).toDF(
            side, f"about_{side}"
        )
        enriched = lookup(enriched, details, [side], spread_by=other_side, probe=pairs)
    first = least("about_a", "about_b")
    second = greatest("about_a", "about_b")
    return enriched.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        col("shared").alias("pair_baskets"),
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def _count_in_tiles(members: DataFrame, tile_items: int) -> DataFrame:
    """Return the `shared` basket count and the smaller `spare` for each pair of ids a < b.

    An item's `spare` is the number of baskets it skips. A basket's items are hashed into strips of
    about `tile_items`. A tile pairs two strips, so no collected list holds more than two strips.
    """
    num_strips = coalesce(ceil(col("size") / tile_items), lit(1)).cast("int")
    strip = col("strip")
    other_strip = col("other")
    replicated = members.select(
        "basket",
        "id",
        "spare",
        pmod(F.hash("id"), num_strips).alias("strip"),
        explode(sequence(lit(0), num_strips - 1)).alias("other"),
    ).withColumns(
        {"low": least(strip, other_strip), "high": greatest(strip, other_strip)}
    )

    # An explicit partition count stops AQE from coalescing small partitions whose output is large.
    tiles = (
        replicated.repartition(shuffle_partitions(replicated), "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(collect_list(struct("id", "spare", "strip")).alias("entries"))
    )
    x, y = col("x"), col("y")
    # Items in the same strip co-occur in all its tiles, so count them only in the diagonal tile.
    belongs_to_tile = x["strip"] + y["strip"] == col("low") + col("high")
    return (
        tiles.withColumn("x", explode("entries"))
        .withColumn("y", explode("entries"))
        .where((x["id"] < y["id"]) & belongs_to_tile)
        .groupBy(x["id"].alias("a"), y["id"].alias("b"))
        .agg(
            count("*").alias("shared"),
            F.max(least(x["spare"], y["spare"])).alias("spare"),
        )
    )


def _count_with_prefixes(
    members: DataFrame, is_oversized: Column, min_baskets: int, tile_items: int
) -> DataFrame:
    """Count pairs with prefix filtering, then add the skipped baskets for candidate pairs."""
    largest_first = Window.partitionBy("id").orderBy(desc("size"), "basket")
    skipped = stage(
        members.where(is_oversized)
        .withColumn("place", row_number().over(largest_first))
        .where(col("place") < min_baskets)
        .groupBy("id")
        .agg(collect_list("basket").alias("sat_out"))
    )

    def with_skipped(
        df: DataFrame, key: str, spread_by: str, probe: DataFrame
    ) -> DataFrame:
        joined = lookup(
            df, skipped.toDF(key, "found"), [key], spread_by=spread_by, probe=probe
        )
        return joined.withColumn(f"out_{key}", coalesce("found", array())).drop("found")

    prefix_members = (
        with_skipped(members, "id", "basket", members)
        .where(~array_contains("out_id", col("basket")))
        .withColumn("spare", F.size("out_id"))
    )
    # Baskets are skipped in one global order, so a pair misses no more than either item does.
    prefix_counts = _count_in_tiles(prefix_members, tile_items)
    candidates = stage(prefix_counts.where(col("shared") + col("spare") >= min_baskets))

    unverified = with_skipped(
        with_skipped(candidates, "a", "b", candidates), "b", "a", candidates
    )
    to_verify = stage(
        unverified.select(
            "a",
            "b",
            "shared",
            explode_outer(array_union("out_a", "out_b")).alias("basket"),
        )
    )
    verified = to_verify
    for side, other_side in _SIDES:
        flags = members.where(is_oversized).select(
            "basket", col("id").alias(side), lit(True).alias(f"holds_{side}")
        )
        verified = lookup(
            verified, flags, ["basket", side], spread_by=other_side, probe=to_verify
        )
    missed_count = count_if(col("holds_a") & col("holds_b"))
    return verified.groupBy("a", "b").agg(
        (F.max("shared") + missed_count).alias("shared")
    )
