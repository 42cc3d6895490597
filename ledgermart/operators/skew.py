"""Skew-aware aggregations and lookup joins.

A small sample identifies the hot keys. Other keys use a single regular shuffle, while hot keys are
pre-aggregated or salted. Both paths are exact and keep every row, so sampling only affects how the
work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgermart.operators.packed_totals import aggregate_packed_totals
from ledgermart.operators.sieve import BloomSplit, split_by_bloom_filter
from ledgermart.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from ledgermart.operators.staging import stage

# A key is hot if it has this many rows and would fill a quarter of an average partition.
HOT_KEY_ROWS = 10_000

# Staged hot-key aggregates are broadcast up to this size; larger ones use a salted join.
_HOT_TOTALS_BYTES = 8 * 2**20

# Hashes are so small that AQE would coalesce millions of them into one task's hash table.
_HASHES_PER_TASK = 400_000

# If a narrow table is too large to broadcast, broadcast about this many of its most used rows.
_POPULAR_ROWS = 250_000

# A row is narrow if its string columns total at most this many bytes.
_NARROW_ROW_BYTES = 100

_SAMPLE_FRACTION = 0.005
_SALT_BUCKETS_PER_PARTITION = 4
_GROUP = "_group"
_SALT = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> list[int]:
    """Return the hashes of all hot keys, of which there are at most four per partition.

    Runs one small job over the key columns, unless the whole input would fit in a single task.
    """
    if fits_broadcast(df):
        return []
    # Unlike `sample`, a filter is pushed down below the projections that compute the keys.
    sampled = df.where(rand(0) < _SAMPLE_FRACTION).select(xxhash64(*keys).alias(_GROUP))
    frequent = (
        sampled.rollup(_GROUP)
        .count()
        .where(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    )
    sample_counts = dict(
        frequent.orderBy(desc("count")).take(_count_salt_buckets(df) + 1)
    )
    hot_threshold = sample_counts.pop(None, 0) / _count_salt_buckets(df)
    return [key for key, count in sample_counts.items() if count >= hot_threshold]


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by key and split into ordinary and hot groups. Null keys form groups.

    Ordinary groups are shuffled once, and every window over `columns`, or a superset of them,
    reuses that partitioning. The rows of hot groups, if any, are not shuffled.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        hot: Sequence[int] | None = None,
        placed_by: Sequence[Column | str] = (),
        partitions: int | None = None,
    ) -> SkewAwareGroups:
        """Split rows into ordinary and hot groups.

        `hot` holds hashes from `find_hot_keys`; if it is omitted, `df` should be cheap to sample.
        `placed_by` is a coarser partition key to hash and sample instead of `keys`, and must not
        split any group. It co-locates similar rows, which greatly improves shuffle compression.
        `partitions` fixes the partition count, which AQE otherwise derives from the shuffle size.
        """
        partition_keys = placed_by or keys
        hot_hashes = find_hot_keys(df, partition_keys) if hot is None else hot
        hashed = df.withColumn(_GROUP, xxhash64(*partition_keys))
        repartition_args = (partitions, _GROUP) if partitions else (_GROUP,)
        if not hot_hashes:
            return cls(keys, hashed.repartition(*repartition_args), None)
        is_hot = _is_hot(hot_hashes)
        return cls(
            keys,
            hashed.where(~is_hot).repartition(*repartition_args),
            hashed.where(is_hot),
        )

    @property
    def columns(self) -> list[str]:
        """The key columns, preceded by their hash, which is much cheaper to sort by."""
        return [_GROUP, *self.keys]

    def transform(
        self, func: Transform, if_hot: Transform | None = None
    ) -> SkewAwareGroups:
        """Apply `func` to all rows, using `if_hot` instead for hot groups when given."""
        return replace(self.transform_hot(if_hot or func), ordinary=func(self.ordinary))

    def transform_hot(self, func: Transform) -> SkewAwareGroups:
        """Apply `func`, such as a pre-aggregation, to the rows of hot groups only."""
        return self if self.hot is None else replace(self, hot=func(self.hot))

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        combined = (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )
        return combined.drop(_GROUP)

    def with_totals(self, totals: Mapping[str, Column]) -> DataFrame:
        """Return all rows, each with the named aggregates of its group."""
        return self.totalled(totals).rows()

    def totalled(self, totals: Mapping[str, Column]) -> SkewAwareGroups:
        """Return the same groups with their named aggregates added to each row.

        Ordinary groups use a window. Hot groups are never shuffled into a single task: they are
        aggregated map-side, and their totals are joined back to the rows.
        """
        window = Window.partitionBy(*self.columns)
        ordinary = self.ordinary.withColumns(
            {name: agg.over(window) for name, agg in totals.items()}
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot = self.hot
        aggregates = (agg.alias(name) for name, agg in totals.items())
        hot_totals = stage(hot.groupBy(*self.keys).agg(*aggregates))
        if estimated_bytes(hot_totals) <= _HOT_TOTALS_BYTES:
            hot_with_totals = join_null_safe(
                hot, broadcast(hot_totals), self.keys, "left"
            )
        else:
            # `lookup` uses the same hash column name internally, so rename ours temporarily.
            renamed = hot.withColumnRenamed(_GROUP, "_place")
            joined = lookup(
                renamed, hot_totals, self.keys, spread_by=struct(*renamed.columns)
            )
            hot_with_totals = joined.withColumnRenamed("_place", _GROUP)
        return replace(self, ordinary=ordinary, hot=hot_with_totals)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add the named aggregates of its group to each row, for groups of any size."""
    return SkewAwareGroups.of(df, keys, hot).with_totals(totals)


def short_hash(keys: Sequence[Column | str]) -> Column:
    """Return a 40-bit hash of the keys. Among a billion keys, about one in a thousand collides."""
    return shiftrightunsigned(xxhash64(*keys), 24)


def find_duplicate_hashes(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return each `short_hash` of the keys that occurs more than once, shuffling only hashes."""
    hashes = df.select(
        short_hash(keys).alias("hash"), lit(1).cast("bigint").alias("count")
    )
    hash_counts = aggregate_packed_totals(
        hashes, ["hash"], {"count": "sum"}, _HASHES_PER_TASK
    )
    return hash_counts.where(col("count") > 1).select("hash")


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a materialized column, with a bounded number per task."""
    groups = _group_in_bounded_partitions(df.select(column), [column])
    return groups.transform(lambda subset_df: subset_df.distinct()).rows()


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, using null-safe equality.

    A table within the session's broadcast threshold is left for Spark to broadcast. A larger one
    uses a shuffle join, with hot keys salted by the `spread_by` column. If `df` is expensive to
    compute, pass a cheaper DataFrame with the same keys as `probe` to sample for hot keys.
    """
    hot_hashes = (
        []
        if fits_broadcast(table)
        else find_hot_keys(df if probe is None else probe, keys)
    )
    if not hot_hashes:
        return join_null_safe(df, table, keys, how)

    key_hash = _key_hash(df, keys)
    num_salts = when(_is_hot(hot_hashes), _count_salt_buckets(df)).otherwise(1)
    salted = df.withColumn(_GROUP, key_hash).withColumn(
        _SALT, pmod(xxhash64(spread_by), num_salts).cast("int")
    )
    replicated = table.withColumn(_GROUP, key_hash).withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(
        salted.drop(_GROUP), replicated.drop(_GROUP), [*keys, _SALT], how
    ).drop(_SALT)


def lookup_with_partial_broadcast(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    uses: str,
    spread_by: Column | str,
) -> DataFrame:
    """Run `lookup`, broadcasting a bounded number of the most frequent keys.

    Only rows with other keys are shuffled. Both inputs should be materialized, and the table's
    `uses` column holds the row count of each key.
    """
    values = table.drop(uses)
    if fits_broadcast(values):
        return lookup(df, values, keys, spread_by=spread_by)
    frequent_df = table.where(_is_frequent_key(table, uses))
    broadcast_df = broadcast(frequent_df.drop(uses).withColumn("_found", lit(True)))
    joined = join_null_safe(df, broadcast_df, keys, "left")
    unmatched_df = joined.where(isnull("_found")).select(*df.columns)
    matched_df = joined.where("_found").drop("_found")
    return matched_df.unionByName(
        lookup(unmatched_df, values, keys, spread_by=spread_by)
    )


def lookup_sparse(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    uses: str,
    spread_by: Column | str,
) -> DataFrame:
    """Join like `lookup_with_partial_broadcast` when most rows are unmatched and get nulls.

    The broadcast is bounded in rows and in bytes. If the table exceeds either limit, only the rows
    that may match one of its remaining keys are shuffled.
    """
    string_columns = (name for name, dtype in table.dtypes if dtype == "string")
    values = table.drop(uses)
    row_bytes = octet_length(concat_ws("", *string_columns))
    row_count, total_bytes = table.select(F.count("*"), F.sum(row_bytes)).first()
    if (
        row_count <= _POPULAR_ROWS
        and (total_bytes or 0) <= _POPULAR_ROWS * _NARROW_ROW_BYTES
    ):
        return join_null_safe(df, broadcast(values), keys, "left")
    is_broadcast = _is_frequent_key(table, uses) & (row_bytes <= _NARROW_ROW_BYTES)
    candidates, others = _split_by_candidate_keys(
        df, table.where(~is_broadcast).select(*keys)
    )
    joined = join_null_safe(
        others, broadcast(table.where(is_broadcast).drop(uses)), keys, "left"
    )
    # Force a sort-merge join: Spark underestimates a compressed table and would broadcast it all.
    return joined.unionByName(
        lookup(candidates, values.hint("merge"), keys, spread_by=spread_by)
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, spread_by: str) -> DataFrame:
    """Return the rows whose key is in the materialized `keys_df`, shuffling few unmatched rows."""
    candidates = (
        df
        if fits_broadcast(keys_df)
        else _split_by_candidate_keys(df, keys_df).candidates
    )
    return lookup(
        candidates,
        keys_df,
        keys_df.columns,
        spread_by=spread_by,
        how="left_semi",
        probe=df,
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in a large `keys_df`, shuffling few of them.

    Both inputs should be materialized.
    """
    candidates, others = _split_by_candidate_keys(df, keys_df)
    # Spark underestimates a narrow projection of a wide table and would broadcast too many keys.
    return others.unionByName(
        join_null_safe(candidates, keys_df.hint("merge"), keys_df.columns, "left_anti")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the key columns of `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _group_in_bounded_partitions(
    df: DataFrame, keys: Sequence[Column | str]
) -> SkewAwareGroups:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return SkewAwareGroups.of(
        df, keys, partitions=max(df.count() // _HASHES_PER_TASK + 1, num_cores)
    )


def _is_frequent_key(table: DataFrame, uses: str) -> Column:
    top_fraction = _POPULAR_ROWS / max(table.count(), 1)
    if top_fraction >= 1:
        return lit(True)
    (frequency_threshold,) = table.approxQuantile(
        uses, [1 - top_fraction], top_fraction / 100
    )
    return col(uses) > frequency_threshold


def _split_by_candidate_keys(df: DataFrame, keys_df: DataFrame) -> BloomSplit:
    key_hash = _key_hash(df, keys_df.columns)
    return split_by_bloom_filter(df, key_hash, keys_df.select(key_hash))


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Equal numbers of different types hash differently, so cast both sides to the types in `df`.
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def _count_salt_buckets(df: DataFrame) -> int:
    return _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df)


def _is_hot(hashes: Sequence[int]) -> Column:
    return expr(f"{_GROUP} IN ({', '.join(f'{value}L' for value in hashes)})")
