"""Find all string pairs at edit distance 1, with work proportional to their total length.

Two strings differ by one substitution if they match once the same position is replaced by a
wildcard in both. They differ by one insertion if replacing a position of the longer gives the
shorter with a wildcard inserted. These wildcard patterns are used as join keys in a self-join.
The only false positives are hash collisions, which a final Levenshtein check removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    desc,
    explode,
    levenshtein,
    monotonically_increasing_id,
    posexplode,
    split,
    xxhash64,
)

from ledgermart.operators.sizing import shuffle_partitions
from ledgermart.operators.staging import stage


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return the pairs of distinct, non-empty strings that differ by one code point.

    Every input column appears twice, suffixed `_a` and `_b`; the `_a` string sorts first.
    """
    indexed_df = stage(df.withColumn("_id", monotonically_increasing_id()))
    # Force a sort-merge join: Spark estimates exploded rows at input size and might broadcast them.
    patterns = _hash_wildcard_patterns(indexed_df, column).hint("merge")
    pairs = (
        patterns.toDF("_id_a", "_pattern")
        .join(patterns.toDF("_id_b", "_pattern"), "_pattern")
        .where(col("_id_a") != col("_id_b"))
        .select("_id_a", "_id_b")
        .distinct()
    )
    for side in "ab":
        renamed = indexed_df.toDF(*(f"{name}_{side}" for name in indexed_df.columns))
        pairs = pairs.join(renamed, f"_id_{side}").drop(f"_id_{side}")
    text_a = col(f"{column}_a")
    text_b = col(f"{column}_b")
    return pairs.where((text_a < text_b) & (levenshtein(text_a, text_b, 1) == 1))


def _hash_wildcard_patterns(indexed_df: DataFrame, column: str) -> DataFrame:
    """Hash every pattern formed by substituting or inserting one wildcard in each string.

    A string hashes to the XOR of its (character, position) hashes and a wildcard contributes
    nothing, so cumulative XORs give every pattern's hash without building the pattern itself.
    """
    char_hash = col("_in_place")
    shifted_hash = col("_shifted")
    # The trailing empty string provides a position for a wildcard after the last character.
    characters = array_append(split(column, ""), "")
    # Repartition before exploding so the window does not have to shuffle every character.
    partitioned = indexed_df.repartition(shuffle_partitions(indexed_df), "_id")
    terms = partitioned.select(
        "_id", posexplode(characters).alias("_at", "_character")
    ).select(
        "_id",
        "_at",
        xxhash64("_character", "_at").alias("_in_place"),
        xxhash64("_character", col("_at") + 1).alias("_shifted"),
    )
    reverse_window = Window.partitionBy("_id").orderBy(desc("_at"))
    full_hash = bit_xor(char_hash).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    shift_delta = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pattern_hashes = terms.select(
        "_id",
        array(full_hash.bitwiseXOR(char_hash), full_hash.bitwiseXOR(shift_delta)).alias(
            "_both"
        ),
    )
    return pattern_hashes.select("_id", explode("_both"))
