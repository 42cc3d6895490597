"""Tests for SimHash fingerprints, Golay blocking keys and near-duplicate groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, explode, lit, xxhash64

from ledgermart.errors import SettingError
from ledgermart.llm import golay, simhash
from tests.llm.samples import (
    ODD_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def plain_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_each_word_has_one_or_six_nearby_codewords(spark):
    # The words below 2^11 cover every syndrome exactly once.
    sizes_df = spark.range(2**11).select(
        F.size(golay.nearby_codewords(col("id"))).alias("size")
    )
    assert dict(sizes_df.groupBy("size").count().collect()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }


def test_fingerprints_within_two_bits_share_a_blocking_key(spark):
    flip_masks = [
        (to_signed_int64(1 << a | 1 << b),) for a in range(64) for b in range(a + 1)
    ]
    fingerprint = xxhash64("flips", col("trial"))
    trials_df = table(spark, flip_masks, "flips long").withColumn(
        "trial", explode(lit([*range(30)]))
    )
    keys = (
        simhash.blocking_keys(bits)
        for bits in (fingerprint, fingerprint.bitwiseXOR(col("flips")))
    )
    assert trials_df.where(~arrays_overlap(*keys)).count() == 0


@pytest.mark.parametrize(("distance", "crowded"), [(2, 10_000), (2, 3), (1, 1)])
def test_edges_yield_same_connected_components_as_brute_force(spark, distance, crowded):
    rng = random.Random(1)
    bit_masks = [1 << bit for bit in range(0, 64, 3)]
    fingerprints = {
        to_signed_int64(centre ^ sum(rng.sample(bit_masks, rng.randint(1, 4))))
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(70)
    }
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, crowded
    ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= distance
    ]
    assert reference_edges and all(
        hamming_distance(*edge) <= distance for edge in edges
    )
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, reference_edges)


def test_near_duplicate_groups_match_brute_force(spark):
    long_text = generate_prose(6_000, 0)
    variants = [
        f"{long_text} {generate_prose(size, size)}" for size in (1, 2, 5, 20, 3_000)
    ]
    texts = [
        *variants,
        long_text,
        long_text.upper(),
        *ODD_TEXTS,
        *(generate_prose(50, seed % 4) for seed in range(9)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    expected = compute_reference_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    assert len(set(expected.values())) < len(set(fingerprints))
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert sorted(groups_df.collect()) == [
        (key, fingerprints[key], expected[key]) for key in expected
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        generate_prose(50, 1),
        generate_prose(50, 1),
        generate_prose(50, 1),
        generate_prose(50, 2),
        None,
        "",
        generate_prose(50, 3),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[9, 4, 4, 5, 6, 7, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        4,
        5,
        6,
        None,
    ]


def test_deduplicates_by_text_with_duplicate_and_null_keys(spark):
    rows = [(4, 1), (4, 2), (1, 2), (None, 3), (None, 4), (None, 1), (7, 5), (7, 6)]
    docs = documents(
        spark,
        [generate_prose(50, seed) for _, seed in rows],
        ids=[key for key, _ in rows],
    )
    actual = simhash.drop_near_duplicates(docs).select("doc_id", "text").collect()
    expected = [(4, 1), (1, 2), (None, 3), (None, 4), (7, 5), (7, 6)]
    assert Counter(actual) == Counter(
        (key, generate_prose(50, seed)) for key, seed in expected
    )


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(SettingError):
        simhash.build_fingerprint_edges(
            table(spark, [], "fingerprint long"), max_distance=3
        )
