"""Tests that multi-index hashing returns the same results as brute-force Hamming search."""

import random

import numpy as np
import pytest

from ledgermart.llm import queries
from ledgermart.llm.hamming_search import MultiIndex, find_nearest_neighbours, sign_code
from tests.compare import assert_matches_reference
from tests.llm.samples import table, with_conflicting_columns

SCHEMA = "vec_id long, code array<long>"


@pytest.mark.parametrize(("size", "words"), [(1, 1), (7, 1), (3_000, 1), (500, 3)])
def test_multi_index_matches_brute_force(size, words):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 2**64, (size, words), np.uint64)
    codes[::2] &= np.uint64(0x0101_0101_0101_0101)
    index = MultiIndex(codes)
    for query in [*codes[:20], ~codes[0]]:
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        expected = np.argsort(distances, kind="stable")[:10]
        indices, actual_distances = index.nearest(query, 10)
        assert (indices.tolist(), actual_distances.tolist()) == (
            expected.tolist(),
            distances[expected].tolist(),
        )


def test_search_across_blocks_handles_duplicates_ties_and_nulls(spark):
    rng = random.Random(0)
    rows = [(key, [rng.getrandbits(9) if key % 3 else 0]) for key in range(300)]
    rows += [(300, []), (301, [5, 1])]
    edge_case_rows = [rows[1], (None, [0]), (302, None)]
    query_rows = [*rows[:4], *rows[-2:]]
    neighbours_df = find_nearest_neighbours(
        table(spark, query_rows + edge_case_rows, SCHEMA),
        with_conflicting_columns(table(spark, rows + edge_case_rows, SCHEMA)),
        k=4,
        codes_per_block=50,
        queries_per_block=2,
    )

    def code_to_int(code):
        return sum(word << 64 * i for i, word in enumerate(code))

    def find_expected_neighbours(code):
        return sorted(
            ((code_to_int(code) ^ code_to_int(other)).bit_count(), key)
            for key, other in rows
        )[:4]

    assert sorted(neighbours_df.collect()) == [
        (query_id, rank, key, distance)
        for query_id, code in query_rows
        for rank, (distance, key) in enumerate(find_expected_neighbours(code), 1)
    ]


def test_handles_single_row_and_empty_inputs(spark):
    single_df = table(spark, [(1, [-1])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert find_nearest_neighbours(single_df, single_df).collect() == [(1, 1, 1, 0)]
    assert (
        find_nearest_neighbours(single_df, empty_df).count()
        == find_nearest_neighbours(empty_df, single_df).count()
        == 0
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [[0.5, 0.0, None, float("nan"), 2.0], [-1.0] * 63 + [1.0] * 2, [], None]
    vectors_df = table(spark, list(enumerate(vectors)), "id int, vector array<float>")
    codes = sorted(vectors_df.select("id", sign_code("vector")).collect())
    assert [code for _, code in codes] == [[17], [-(2**63), 1], [], None]


def test_nearest_embeddings_query_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    neighbours_df = queries.nearest_embeddings(spark, str(data_dir))
    assert assert_matches_reference(neighbours_df, "nearest_embeddings", data_dir) > 0
