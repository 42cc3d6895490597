"""Test the general-purpose operators against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgermart.operators.components import connected_components
from ledgermart.operators.cooccurrence import find_frequent_pairs
from ledgermart.operators.cubes import cube_distinct_counts
from ledgermart.operators.edits import find_one_edit_pairs
from ledgermart.operators.numbering import (
    build_rank_index,
    with_rank,
    with_running_offset,
)
from ledgermart.operators.quantiles import compute_exact_quantiles
from ledgermart.operators.staging import release, scratch_scope, stage
from ledgermart.parallel import run_concurrently
from tests.compare import assert_same_rows


def test_rank_handles_negative_and_sparse_ids(spark):
    ids = [-(2**63), 2**63 - 1, 2**40, *random.Random(0).sample(range(-300, 300), 400)]
    df = spark.createDataFrame([(value,) for value in ids], "id bigint").repartition(5)
    ranked_df = with_rank(df.where("id != 1"), build_rank_index(df, "id"), "id", "rank")
    expected = [
        (value, rank) for rank, value in enumerate(sorted(ids), start=1) if value != 1
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_running_offset_accumulates_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted((f"file {i}", i % 7) for i in range(200))
    df = spark.createDataFrame(rows, "name string, size bigint").repartition(3)
    offsets = accumulate((size for _, size in rows), initial=0)
    assert_same_rows(
        with_running_offset(df, ["name"], col("size"), "offset").collect(),
        [(*row, offset) for row, offset in zip(rows, offsets)],
    )


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": [5.0],
        "four": [0.0, 10.0, 20.0, 100.0],
        "ties": [0.0] * 40 + [3.0] * 9,
        "one bin": 1e6 + rng.integers(0, 100, 50) / 100,
        None: np.round(rng.normal(0, 1e4, 1001) ** 3, 2),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, ("four", None)], "name string, value double")
    fractions = {"least": 0, "lower": 0.25, "median": 0.5, "upper": 0.75, "most": 1}
    assert_same_rows(
        compute_exact_quantiles(df, "value", fractions, by=["name"]).collect(),
        [
            (name, *np.quantile(values, list(fractions.values())))
            for name, values in groups.items()
        ],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(200)),
        *((1000, node) for node in range(1001, 1100)),
        *((rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(80)),
        (5000, 5000),
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect():
        actual[component].add(node)
    expected = {
        frozenset(nodes) for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(shorter) + 1)
        )

    long_text = "".join(random.Random(0).choices("ab ", k=5000))
    texts = {
        "".join(chars) for size in range(1, 5) for chars in product("aé🎁", repeat=size)
    }
    texts |= {
        long_text,
        long_text + "a",
        "x" + long_text[1:],
        long_text[:2500] + long_text[2501:],
        long_text[:-2] + "xx",
    }
    df = spark.createDataFrame([(text,) for text in texts], ["text"])
    assert_same_rows(
        find_one_edit_pairs(df, "text").collect(),
        [pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)],
    )


@pytest.mark.parametrize(
    "min_baskets, tile_items, oversized_items",
    [(5, 100, 100), (5, 4, 100), (5, 4, 20), (3, 7, 1), (1, 4, 20)],
)
def test_frequent_pairs_are_exact_across_basket_size_thresholds(
    spark, min_baskets, tile_items, oversized_items
):
    rng = random.Random(0)
    sizes = [60, 45, 45, 40, 30, 25, 25, 21, *(rng.randint(1, 12) for _ in range(40))]
    baskets = [sorted(rng.sample([f"p{n}" for n in range(60)], size)) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket]
    basket_items_df = stage(spark.createDataFrame(rows, ["basket", "item"]))
    assert_same_rows(
        find_frequent_pairs(
            basket_items_df, min_baskets, tile_items, oversized_items
        ).collect(),
        [
            (a, b, n, support[a], support[b])
            for (a, b), n in pair_support.items()
            if n >= min_baskets
        ],
    )


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(stage(spark.range(3)))
    with scratch_scope(spark):
        (inner_paths,) = run_concurrently(
            spark, lambda: get_input_paths(stage(spark.range(3)))
        )
        assert all(path.exists() for path in inner_paths)
    assert all(path.exists() for path in outer_paths)
    assert not any(path.exists() for path in inner_paths)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cube_distinct_counts_with_seventy_categories(spark):
    rng = random.Random(0)
    categories = [f"kind {i}" for i in range(70)]
    rows = [
        (rng.randrange(40), rng.choice("ab"), rng.choice(categories))
        for _ in range(900)
    ]
    buyers_by_cell = defaultdict(set)
    for buyer, shop, category in rows:
        for grouping_id, cell in enumerate(product([shop, None], [category, None])):
            buyers_by_cell[(grouping_id, *cell)].add(buyer)
    sales_df = spark.createDataFrame(rows, ["buyer", "shop", "kind"])
    counts_df = cube_distinct_counts(
        sales_df, ["shop", "kind"], categories, "buyer", "buyers"
    )
    assert_same_rows(
        counts_df.collect(),
        [(*cell, len(buyers)) for cell, buyers in buyers_by_cell.items()],
    )


def test_release_accepts_only_staged_dataframes(spark):
    staged_df = stage(spark.range(3))
    staged_path = Path(staged_df.inputFiles()[0].removeprefix("file:"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(staged_path)))
    assert staged_path.exists()
    release(staged_df)
    assert not staged_path.exists()
