"""Tests that metadata-based sharding balances shard sizes and assigns each row exactly once."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length

from ledgermart.errors import SettingError
from ledgermart.llm.sharding import category, shard_documents, write_shards
from tests.llm.samples import (
    ODD_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def group_by_shard(assignments_df):
    shards = defaultdict(list)
    for row in sorted(assignments_df.collect(), key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_splits_each_node_at_weighted_median_of_widest_dimension(spark):
    # The first split is on x. The left child is then widest in y, and the right child in x.
    points = [
        (0, 0, 1),
        (1, 9, 1),
        (2, 1, 1),
        (3, 8, 1),
        (20, 5, 2),
        (60, 4, 1),
        (99, 6, 1),
    ]
    rows = [
        (i, str(i) * (100 * weight - 16), x, y)
        for i, (x, y, weight) in enumerate(points)
    ]
    docs = table(spark, rows, "doc_id long, text string, x int, y int")
    shards = group_by_shard(
        shard_documents(docs, [col("x"), col("y")], target_bytes=200)
    )
    assert [[row.doc_id for row in shards[i]] for i in range(4)] == [
        [0, 2],
        [1, 3],
        [4],
        [5, 6],
    ]


def test_shard_sizes_are_balanced_despite_duplicate_text_skew(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *ODD_TEXTS,
        *(generate_prose(rng.randint(5, 30), seed) for seed in range(2_000)),
    ]
    texts += texts[:200] + [generate_prose(18, -1)] * 1_100
    docs = with_conflicting_columns(documents(spark, texts))
    assignments_df = shard_documents(
        docs, [category("source"), length("text")], shards=7
    )
    shards = group_by_shard(assignments_df)
    sizes = [sum(row.size for row in shards[i]) for i in range(7)]
    assert max(sizes) < 1.06 * min(sizes)

    rows = sorted(row for rows in shards.values() for row in rows)
    encoded_texts = [(text or "").encode() for text in texts]
    assert [row[:3] for row in rows] == [
        (key, len(data) + 16, zlib.crc32(data))
        for key, data in enumerate(encoded_texts)
    ]
    assert [row.shard for row in rows[:200]] == [
        row.shard for row in rows[-1_300:-1_100]
    ]

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert sorted(written_df.collect()) == [
        (row.doc_id, texts[row.doc_id], row.shard) for row in rows
    ]


def test_duplicates_at_median_are_colocated_and_shards_stay_balanced(spark):
    rows = [(i, f"{i:04}", i) for i in range(400)]
    rows += [(400 + i, "same", 200) for i in range(100)]
    docs = table(spark, rows, "doc_id long, text string, x int")
    shards = group_by_shard(shard_documents(docs, [col("x")], shards=2)).values()
    assert [len(rows) for rows in shards] == [250, 250]
    assert sorted(sum(row.doc_id >= 400 for row in rows) for rows in shards) == [0, 100]


def test_handles_duplicate_rows_null_keys_and_oversized_text(spark):
    docs = documents(spark, ["a", "a", None, "x" * 500_000], ids=[1, 1, None, 2])
    shards = group_by_shard(shard_documents(docs, [category("lang")], shards=2))
    assert set(shards) <= {0, 1} and sum(map(len, shards.values())) == 4


def test_handles_empty_input_and_requires_shard_count_or_target_size(spark):
    assert (
        shard_documents(documents(spark, []), [category("lang")], shards=2).count() == 0
    )
    with pytest.raises(SettingError):
        shard_documents(documents(spark, []), [category("lang")])
