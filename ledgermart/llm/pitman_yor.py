"""Scores texts with a hierarchical Pitman-Yor bigram model (Teh, 2006).

In Chinese restaurant process terms, each context word is a restaurant, and each of its tables adds
one customer to a shared parent restaurant. The parent's base distribution is uniform over the known
words plus one unknown word. Predictive probabilities are averaged over parallel Gibbs chains.

As in other distributed samplers (Newman et al., 2009), a sweep resamples each bigram's table count
given the counts from the previous sweep. It then resamples the parent's table counts and the
contexts' strength parameter. A singleton bigram always has one table, so only repeated bigrams are
resampled.

Bigrams are partitioned into tiles, and words into the same number of shards. In each sweep, tiles
send per-word table counts to the shards, which reply with each word's totals. Only histograms are
collected to the driver.
"""

from __future__ import annotations

import json
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    from_json,
    lit,
    octet_length,
    sequence,
    try_element_at,
)

from ledgermart.errors import SettingError
from ledgermart.llm.bigram_tiles import (
    Tile,
    build_bigram_messages,
    count_bigrams_by_tile,
    sum_by_group,
    factorize,
)
from ledgermart.llm.identity import with_unique_id
from ledgermart.llm.parcels import (
    MAX_FAN_OUT,
    MESSAGE_FIELDS,
    ShuffleRouter,
    chunks,
    pack,
    send,
    unpack,
)
from ledgermart.llm.seating import sample_strength, sample_table_counts, splitmix64
from ledgermart.llm.text import null_as_empty
from ledgermart.operators.reshape import union_all
from ledgermart.operators.staging import release, stage, stage_result

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_TOKEN = 6
_NO_REPLY = -1
_SHARD_FIELDS = f"{MESSAGE_FIELDS}, number long, value long, words long"
_SUM_COLUMNS = ("label", "n_tokens", "n_known", "base_loss", "loss")

# Fixed-point unit for log probabilities, so that sums are exact and independent of order.
_LOG_UNIT = 2.0**-30


@dataclass(frozen=True)
class SamplerConfig:
    """Model hyperparameters, Gibbs sampling settings and partitioning settings."""

    discount: float = 0.8
    parent_strength: float = 1.0
    chains: int = 3
    sweeps: int = 5
    seed: int = 0
    tokens_per_tile: int = 2**21
    max_fan_out: int = MAX_FAN_OUT

    def keys(self, sweep: int, hashes: np.ndarray) -> np.ndarray:
        """Return a deterministic RNG key for each chain and hash in the given sweep."""
        streams = (self.seed * (self.sweeps + 1) + sweep) * self.chains + np.arange(
            self.chains
        )
        return splitmix64(streams)[:, None] ^ hashes


@dataclass(frozen=True)
class _GlobalState:
    """State shared by all contexts after a sweep. Arrays have shape (chains, 1)."""

    sampler: SamplerConfig
    tokens: int
    known_words: int
    strength: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray

    @classmethod
    def of(
        cls, sampler: SamplerConfig, sweep: int, histograms: list[Counter]
    ) -> _GlobalState:
        """Build the state from one histogram per word statistic, sampling each chain's strength."""
        counts = histograms[0]
        keys = sampler.keys(sweep, np.zeros(1, np.int64))
        chains = zip(histograms[1:], keys)
        strengths = [
            sample_strength(counts, tables, sampler.discount, key)
            for tables, key in chains
        ]
        sums = np.array(
            [[sum(value * n for value, n in hist.items())] for hist in histograms]
        )
        _, customers, tables = np.split(sums[1:], 3)
        return cls(
            sampler,
            sums.item(0),
            counts.total(),
            np.vstack(strengths),
            customers,
            tables,
        )

    def base_weight(self) -> np.ndarray:
        """Return the per-word weight of a new table in the parent restaurant."""
        new_table_weight = (
            self.sampler.parent_strength + self.sampler.discount * self.parent_tables
        )
        return new_table_weight / (self.known_words + 1)

    def weights(self, word_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's new-table weight as a context, and its parent probability."""
        context_tables, customers, tables = np.split(word_stats[2:], 3)
        numerator = customers - self.sampler.discount * tables + self.base_weight()
        parent_probs = numerator / (
            self.sampler.parent_strength + self.parent_customers
        )
        return self.strength + self.sampler.discount * context_tables, parent_probs


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    sampler: SamplerConfig = SamplerConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where `learn_from` is true, and score all rows.

    Tokens are the ASCII-lowercased words plus an end-of-text token; a null text has only that token.
    Returns one row per input row, even for duplicate or null keys, with the key, `n_tokens`,
    `n_known` (in-vocabulary tokens), `train_tokens`, the log10 probabilities `base_score` (add-one
    smoothed unigram baseline) and `score`, and `perplexity`. With an empty training set, every token
    has probability 1. Results are independent of partitioning, tile size and shuffle routing.
    """
    settings = (
        sampler.parent_strength,
        sampler.chains,
        sampler.sweeps,
        sampler.tokens_per_tile,
    )
    if not 0 < sampler.discount < 1 or min(settings) <= 0:
        raise SettingError(
            "The discount must lie in (0, 1) and the other settings above 0"
        )

    text_col = null_as_empty(text).alias("text")
    is_training = learn_from.eqNullSafe(True).cast("long").alias("label")

    def train_and_score() -> DataFrame:
        total_bytes = docs.agg(F.sum(octet_length(text))).first()[0] or 1
        grid_size = math.ceil(
            math.sqrt(total_bytes / _BYTES_PER_TOKEN / sampler.tokens_per_tile)
        )
        tiles = stage(
            count_bigrams_by_tile(
                docs.select(is_training, text_col), grid_size, sampler.max_fan_out
            )
        )
        model, totals = _run_sweeps(tiles, grid_size**2, sampler)
        indexed_docs = with_unique_id(
            docs.select(key, text_col), key
        ).withColumnRenamed("id", "label")
        sums = _score_texts(
            indexed_docs.select("label", "row.text"), grid_size, model, totals
        )
        score = -col("loss") * _LOG_UNIT
        return sums.join(
            indexed_docs.select("label", col("row")[key].alias("key")), "label"
        ).select(
            col("key").alias(key),
            "n_tokens",
            "n_known",
            lit(totals.tokens).cast("long").alias("train_tokens"),
            (-col("base_loss") * _LOG_UNIT).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )

    return stage_result(docs.sparkSession, train_and_score)


def _run_sweeps(
    tiles: DataFrame, shards: int, sampler: SamplerConfig
) -> tuple[DataFrame, _GlobalState]:
    """Run the Gibbs sweeps. Return each tile's `bigrams`, `tables` and `words`, and the final state.

    Word statistics consist of the word's hash, its count and, per chain, its table count as a
    context, its parent customer count and its parent table count.
    """

    def emit_counts(df: DataFrame, reply: bool) -> DataFrame:
        return df.mapInArrow(
            partial(_emit_word_counts, sampler.chains, shards, reply), MESSAGE_FIELDS
        )

    def apply_per_shard(
        shard_fn: Callable[[np.ndarray], pa.Table], *message_dfs: DataFrame
    ) -> DataFrame:
        def process_shard(messages: pa.Table) -> pa.Table:
            return shard_fn(np.hstack(list(chunks(messages["content"]))))

        return stage(
            union_all(message_dfs)
            .groupBy("target")
            .applyInArrow(process_shard, _SHARD_FIELDS)
        )

    all_bigrams = tiles.select("tile", "vocabulary", "bigrams")
    static_counts = apply_per_shard(
        partial(_build_static_word_counts, shards),
        emit_counts(all_bigrams, reply=False),
    )
    singleton_hist = _merge_histograms(static_counts, 1)[0]

    repeated_cols = (
        col(f"repeated_{name}").alias(name) for name in ("vocabulary", "bigrams")
    )
    tile_state = stage(
        tiles.select("tile", *repeated_cols, lit(None).cast("binary").alias("tables"))
    )
    num_stats = 1 + 3 * sampler.chains
    totals = _GlobalState.of(sampler, 0, [singleton_hist] * num_stats)
    for sweep in range(sampler.sweeps + 1):
        is_last = sweep == sampler.sweeps
        static_messages = (
            emit_counts(all_bigrams, reply=True)
            if is_last
            else _select_messages(static_counts)
        )
        sample_parent = partial(_sample_parent_tables, totals, sweep)
        word_stats = apply_per_shard(
            sample_parent, static_messages, emit_counts(tile_state, reply=not is_last)
        )
        totals = _GlobalState.of(
            sampler,
            sweep,
            [
                singleton_hist + hist
                for hist in _merge_histograms(word_stats, num_stats)
            ],
        )
        if not is_last:
            prev_state = tile_state
            tile_state = stage(
                _resample_tiles(
                    tile_state, _select_messages(word_stats), totals, sweep + 1
                )
            )
            release(word_stats, prev_state)

    model_parts = [
        tiles.select("tile", "tokens", "bigrams"),
        tile_state.select("tile", "tables"),
        _select_messages(word_stats).toDF("tile", "words"),
    ]
    model = stage(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), model_parts)
    )
    release(tiles, static_counts, tile_state, word_stats)
    return model, totals


def _emit_word_counts(
    chains: int, shards: int, reply: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each word's per-tile sums to its shard, tagged with the tile ID if `reply` is set.

    Rows holding all bigrams contribute the word counts and the table counts of singleton bigrams.
    Rows holding repeated bigrams contribute their `tables`, initially one per occurrence.
    """
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        tile = Tile.stored(unpack(row["vocabulary"])[0], row["bigrams"])
        (contexts, words), vocab_size = tile.indices(), len(tile.vocabulary)
        if "tables" in row:
            counts = np.zeros_like(tile.counts)
            tables = unpack(row["tables"]) if row["tables"] else [counts + 1] * chains
        else:
            counts = tile.counts
            tables = [tile.counts == 1] * chains
        aggregations = ((words, [counts]), (contexts, tables), (words, tables))
        sums = (
            sum_by_group(group_ids, values, vocab_size)
            for group_ids, values in aggregations
        )
        sender = np.full(vocab_size, row["tile"] if reply else _NO_REPLY)
        yield send(
            tile.vocabulary % shards, np.vstack([tile.vocabulary, *sums, sender])
        )


def _build_static_word_counts(shards: int, tallies: np.ndarray) -> pa.Table:
    """Aggregate the word counts that are constant across sweeps.

    Every statistic of a singleton word is 1, so singletons are only recorded in the histogram.
    """
    word_stats, _ = _sum_by_key(tallies[:-1])
    repeated = word_stats.compress(word_stats[1] > 1, axis=1)
    records = np.vstack([repeated, np.full_like(repeated[0], _NO_REPLY)])
    return _build_shard_result(
        send(repeated[0] % shards, records), [word_stats[1, word_stats[1] == 1]]
    )


def _sample_parent_tables(
    totals: _GlobalState, sweep: int, tallies: np.ndarray
) -> pa.Table:
    """Sample parent table counts for a shard's words and reply to the tiles with word statistics."""
    (word_stats, group_ids), senders, sampler = (
        _sum_by_key(tallies[:-1]),
        tallies[-1],
        totals.sampler,
    )
    customers = word_stats[-sampler.chains :]
    keys = sampler.keys(sweep, word_stats[0])
    weights = np.broadcast_to(totals.base_weight(), keys.shape).reshape(1, -1)
    tables = sample_table_counts(
        customers.ravel(), weights, sampler.discount, keys.reshape(1, -1)
    )
    word_stats = np.vstack([word_stats, tables.reshape(customers.shape)])
    needs_reply = senders != _NO_REPLY
    replies = send(
        senders[needs_reply], word_stats.take(group_ids[needs_reply], axis=1)
    )
    return _build_shard_result(
        replies, word_stats[1:].compress(word_stats[1] > 1, axis=1)
    )


def _resample_tiles(
    tile_state: DataFrame, replies: DataFrame, totals: _GlobalState, sweep: int
) -> DataFrame:
    def resample_tile(row: pa.Table, messages: pa.Table) -> pa.Table:
        sampler = totals.sampler
        tables = np.empty((sampler.chains, 0))
        if len(messages):
            word_stats = _sort_by_vocabulary(messages["content"])
            tile = Tile.stored(word_stats[0], row["bigrams"][0].as_py())
            (contexts, words), (new_table_weights, parent_probs) = (
                tile.indices(),
                totals.weights(word_stats),
            )
            bigram_hashes = (
                splitmix64(tile.vocabulary)[contexts] + tile.vocabulary[words]
            )
            keys = sampler.keys(sweep, bigram_hashes)
            weights = new_table_weights.take(contexts, axis=1) * parent_probs.take(
                words, axis=1
            )
            tables = sample_table_counts(tile.counts, weights, sampler.discount, keys)
        return row.drop_columns("tables").append_column("tables", [[pack(tables)]])

    cogrouped = tile_state.groupBy("tile").cogroup(replies.groupBy("target"))
    return cogrouped.applyInArrow(resample_tile, tile_state.schema)


def _sum_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum records grouped by their first field. Return the sums and each record's group index."""
    keys, group_ids = factorize(records[0])
    return np.vstack([keys, sum_by_group(group_ids, records[1:], len(keys))]), group_ids


def _sort_by_vocabulary(replies: pa.ChunkedArray) -> np.ndarray:
    word_stats = np.hstack(list(chunks(replies)))
    return word_stats.take(np.argsort(word_stats[0], kind="stable"), axis=1)


def _build_shard_result(
    messages: pa.RecordBatch, word_stats: Iterable[np.ndarray]
) -> pa.Table:
    """Combine a shard's outgoing messages with a histogram of each word statistic."""
    histograms = (np.unique(stat, return_counts=True) for stat in word_stats)
    histogram_tables = [
        pa.table(
            {
                "number": np.full_like(values, stat_idx),
                "value": values,
                "words": num_words,
            }
        )
        for stat_idx, (values, num_words) in enumerate(histograms)
    ]
    return pa.concat_tables(
        [pa.table(messages), *histogram_tables], promote_options="default"
    )


def _select_messages(shards: DataFrame) -> DataFrame:
    return shards.select("target", "content").dropna()


def _merge_histograms(shards: DataFrame, num_stats: int) -> list[Counter]:
    """Merge and collect the shard histograms. For N tokens, each has fewer than sqrt(2N) + 1 bins."""
    histograms = [Counter() for _ in range(num_stats)]
    bins = shards.dropna(subset="number").groupBy("number", "value").sum("words")
    for stat_idx, value, num_words in bins.collect():
        histograms[stat_idx][value] = num_words
    return histograms


def _score_texts(
    texts: DataFrame, grid_size: int, model: DataFrame, totals: _GlobalState
) -> DataFrame:
    """Shuffle bigrams to their tiles, salting skewed tiles, and sum the scores per text."""
    num_salts = floor(col("tokens") / totals.sampler.tokens_per_tile)
    salt_counts = dict(model.where(num_salts > 1).select("tile", num_salts).collect())
    salt_count_map = from_json(lit(json.dumps(salt_counts)), "map<string, long>")
    num_replicas = coalesce(
        try_element_at(salt_count_map, col("tile").cast("string")), lit(1)
    )
    targets = sequence("tile", num_replicas * grid_size**2 - 1, lit(grid_size**2))
    replicas = model.withColumn("copy", explode(targets))
    text_router = ShuffleRouter(grid_size**2, totals.sampler.max_fan_out)

    def score_requests(messages: pa.Table, model_parts: pa.Table) -> pa.Table:
        sums = _score_tile(messages["content"], model_parts, totals)
        return pa.table(text_router.send(splitmix64(sums[0]) % grid_size**2, sums))

    def sum_by_text(messages: pa.Table) -> pa.Table:
        sums, _ = _sum_by_key(
            np.hstack([_sum_by_key(chunk)[0] for chunk in chunks(messages["content"])])
        )
        return pa.table(dict(zip(_SUM_COLUMNS, sums)))

    requests = build_bigram_messages(
        texts, grid_size, salt_counts, totals.sampler.max_fan_out
    ).groupBy("target")
    partial_scores = requests.cogroup(replicas.groupBy("copy")).applyInArrow(
        score_requests, MESSAGE_FIELDS
    )
    grouped_scores = text_router.delivered(partial_scores).groupBy("target")
    return grouped_scores.applyInArrow(
        sum_by_text, ", ".join(f"{name} long" for name in _SUM_COLUMNS)
    )


def _score_tile(
    messages: pa.ChunkedArray, model: pa.Table, totals: _GlobalState
) -> np.ndarray:
    """Compute `_SUM_COLUMNS` for each text over its bigrams in one tile."""
    bigrams, packed_tables = (
        model[name].drop_null()[0].as_py() for name in ("bigrams", "tables")
    )
    word_stats = _sort_by_vocabulary(model["words"].drop_null())
    tile = Tile.stored(word_stats[0], bigrams)
    counts = word_stats[1]
    new_table_weights, parent_probs = totals.weights(word_stats)
    # Append a zero column for unseen bigrams, which `get_indexer` maps to -1.
    customers = np.append(tile.counts, 0)
    tables = np.tile(np.sign(customers), (totals.sampler.chains, 1))
    tables[:, customers > 1] = unpack(packed_tables)
    base_loss = _log_loss((counts + 1) / (totals.tokens + totals.known_words + 1))
    vocabulary = pd.Index(tile.vocabulary)
    cells = pd.Index(tile.cells)

    sums = [np.empty((len(_SUM_COLUMNS), 0), np.int64)]
    for contexts, words, labels, occurrences in chunks(messages):
        context_idx = vocabulary.get_indexer(contexts)
        word_idx = vocabulary.get_indexer(words)
        bigram_idx = cells.get_indexer(context_idx * len(vocabulary) + word_idx)
        numerator = customers[bigram_idx] - totals.sampler.discount * tables.take(
            bigram_idx, axis=1
        )
        numerator += new_table_weights.take(context_idx, axis=1) * parent_probs.take(
            word_idx, axis=1
        )
        loss = _log_loss(
            (numerator / (totals.strength + counts[context_idx])).mean(axis=0)
        )
        per_token = (1, counts[word_idx] > 0, base_loss[word_idx], loss)
        sums.append(
            _sum_by_key(
                np.stack([labels, *(occurrences * value for value in per_token)])
            )[0]
        )
    return _sum_by_key(np.hstack(sums))[0]


def _log_loss(probability: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probability) / _LOG_UNIT).astype(np.int64)
