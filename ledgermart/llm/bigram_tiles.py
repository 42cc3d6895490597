"""A sparse bigram matrix, partitioned into a square grid of tiles that each fit in one task.

A bigram's context determines its tile row and its word the tile column. Even the most frequent
word is therefore spread across a whole row or column, and no word appears in more tiles than that.
Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgermart.llm.batches import split_text_batches
from ledgermart.llm.parcels import MESSAGE_FIELDS, ShuffleRouter, chunks, pack, unpack
from ledgermart.llm.seating import splitmix64

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 2**23
_TILE_FIELDS = (
    "tile long, tokens long, vocabulary binary, bigrams binary, "
    "repeated_vocabulary binary, repeated_bigrams binary"
)


@dataclass(frozen=True)
class Tile:
    """Distinct bigram counts, sorted by cell (context index * vocabulary size + word index)."""

    vocabulary: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Tile:
        """Build a tile, summing the counts of duplicate bigrams."""
        vocabulary, codes = factorize(np.concatenate([contexts, words]))
        cells = codes[: len(words)] * len(vocabulary) + codes[len(words) :]
        unique_cells, groups = np.unique(cells, return_inverse=True)
        return cls(
            vocabulary,
            unique_cells,
            sum_by_group(groups, [counts], len(unique_cells))[0],
        )

    @classmethod
    def stored(cls, vocabulary: np.ndarray, bigrams: bytes) -> Tile:
        """Rebuild a tile from its vocabulary and the bigrams serialised by `packed`."""
        deltas, counts = unpack(bigrams)
        return cls(vocabulary, np.cumsum(deltas), counts)

    def packed(self) -> tuple[bytes, bytes]:
        """Serialise the vocabulary and bigrams for storage in binary columns."""
        return pack([self.vocabulary]), pack(
            [np.diff(self.cells, prepend=0), self.counts]
        )

    def where(self, mask: np.ndarray) -> Tile:
        """Filter the bigrams by `mask`, keeping the same vocabulary."""
        return Tile(self.vocabulary, self.cells[mask], self.counts[mask])

    def indices(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each bigram's context and word."""
        return np.divmod(self.cells, max(1, len(self.vocabulary)))

    def entries(self) -> np.ndarray:
        """Return the contexts, words and counts in the format `of` accepts."""
        return np.stack(
            [*(self.vocabulary[codes] for codes in self.indices()), self.counts]
        )


def build_bigram_messages(
    texts: DataFrame, grid_size: int, salt_counts: Mapping[int, int], max_fan_out: int
) -> DataFrame:
    """Build (context, word, label, count) shuffle messages from `text` and an integer `label`.

    Each message targets a tile. Tiles in `salt_counts` are salted by label across the given number
    of targets, whose IDs are `grid_size**2` apart.
    """
    router = ShuffleRouter(grid_size**2, max_fan_out, hashes=2)

    def route_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_salts = np.ones(grid_size**2, np.int32)
        num_salts[list(salt_counts)] = list(salt_counts.values())
        for block in split_text_batches(batches, _BLOCK_BYTES):
            bigrams = _distinct_bigrams(block["text"], block["label"].to_numpy())
            targets = bigrams[0] % grid_size * grid_size + bigrams[1] % grid_size
            skewed = np.flatnonzero(num_salts[targets] > 1)
            targets[skewed] += (
                splitmix64(bigrams[2, skewed])
                % num_salts[targets[skewed]]
                * grid_size**2
            )
            yield router.send(targets, bigrams)

    return router.delivered(texts.mapInArrow(route_bigrams, MESSAGE_FIELDS))


def count_bigrams_by_tile(
    texts: DataFrame, grid_size: int, max_fan_out: int
) -> DataFrame:
    """Count the bigrams in texts labelled 1. Texts labelled 0 add words but no bigram counts.

    Returns one row per tile: the `tokens` count across both labels, the sorted `vocabulary` and
    the `bigrams`. The `repeated_*` columns cover only the bigrams counted more than once.
    """

    def aggregate_tile(
        key: tuple, messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials, num_tokens = [], 0
        payloads = (payload for batch in messages for payload in batch["content"])
        for contexts, words, labels, counts in chunks(payloads):
            # Compact as we go, so only a few chunks stay in memory even for a hot bigram.
            if len(partials) > 2:
                partials = [Tile.of(*np.hstack(partials)).entries()]
            partials.append(np.stack([contexts, words, labels * counts]))
            num_tokens += counts.sum()
        tile = Tile.of(*np.hstack(partials))
        repeated = Tile.of(*tile.where(tile.counts > 1).entries())
        row = (
            key[0].as_py(),
            num_tokens,
            *tile.where(tile.counts > 0).packed(),
            *repeated.packed(),
        )
        column_names = [field.split()[0] for field in _TILE_FIELDS.split(",")]
        yield pa.record_batch([[value] for value in row], column_names)

    by_tile = build_bigram_messages(texts, grid_size, {}, max_fan_out).groupBy("target")
    return by_tile.applyInArrow(aggregate_tile, _TILE_FIELDS)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    uniques, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, ranks[encoded.indices.to_numpy()]


def sum_by_group(
    groups: np.ndarray, rows: Iterable[np.ndarray], num_groups: int
) -> np.ndarray:
    """Sum each row of integers by group, using exact integer arithmetic."""
    rows = list(rows)
    sums = np.zeros((len(rows), num_groups), np.int64)
    for row_sums, row in zip(sums, rows):
        np.add.at(row_sums, groups, row.astype(np.int64, copy=False))
    return sums


def _distinct_bigrams(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Count bigrams per label, using the empty string as each text's start and end token."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pa.concat_arrays(
        [pa.array([""], texts.type), tokens.flatten()]
    ).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64).view(
        np.int64
    )
    codes = encoded.indices.to_numpy()[1:]
    sizes = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[codes > 0], minlength=len(texts)
    )
    words = np.insert(codes[codes > 0], np.cumsum(sizes), 0)

    unique_labels, label_codes = np.unique(labels, return_inverse=True)
    shape = (len(hashes), len(hashes), len(unique_labels))
    keys = np.ravel_multi_index(
        (np.roll(words, 1), words, np.repeat(label_codes, sizes + 1)), shape
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    context_idx, word_idx, label_idx = np.unravel_index(unique_keys, shape)
    return np.stack(
        [hashes[context_idx], hashes[word_idx], unique_labels[label_idx], counts]
    )
