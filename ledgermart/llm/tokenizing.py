"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgermart import files
from ledgermart.errors import SettingError
from ledgermart.llm.batches import concat_ranges, split_text_batches
from ledgermart.llm.text import null_as_empty

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BLOCK_BYTES = 2**21
_WORD_CACHE_SIZE = 2**18
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = "piece int, start long, length long, ids binary"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: key, 0-based `piece`, `start`, `length`, little-endian uint32 `ids`.

    `end_id` is appended to every document, so null or empty text yields one token. Documents longer
    than `capacity` are split, with the remainder in the first piece. Duplicate rows each produce
    their own pieces. Special token strings in the input are encoded as ordinary text.

    `tokenizer_file` is a `tokenizers` JSON file, defaulting to the byte-level one in TOKENIZER_DIR.
    It does not need to be available on the executors.
    """
    if capacity < 1:
        raise SettingError("A sequence must hold at least one token")
    spark = docs.sparkSession
    tokenizer_json = json.dumps(
        files.read_json(spark, tokenizer_file or _default_tokenizer_path())
    )
    # The broadcast is loaded once per worker process, and its size scales with the vocabulary.
    tokenizer = spark.sparkContext.broadcast(Tokenizer.from_str(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for block in split_text_batches(batches, _BLOCK_BYTES):
            encoder = encoder or CachingEncoder(tokenizer.value)
            ids, lengths = encoder.encode(block["text"])
            doc_indices, pieces = _split_into_pieces(
                np.insert(ids, np.cumsum(lengths), end_id), lengths + 1, capacity
            )
            yield pa.record_batch({key: block.column(0).take(doc_indices), **pieces})

    schema = StructType([docs.schema[key], *StructType.fromDDL(_PIECE_FIELDS)])
    return docs.select(key, null_as_empty(text).alias("text")).mapInArrow(
        tokenize_partition, schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level tokenizer never merges a word with the text before its leading space, or with a
    trailing period or comma. Texts are split at those boundaries and each distinct word is encoded
    once. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._splits_at_words = (
            self._tokenizer.normalizer is None
            and type(pre_tokenizer).__name__ == "ByteLevel"
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._words = pa.array([], pa.large_string())
        self._ids = self._tokenized(self._words)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._splits_at_words:
            encoded = self._tokenized(texts)
            return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()
        words, text_offsets = _split_at_words(texts)
        dict_array = words.dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[text_offsets]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct `words` and move them to the front of the LRU cache."""
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        has_space_prefix = pc.match_substring_regex(
            words, r"^ [\pL\pN\pP\pS]"
        ).to_numpy(False)
        prefixed, unprefixed = (
            np.flatnonzero((cache_indices < 0) & mask)
            for mask in (has_space_prefix, ~has_space_prefix)
        )
        misses = np.concatenate([prefixed, unprefixed])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._tokenized_jointly(words.take(prefixed)),
            self._tokenized(words.take(unprefixed)),
        ]
        ids = pa.concat_arrays([self._ids, *new_ids]).take(cache_indices)
        retained_indices = np.flatnonzero(positions < 0)[:_WORD_CACHE_SIZE]
        self._words = pa.concat_arrays([words, self._words.take(retained_indices)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained_indices)])
        return ids

    def _tokenized_jointly(self, words: pa.Array) -> pa.Array:
        """Tokenize space-prefixed words in concatenated groups, halving the tokenizer's work."""
        word_list = words.to_pylist()
        starts = range(0, len(word_list), _WORDS_PER_TEXT)
        texts = [
            "".join(word_list[start : start + _WORDS_PER_TEXT]) for start in starts
        ]
        ids = self._tokenized(pa.array(texts, pa.large_string())).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        word_ends = np.cumsum(np.append(0, pc.binary_length(words)))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, word_ends, "right"), ids
        )

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingError(
            "Name a tokenizer file, or set TOKENIZER_DIR to a folder that has one"
        )
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _split_at_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts (zero-copy) before a word's leading space and its trailing period or comma.

    Also return the index of each text's first segment, followed by the total segment count.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    spaces = np.flatnonzero(text_bytes[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_SPACE_LEAD_BYTE[text_bytes[spaces + 1]]
    before_punctuation = np.flatnonzero(
        (text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))
    )
    is_boundary[before_punctuation + 1] = _IS_LETTER[text_bytes[before_punctuation]]
    is_boundary[bounds - bounds[0]] = True
    split_offsets = np.flatnonzero(is_boundary) + bounds[0]
    segments = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data
    )
    return segments, np.searchsorted(split_offsets, bounds)


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split token ids into pieces, returning each piece's document index and the output columns."""
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    offsets = np.concatenate([[0], np.cumsum(end - start)]) * _TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(_TOKEN_ID_DTYPE, copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    return doc_indices, {**columns, "ids": packed_ids}
