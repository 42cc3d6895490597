"""Tests that tokenization matches the reference tokenizer and sequence packing is lossless."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermart.errors import SettingError
from ledgermart.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from ledgermart.llm.tokenizing import CachingEncoder, tokenize_documents
from tests.llm.samples import (
    ODD_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000.,'!7aZé漢😀\u0301—"]
FRAGMENTS += ["  ", "'s", " the", "<|endoftext|>"]


def load(filename="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return CachingEncoder(load(request.param)), load(request.param)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, sizes = encoder.encode(pa.array(["sliced off", *texts]).slice(1))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(
            count**2
            for bin_load, count in Counter(loads.values()).items()
            if bin_load < 12
        )

    loads = Counter()
    for length, bin_id in zip(lengths, pack_sum_of_squares(np.array(lengths), 12)):
        candidates = {i: loads + Counter({i: length}) for i in range(len(loads) + 1)}
        feasible_costs = [
            sum_of_squares(new_loads)
            for i, new_loads in candidates.items()
            if new_loads[i] <= 12
        ]
        loads = candidates[bin_id]
        assert loads[bin_id] <= 12 and sum_of_squares(loads) == min(feasible_costs)


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [*ODD_TEXTS, " a" * 63, " a" * 64, " a" * 127, generate_prose(20_000, 0)]
    texts += [generate_prose(size, size) for size in range(1, 60)]
    pieces_df = tokenize_documents(
        with_conflicting_columns(documents(spark, texts)), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pieces_per_lot=300)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    restored_ids = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        sequence = sequences[row.sequence_id]
        assert sequence["keys"][sequence.offsets.index(row.offset)] == row.doc_id
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        ids = np.frombuffer(sequence.ids, "<u4")
        restored_ids[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected_encodings = load().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored_ids == [[*encoding.ids, 0] for encoding in expected_encodings]
    sizes = [len(row.ids) // 4 for row in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == sum(map(len, restored_ids))


def test_packs_duplicate_rows_efficiently_and_preserves_columns(spark):
    rng = random.Random(0)
    lengths = [min(2048, round(rng.lognormvariate(6.2, 0.9))) for _ in range(2_000)] * 3
    rows = [(length, "n", "o") for length in lengths]
    packed_df = pack_pieces(
        table(spark, rows, "length long, number string, offset string")
    )
    assert packed_df.columns == ["length", "number", "sequence_id", "offset"]
    positions = {(row.sequence_id, row.offset) for row in packed_df.collect()}
    assert len(positions) == len(lengths)
    assert (
        len({sequence_id for sequence_id, _ in positions}) < 1.002 * sum(lengths) / 2048
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_documents(documents(spark, []))).count() == 0
    with pytest.raises(SettingError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (5,), (None,), (2049,)], "length long"))
