"""Pack document pieces into sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of g tokens. Each piece is placed to minimise
the sum of N(g)^2. This keeps gaps of every size available, so most later pieces fill a sequence
exactly. Pieces are hash-partitioned into groups of bounded size, and each group is packed by a
single task that sees only the piece lengths.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ledgermart.errors import SettingError
from ledgermart.llm.tokenizing import SEQUENCE_TOKENS
from ledgermart.operators.staging import stage, stage_result

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES_PER_GROUP = 2**15

_REPACKING_ROUNDS = 300
_SEQUENCES_PER_REPACKING = 24
_SEQUENCES_PER_GROUP = 2**32


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_lot: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` within that sequence.

    Existing columns with these two names are replaced and all others are preserved. Duplicate rows
    are placed separately. Raises `SettingError` if any `length` is null or outside [1, `capacity`].
    """
    input_df = pieces_df.drop("sequence_id", "offset")

    def assign_sequences() -> DataFrame:
        # Materialise the row IDs so that a retried task assigns rows to the same groups.
        row_id = monotonically_increasing_id().alias("number")
        indexed_df = stage(input_df.select(row_id, "length", struct("*").alias("row")))
        has_valid_length = col("length").between(1, capacity)
        num_pieces, num_valid = indexed_df.agg(
            count("*"), count_if(has_valid_length)
        ).first()
        if num_valid < num_pieces:
            raise SettingError(
                f"{num_pieces - num_valid} pieces lack a length from 1 to {capacity}"
            )
        num_groups = max(1, math.ceil(num_pieces / pieces_per_lot))
        assignments_df = (
            indexed_df.select(
                "number", "length", pmod(xxhash64("number"), num_groups).alias("lot")
            )
            .groupBy("lot")
            .applyInArrow(
                lambda group: _pack_group(group, capacity),
                "number long, sequence_id long, offset long",
            )
        )
        return indexed_df.join(assignments_df, "number").select(
            "row.*", "sequence_id", "offset"
        )

    return stage_result(pieces_df.sparkSession, assign_sequences)


def assemble_sequences(packed_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its `ids` and the ordered `keys` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", col(key).alias("key"), "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["key"].alias("keys"),
        pieces["offset"].alias("offsets"),
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces in order and return their zero-based sequence IDs. Ties go to the tightest fit."""
    open_counts = np.zeros(capacity + 1, np.int32)
    open_sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence_ids = np.empty(len(lengths), np.int64)
    num_sequences = 0
    infeasible_cost = np.iinfo(np.int32).max
    for i, length in enumerate(lengths.tolist()):
        # Change in the sum of squares for each remaining gap; the last entry opens a new sequence.
        increase = 2 * open_counts[: capacity + 1 - length] + 1
        increase[0] = 0
        delta = np.where(
            open_counts[length:] > 0,
            increase - 2 * open_counts[length:] + 1,
            infeasible_cost,
        )
        delta[-1] = increase[-1]
        remaining = int(delta.argmin())
        if remaining + length == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = open_sequences[remaining + length].pop()
            open_counts[remaining + length] -= 1
        if remaining:
            open_sequences[remaining].append(sequence_id)
            open_counts[remaining] += 1
        sequence_ids[i] = sequence_id
    return sequence_ids


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("length", "descending"), ("number", "ascending")])
    lengths = group["length"].to_numpy().astype(np.int64)
    sequence_ids = _pack_and_refine(lengths, capacity)
    order = np.argsort(sequence_ids, kind="stable")
    sequence_ids = sequence_ids[order]
    group_offsets = np.cumsum(lengths[order]) - lengths[order]
    return pa.table(
        {
            "number": group["number"].take(order),
            "sequence_id": group["lot"][0].as_py() * _SEQUENCES_PER_GROUP
            + sequence_ids,
            "offset": group_offsets
            - group_offsets[np.searchsorted(sequence_ids, sequence_ids)],
        }
    )


def _pack_and_refine(lengths_desc: np.ndarray, capacity: int) -> np.ndarray:
    """Pack all pieces, then repack small batches of sequences with the same algorithm.

    Batch sampling favours sequences with large gaps but also includes full ones, whose small pieces
    can fill those gaps. A repacking is accepted if it uses no more sequences and leaves the free
    space at least as concentrated.
    """
    rng = np.random.default_rng(0)
    sequence_ids = pack_sum_of_squares(lengths_desc, capacity)
    for _ in range(_REPACKING_ROUNDS):
        loads = np.bincount(sequence_ids, lengths_desc)
        used_ids = np.flatnonzero(loads)
        gaps = capacity - loads[used_ids]
        if gaps.sum() < capacity:
            break
        weights = np.sqrt(gaps) + np.sqrt(gaps).mean() / 4
        batch_size = min(_SEQUENCES_PER_REPACKING, len(used_ids))
        batch = rng.choice(
            used_ids, batch_size, replace=False, p=weights / weights.sum()
        )
        piece_indices = np.flatnonzero(np.isin(sequence_ids, batch))
        repacked_ids = pack_sum_of_squares(lengths_desc[piece_indices], capacity)
        new_loads = np.bincount(repacked_ids, lengths_desc[piece_indices])
        if (
            len(new_loads) <= batch_size
            and new_loads @ new_loads >= loads[batch] @ loads[batch]
        ):
            sequence_ids[piece_indices] = batch[repacked_ids]
    return sequence_ids
