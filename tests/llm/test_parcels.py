"""Tests for record serialization and for direct and relayed shuffle routing."""

import numpy as np
import pytest

from ledgermart.llm.parcels import MESSAGE_FIELDS, ShuffleRouter, pack, unpack


@pytest.mark.parametrize("hashes", [0, 1, 2])
@pytest.mark.parametrize(
    "matrix", [[[-(2**63), 2**63 - 1, 0], [-1, 256, 2**40]], [[], []]]
)
def test_pack_unpack_round_trip(matrix, hashes):
    assert unpack(pack(matrix, hashes)).tolist() == matrix


@pytest.mark.parametrize(("max_fan_out", "parcels_per_task"), [(400, 400), (399, 20)])
def test_routes_each_record_to_its_target_exactly_once(
    spark, max_fan_out, parcels_per_task
):
    router = ShuffleRouter(400, max_fan_out)
    num_tasks = 4
    num_records = 8_000

    def route_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield router.send(ids % 400, np.stack([ids, -ids]))

    messages_df = spark.range(num_records, numPartitions=num_tasks).mapInArrow(
        route_batches, MESSAGE_FIELDS
    )
    assert messages_df.count() == num_tasks * parcels_per_task
    received = [
        (*record, target)
        for target, payload in router.delivered(messages_df).collect()
        for record in unpack(payload).T.tolist()
    ]
    assert sorted(received) == [(i, -i, i % 400) for i in range(num_records)]
