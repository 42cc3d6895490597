"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgermart.streaming import jobs, queries
from ledgermart.streaming.sources import stream_table
from tests.compare import assert_matches_reference
from tests.samples import (
    add_file,
    write_data_folder,
    make_delivery,
    make_line,
    assign_row_ids,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_line_routing": "delivered_lines",
    "stream_deduplication": "invoice_lines",
    "stream_same_day_cancellations": "invoice_lines",
    "stream_daily_sales": "delivered_lines",
    "stream_quality_monitor": "delivered_lines",
}


def delete_last_commit(store_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = store_dir / "progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.mark.parametrize("name, table", SOURCE_TABLE_BY_QUERY.items())
def test_stream_matches_reference_after_out_of_order_data_restarts_and_replays(
    spark, messy_dir, tmp_path, name, table
):
    rows = pq.read_table(f"{messy_dir}/{table}.parquet").to_pylist()
    random.Random(name).shuffle(rows)
    data_dir = write_data_folder(tmp_path / "data")
    store_dir = tmp_path / "store"
    query = getattr(queries, name)
    for part in range(2):
        add_file(data_dir, table, rows[part::3])
        query(spark, data_dir, store_dir)
    delete_last_commit(store_dir)
    add_file(data_dir, table, rows[2::3])
    assert_matches_reference(query(spark, data_dir, store_dir), name, messy_dir)


def test_running_stream_inserts_retracts_and_restores_cancellation(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data")
    sink = jobs.build_cancellation_sink(
        stream_table(spark, data_dir, "invoice_lines"), tmp_path / "store"
    )
    arrivals = [
        (make_line(), []),
        (make_line(invoice="C1", quantity=-2), [1]),
        (make_line(), [1]),
        (make_line(invoice="2"), []),
        (make_line(invoice="C2", quantity=-2), [2]),
    ]
    stream = sink.start(every="100 milliseconds")
    try:
        for line, expected_pair_counts in arrivals:
            add_file(data_dir, "invoice_lines", assign_row_ids([line]))
            stream.processAllAvailable()
            assert [
                row.pair_count for row in sink.read().collect()
            ] == expected_pair_counts
    finally:
        stream.stop()


def test_line_routing_partitions_output_by_destination(spark, tmp_path):
    lines = [
        make_line(),
        make_line(quantity=-1),
        make_line(stock_code="POST"),
        make_line(rnd=True),
    ]
    data_dir = write_data_folder(
        tmp_path / "data", delivered_lines=make_delivery(1, lines)
    )
    queries.stream_line_routing(spark, data_dir, tmp_path)
    partitions = {
        path.name.split("=")[1] for path in (tmp_path / "table").glob("destination=*")
    }
    assert partitions == {"sales", "returns", "service", "quarantine"}


def test_single_file_table_can_be_streamed(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_reference(
        queries.stream_daily_sales(spark, data_dir), "stream_daily_sales", data_dir
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
