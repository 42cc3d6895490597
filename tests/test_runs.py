"""End-to-end job tests using the Python and command-line entry points."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from ledgermart.catalog import all_queries
from ledgermart.cli import main
from ledgermart.marts.star import MART_NAMES
from ledgermart.plans import queries
from ledgermart.quality.bundle import QA_TABLES
from ledgermart.sinks.parquet import save
from tests.samples import write_data_folder, make_line, make_worked_example_lines

SUMMARY_PATH = "reports/run_summary.json"
REFERENCE_QUERY_BY_TABLE = {
    "retail_audited_lines": "audited_lines",
    "rnd_filtered_rows": "quarantine_split",
}
PUBLISHED_TABLES = [
    *(("processed", name) for name in MART_NAMES),
    *(("qa", name) for name in QA_TABLES),
]


def test_missing_source_exits_with_1_and_logs_searched_paths(
    spark, empty_dir, tmp_path, caplog
):
    source_paths = [str(tmp_path / "here"), str(tmp_path / "there")]
    args = [
        "run",
        "--data",
        empty_dir,
        "--output",
        str(tmp_path),
        "--workbooks",
        *source_paths,
    ]
    assert main(args, spark) == 1
    assert ", ".join(source_paths) in caplog.text


def test_failed_run_does_not_leave_stale_success_summary(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", [make_line(customer_id=1.5)])
    (tmp_path / "reports").mkdir()
    (tmp_path / SUMMARY_PATH).write_text('{"status": "finished"}')
    assert (
        main(["run", "--data", data_dir, "--output", str(tmp_path), "--no-csv"], spark)
        == 1
    )
    assert json.loads((tmp_path / SUMMARY_PATH).read_text()) == {"status": "running"}


def test_cli_lists_and_runs_individual_queries(spark, worked_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())

    for name in ("flag_distribution", "dim_country"):
        assert (
            main(
                ["query", name, "--data", worked_dir, "--output", str(tmp_path)], spark
            )
            == 0
        )
    assert "Atlantis" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "flag_distribution.parquet").num_rows == 2
    assert (tmp_path / "data/processed/dim_country.parquet").is_dir()
