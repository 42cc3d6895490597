"""Shared SparkSession and data directory fixtures."""

import os
from pathlib import Path

import pytest

from ledgermart.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    """Dataset of 24 lines with hand-calculated expected results."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("worked"), samples.make_worked_example_lines()
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Random lines drawn from a few edge-case values to produce many ties, duplicates and nulls."""
    lines = samples.generate_messy_lines(1500, seed=1)
    return samples.write_data_folder(
        tmp_path_factory.mktemp("messy"),
        lines,
        delivered_lines=samples.generate_messy_deliveries(lines, 400, seed=2),
        sheet_rows=samples.generate_messy_cells(400, seed=3),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset with no invoice lines."""
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), [])
