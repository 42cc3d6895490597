"""Tests for validating and loading workbooks and cell text."""

import math
import tracemalloc
from datetime import datetime, timedelta

import pytest

from ledgermart.errors import SourceNotFoundError
from ledgermart.files import find_first_existing_path
from tests.samples import write_data_folder, generate_messy_lines


def round_trip_cell_value(value):
    """Return the expected result of writing a value to a spreadsheet cell and reading it back."""
    if isinstance(value, datetime):
        return (value + timedelta(milliseconds=500)).replace(microsecond=0)
    if value == "" or isinstance(value, float) and not math.isfinite(value):
        return None
    return value


def test_finds_first_existing_path_or_raises_listing_all_candidates(spark, tmp_path):
    missing_paths = [str(tmp_path / "one"), str(tmp_path / "two")]
    assert find_first_existing_path(
        spark, [missing_paths[0], str(tmp_path), "/"]
    ) == str(tmp_path)
    with pytest.raises(SourceNotFoundError, match="one, .*two"):
        find_first_existing_path(spark, missing_paths)
