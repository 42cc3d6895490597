"""Queries that load and validate untyped input from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.sinks.layout import Layout
from ledgermart.sources.tables import read_table
