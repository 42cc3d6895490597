"""SparkSession setup and configuration for the CLI and local development."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an external session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet falls back to plain encoding at a 1 MB dictionary (about 25,000 product descriptions).
LARGE_DICTIONARIES = {"parquet.dictionary.page.size": str(16 * 2**20)}

# Stack of previous values per (session, setting), with one entry per active `overriding` block.
_setting_overrides: dict[tuple[int, str], list[str | None]] = defaultdict(list)
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ledgermart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings until this block and any overlapping blocks have exited."""
    with _overrides_lock:
        for name, value in settings.items():
            _setting_overrides[id(spark), name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                if (
                    previous_value := _setting_overrides[id(spark), name].pop()
                ) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)


def get_compact_codec(spark: SparkSession) -> str:
    """Return the user-configured Parquet codec, defaulting to zstd for smaller files."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
