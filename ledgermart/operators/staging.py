"""Staging of intermediate tables in the cluster's shared checkpoint directory.

A result that several branches read is written once as Parquet. Unlike a cache, it survives executor
loss, lets each reader prune columns, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgermart import files
from ledgermart.errors import SettingError
from ledgermart.session import (
    LARGE_DICTIONARIES,
    get_compact_codec,
    is_local,
    overriding,
)

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Parquet v2 delta-encodes increasing numbers, such as row ids.
_COMPACT_ENCODINGS = {**LARGE_DICTIONARIES, "parquet.writer.version": "v2"}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = files.join(_shared_root(spark), f"ledgermart-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit; they must not be read afterwards."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def stage(df: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet and return a scan of the staged copy.

    `compact` spends a little more time on compression.
    """
    return _materialize(df, _scope.get(), compact)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage a job's result and clean up its intermediate tables and shuffle files."""
    outer_scope = _scope.get()
    with scratch_scope(spark), overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _materialize(job(), outer_scope)


def frees_scratch(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to run through `stage_result`. Its first argument must be the session."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return stage_result(spark, partial(query, spark, *args, **kwargs))

    return wrapper


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `stage`, such as those from earlier iterations of a loop."""
    for table in tables:
        fs, hadoop_path = files.resolve_hadoop_path(
            table.sparkSession, _staged_paths.pop(table)
        )
        fs.delete(hadoop_path, True)


def _materialize(df: DataFrame, folder: str | None, compact: bool = False) -> DataFrame:
    spark = df.sparkSession
    path = files.join(folder or create_scratch_folder(spark), uuid.uuid4().hex)
    options = (
        {**_COMPACT_ENCODINGS, "compression": get_compact_codec(spark)}
        if compact
        else {}
    )
    df.write.options(**options).parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise SettingError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
