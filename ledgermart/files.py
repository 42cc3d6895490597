"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession

from ledgermart.errors import SourceNotFoundError


def join(directory: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    """Return the first path that exists, or raise `SourceNotFoundError` listing all candidates."""
    for candidate in candidates:
        if exists(spark, candidate):
            return str(candidate)
    raise SourceNotFoundError(
        f"No source found. Tried: {', '.join(map(str, candidates))}"
    )


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, list[str], int]]:
    """Recursively list the files at or below `path`, including hidden files.

    Yields the URI, the path components starting at the basename of `path`, and the size in bytes.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent_uri = fs.makeQualified(hadoop_path).toString().rpartition("/")[0]
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                uri = status.getPath().toString()
                yield uri, uri.removeprefix(f"{parent_uri}/").split(
                    "/"
                ), status.getLen()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small UTF-8 JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small UTF-8 JSON file, overwriting any existing file."""
    text = json.dumps(document, ensure_ascii=False, indent=2) + "\n"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a new JSON file atomically, so readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = join(hadoop_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, document)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
