"""File utilities that complement Spark's readers and writers and work on any Hadoop file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder. The path must exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme or authority."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the URI scheme and authority."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted file system (`file:`), accessible with ordinary file I/O."""
    return qualified_path(spark, path).startswith("file:")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    """Write a small JSON file, creating parent folders as needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=indent).encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    return json.loads(read_text(spark, path))


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a staging path, `<prefix>.<random>`, that is deleted on success and kept for recovery on failure."""
    folder = f"{prefix}.{uuid.uuid4().hex}"
    yield folder
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in list_names(spark, folder)
        if re.fullmatch("v[0-9]+", name)
    )


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest version committed by `new_version`, or None if there is none."""
    version_paths = (
        f"{folder}/v{version}" for version in reversed(_list_versions(spark, folder))
    )
    return next(
        (path for path in version_paths if is_write_complete(spark, path)), None
    )


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the next version path, `v<number>`, and commit it as the current version only if the block succeeds."""
    version_path = f"{folder}/v{max(_list_versions(spark, folder), default=0) + 1}"
    yield version_path
    write_json(spark, f"{version_path}/_SUCCESS", {})
