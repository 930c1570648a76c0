"""Directory operations on any file system that Spark is configured for.

This module never deletes arbitrary paths. ``remove_owned_dir`` only accepts a randomly named
directory that ``create_owned_dir`` created in the current process.
"""

from __future__ import annotations

import json
import secrets
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_owned_dirs: set[str] = set()


def create_owned_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent``, owned by this process, and return its path."""
    folder = join_path(parent, uuid.uuid4().hex)
    create(spark, folder)
    _owned_dirs.add(folder)
    return folder


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they don't exist."""
    fs, path = _resolve(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {folder}")


def is_owned_dir(folder: str) -> bool:
    """Return whether this process created ``folder`` with ``create_owned_dir``."""
    return folder in _owned_dirs


def remove_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that this process created with ``create_owned_dir``."""
    if not is_owned_dir(folder):
        raise PermissionError(f"{folder} was not made by this run")
    fs, path = _resolve(spark, folder)
    if not fs.delete(path, True) and fs.exists(path):
        raise OSError(f"cannot remove {folder}")
    _owned_dirs.discard(folder)


def isolated_write_options() -> dict[str, str]:
    """Return options that give a write its own temporary directory.

    Otherwise all writes to a directory share ``_temporary/0``, and a write would also commit
    the output of completed tasks from an earlier write that was killed.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path that includes the file system scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it is missing or concurrently deleted."""
    fs, path = _resolve(spark, folder)
    try:
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )
    except Py4JJavaError:
        if fs.exists(path):
            raise
        return []


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under ``folder``."""
    fs, path = _resolve(spark, folder)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def write_marker(spark: SparkSession, location: str, content: Any) -> None:
    """Atomically write a small JSON file."""
    write_file(spark, location, json.dumps(content).encode())


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small file by writing to a temporary path and renaming it."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"cannot write {location}")


def read_marker(spark: SparkSession, location: str) -> Any:
    """Read a JSON file written by ``write_marker``, or return None if it doesn't exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
