"""Helpers for paths and small marker files on any Hadoop file system the session is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it resolves to the same location on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new text file by writing a temporary file and renaming it."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file. An existing target is never overwritten."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")
