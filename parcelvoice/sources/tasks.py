"""Executor-side helpers for file formats that Spark cannot read natively (ZIP, byte-exact CSV)."""

from __future__ import annotations

import io
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 5_000
BUFFER_BYTES = 1 << 20

# Map Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _iter_row_values(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def to_batches(
    rows: Iterator[tuple], schema: pa.Schema, size: int = ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of at most ``size`` rows."""
    while chunk := list(islice(rows, size)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def flat_map(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``function`` with each row's values and flatten the tuples it yields into a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (
                result
                for values in _iter_row_values(batches)
                for result in function(*values)
            ),
            arrow_schema,
        )

    return rows.mapInArrow(map_partition, spark_schema)


def prepend_labels(
    batches: Iterable[pa.RecordBatch], labels: Sequence, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Prepend one constant column per value in ``labels`` to each batch, so that it matches ``schema``."""
    constants = [pa.scalar(label, field.type) for label, field in zip(labels, schema)]
    for batch in batches:
        yield pa.record_batch(
            [*(pa.repeat(value, len(batch)) for value in constants), *batch.columns],
            schema=schema,
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches to reduce per-batch call overhead in the JVM."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_BATCH // 2:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, row_count = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def flat_map_batches(
    rows: DataFrame,
    function: Callable[..., Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``flat_map``, but for a function that yields Arrow record batches."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            result
            for values in _iter_row_values(batches)
            for result in function(*values)
        )

    return rows.mapInArrow(map_partition, schema)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(/.*)", path
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(uri_path)}"
    )


class StorageError(RuntimeError):
    """A transient read failure. Not an ``OSError``, because decoders raise and catch those for corrupt content."""


class StoredFile(io.RawIOBase):
    """A seekable file on shared storage, read in chunks."""

    def __init__(self, path: str):
        filesystem, file_path = file_system(path)
        self._file = filesystem.open_input_file(file_path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._file.size(),
        }[whence]
        self._position = max(origin + offset, 0)
        return self._position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._file.size() - self._position)
        try:
            chunk = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def close(self) -> None:
        self._file.close()
        super().close()


def write_file(path: str, source: BinaryIO) -> int:
    """Stream ``source`` to ``path`` and return the number of bytes written.

    The write is atomic, so it is safe if a task is lost, retried or run twice.
    """
    filesystem, target_path = file_system(path)
    parent_dir = posixpath.dirname(target_path)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.draft")
    filesystem.create_dir(parent_dir)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            shutil.copyfileobj(source, sink, BUFFER_BYTES)
            size = sink.tell()
        filesystem.move(temp_path, target_path)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    return size
