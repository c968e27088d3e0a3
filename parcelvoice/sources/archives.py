"""Validate and read batch archives. Each archive is one row, and its members are streamed, never fully buffered."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple
from zipfile import ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelvoice.schema import TABLES, TABLES_BY_NAME, Table
from parcelvoice.session import repartition_fixed
from parcelvoice.sources.csv_format import MalformedCsvError, read_file
from parcelvoice.sources.tasks import (
    BUFFER_BYTES,
    StorageError,
    StoredFile,
    flat_map,
    flat_map_batches,
    prepend_labels,
)

OK = "ok"
EXPORTS_TYPE = "array<struct<table_name: string, status: string, row_count: long, absent_columns: int>>"


class ExportCheck(NamedTuple):
    """Validation result for one table's export. ``status`` is ``missing``, ``bad`` or ``ok``."""

    table_name: str
    status: str
    row_count: int | None = None
    absent_columns: int | None = None


class ArchiveInspection(NamedTuple):
    """Archive status (``empty``, ``corrupt``, ``unsafe`` or ``ok``), plus the open ZIP and export checks if valid."""

    status: str
    archive: ZipFile | None = None
    exports: tuple[ExportCheck, ...] = ()


def flat_map_uploads(
    batches_df: DataFrame,
    columns: Sequence[str],
    func: Callable[..., Iterable],
    schema: StructType | str,
    flat_map_func=flat_map,
) -> DataFrame:
    """Flat-map ``func`` over the batches, passing it each batch's open file and its values for ``columns``.

    Files in storage are repartitioned by path. Inline content is processed in its scan partition, without a shuffle.
    """
    has_location = "location" in batches_df.columns

    def process_upload(source: bytes | str | None, *values) -> Iterator:
        with (
            io.BufferedReader(StoredFile(source), BUFFER_BYTES)
            if has_location and source
            else io.BytesIO(source)
        ) as upload:
            yield from func(upload, *values)

    if has_location:
        return flat_map_func(
            repartition_fixed(batches_df, "file_path").select("location", *columns),
            process_upload,
            schema,
        )
    return flat_map_func(batches_df.select("content", *columns), process_upload, schema)


def get_upload_size(upload: BinaryIO) -> int:
    size = upload.seek(0, io.SEEK_END)
    upload.seek(0)
    return size


def inspect_archive(
    upload: BinaryIO, tables: Sequence[Table] = ()
) -> ArchiveInspection:
    """Validate an archive and its exports for ``tables``, decompressing each member once."""
    if not get_upload_size(upload):
        return ArchiveInspection("empty")
    tables_by_file = {table.file_name: table for table in tables}
    export_checks = {
        name: ExportCheck(table.name, "missing")
        for name, table in tables_by_file.items()
    }
    try:
        archive = ZipFile(upload)
        for member in archive.infolist():
            with archive.open(member) as stream:
                if member.filename in tables_by_file:
                    export_checks[member.filename] = check_export(
                        stream, tables_by_file[member.filename]
                    )
                # Read to EOF to trigger the member's CRC check.
                while stream.read(BUFFER_BYTES):
                    pass
    except (MemoryError, StorageError):
        raise
    except Exception:
        # Corrupt archives raise many different exception types, from both the ZIP container and its codecs.
        return ArchiveInspection("corrupt")
    if any(
        name.startswith("/") or ".." in name.split("/") for name in archive.namelist()
    ):
        return ArchiveInspection("unsafe")
    return ArchiveInspection(OK, archive, tuple(export_checks.values()))


def list_file_members(archive: ZipFile) -> list[ZipInfo]:
    return [
        member for member in archive.infolist() if not member.filename.endswith("/")
    ]


def check_export(stream: BinaryIO, table: Table) -> ExportCheck:
    try:
        header, record_batches = read_file(stream, table.columns)
        return ExportCheck(
            table.name,
            OK,
            sum(map(len, record_batches)),
            len(table.columns) - len(header),
        )
    except MalformedCsvError:
        return ExportCheck(table.name, "bad")


def _read_export_batches(archive: ZipFile, table: Table) -> Iterator[pa.RecordBatch]:
    with archive.open(table.file_name) as stream:
        yield from read_file(stream, table.columns)[1]


def check_archives(batches_df: DataFrame) -> DataFrame:
    """Return each archive's size and status, plus its file count and uncompressed size if it is valid."""

    def check_archive(upload: BinaryIO, file_path: str) -> Iterator[tuple]:
        status, archive, _ = inspect_archive(upload)
        sizes = (
            [member.file_size for member in list_file_members(archive)]
            if archive
            else None
        )
        yield file_path, get_upload_size(upload), status, *(
            (len(sizes), sum(sizes)) if archive else (None, None)
        )

    schema = "file_path string, size_bytes long, status string, member_count long, unpacked_bytes long"
    return flat_map_uploads(batches_df, ["file_path"], check_archive, schema)


def check_batches(batches_df: DataFrame) -> DataFrame:
    """Return each batch's ``archive_status``, validation results for its ``exports``, and a ``loadable`` flag.

    A batch is loadable if the archive is valid and no export is malformed. Missing exports are allowed.
    """

    def check_batch(upload: BinaryIO, file_path: str) -> Iterator[tuple]:
        status, _, export_checks = inspect_archive(upload, TABLES)
        yield file_path, status, list(export_checks), status == OK and all(
            check.status != "bad" for check in export_checks
        )

    schema = f"file_path string, archive_status string, exports {EXPORTS_TYPE}, loadable boolean"
    return flat_map_uploads(batches_df, ["file_path"], check_batch, schema)


def explode_export_checks(batch_checks_df: DataFrame) -> DataFrame:
    """Explode the output of ``check_batches`` into one row per valid archive and expected table."""
    return batch_checks_df.selectExpr("file_path", "inline(exports)", "loadable")


def get_loadable_exports(batch_checks_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and exported ``table_names`` of each loadable batch in the ``check_batches`` output."""
    table_names_expr = "transform(filter(exports, export -> export.status = 'ok'), export -> export.table_name)"
    return batch_checks_df.where("loadable").selectExpr(
        "file_path", f"{table_names_expr} AS table_names"
    )


def read_table(
    batches_df: DataFrame,
    table: Table,
    labels: Sequence[str] = ("file_path",),
    loadable_only: bool = False,
) -> DataFrame:
    """Read one table as strings from each valid archive with a valid export of it, prepending the ``labels`` columns.

    With ``loadable_only``, also skip archives in which any other export is malformed.
    """
    schema = StructType(
        [*batches_df.select(*labels).schema, *table.staging_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_upload(upload: BinaryIO, *label_values) -> Iterator[pa.RecordBatch]:
        _, archive, export_checks = inspect_archive(
            upload, TABLES if loadable_only else [table]
        )
        status_by_table = {check.table_name: check.status for check in export_checks}
        if (
            status_by_table.get(table.name) == OK
            and "bad" not in status_by_table.values()
        ):
            yield from prepend_labels(
                _read_export_batches(archive, table), label_values, arrow_schema
            )

    return flat_map_uploads(batches_df, labels, read_upload, schema, flat_map_batches)


def read_records(validated_batches_df: DataFrame) -> DataFrame:
    """Read multiple tables in one pass, returning ``file_path``, ``table_name`` and a ``fields`` array per record.

    Each batch's ``table_names`` lists the exports to read, which must already have passed ``check_batches``.
    """

    def read_upload(
        upload: BinaryIO, file_path: str, table_names: list[str]
    ) -> Iterator[pa.RecordBatch]:
        archive = ZipFile(upload)
        for name in table_names:
            for rows in _read_export_batches(archive, TABLES_BY_NAME[name]):
                labels = {
                    "file_path": pa.repeat(file_path, len(rows)),
                    "table_name": pa.repeat(name, len(rows)),
                }
                yield pa.record_batch({**labels, "fields": _rows_to_lists(rows)})

    schema = "file_path string, table_name string, fields array<string>"
    return flat_map_uploads(
        validated_batches_df,
        ["file_path", "table_names"],
        read_upload,
        schema,
        flat_map_batches,
    )


def _rows_to_lists(rows: pa.RecordBatch) -> pa.ListArray:
    """Convert a record batch to a list array with one list of values per row."""
    values = pa.concat_arrays(rows.columns)
    row_major_indices = np.arange(len(values)).reshape(rows.num_columns, -1).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, rows.num_columns), values.take(row_major_indices)
    )


def select_table_records(
    records_df: DataFrame, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Filter ``read_records`` output to one table, selecting ``passthrough_cols`` and then its fields as named columns."""
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(table.columns)
    )
    return records_df.where(records_df["table_name"] == table.name).selectExpr(
        *passthrough_cols, *field_exprs
    )
