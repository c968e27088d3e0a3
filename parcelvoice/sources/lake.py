"""Data lake storage for fetched archives and their extracted files, shared by all executors.

Each drop folder maps to its own directory, ``<lake>/folder=<escaped name>``. Tasks write files as a side effect
whenever the returned manifest DataFrames are evaluated, so materialize each manifest once and read the stored copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.parse import quote
from zipfile import ZipFile

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.schema import TABLES_BY_NAME
from parcelvoice.sources import files
from parcelvoice.sources.archives import (
    OK,
    ArchiveInspection,
    check_export,
    list_file_members,
    flat_map_uploads,
    inspect_archive,
    get_upload_size,
)
from parcelvoice.sources.listing import list_files
from parcelvoice.sources.tasks import file_system, write_file

# File systems limit names to 255 bytes, and object stores limit paths to about 1,000.
MAX_NAME_LENGTH = 200


def _to_path_segment(kind: str, name: str) -> str:
    """Encode ``name`` as a single collision-free path segment of bounded length."""
    escaped = quote(name, safe="")
    if len(escaped) > MAX_NAME_LENGTH:
        escaped = f"{escaped[: MAX_NAME_LENGTH // 2]}={hashlib.sha256(name.encode()).hexdigest()}"
    return f"{kind}={escaped}"


def lake_folder_path(lake: str, folder: str) -> str:
    """Return a drop folder's lake directory. The name is escaped to one segment to prevent path traversal and nesting."""
    return files.join(lake, _to_path_segment("folder", folder))


def _member_paths(
    place: str, names: Iterable[str], archive_name: str
) -> dict[str, str]:
    """Map archive members to output paths under ``place``, preserving their relative paths where possible.

    A member gets a flat, escaped name instead if its path is too long, could collide with another (e.g. ``./a``), or
    causes a file/directory conflict with a path from this batch or an earlier one.
    """
    names = list(names)
    parents_by_name = {
        name: {str(parent) for parent in PurePosixPath(name).parents} - {"."}
        for name in names
        if len(name.encode()) <= MAX_NAME_LENGTH
        and not name.startswith("member=")
        and not {"", "."} & {*name.split("/")}
    }
    dirs = set().union(*parents_by_name.values())
    arrow_fs, root = file_system(place)
    required_paths = [*parents_by_name, *dirs]
    file_info = dict(
        zip(
            required_paths,
            arrow_fs.get_file_info([files.join(root, name) for name in required_paths]),
        )
    )
    reserved = (
        {archive_name}
        | dirs
        | {
            name
            for name in parents_by_name
            if file_info[name].type == fs.FileType.Directory
        }
    )
    conflicting_dirs = {archive_name} | {
        name for name in dirs if file_info[name].is_file
    }
    safe_names = {
        name
        for name, parents in parents_by_name.items()
        if name not in reserved and not parents & conflicting_dirs
    }
    return {
        name: files.join(
            place, name if name in safe_names else _to_path_segment("member", name)
        )
        for name in names
    }


def fetch_archives(batches_df: DataFrame, lake: str) -> DataFrame:
    """Copy each non-empty batch archive to the lake unchanged."""
    lake = files.qualify_path(batches_df.sparkSession, lake)

    def fetch_archive(upload: BinaryIO, folder: str, file_name: str) -> Iterator[tuple]:
        if get_upload_size(upload):
            stored_name = (
                file_name
                if len(file_name.encode()) <= MAX_NAME_LENGTH
                else _to_path_segment("batch", file_name)
            )
            path = files.join(lake_folder_path(lake, folder), stored_name)
            yield folder, file_name, write_file(path, upload), "fetched", path
        else:
            yield folder, file_name, 0, "empty", None

    schema = (
        "folder string, file_name string, size_bytes long, status string, path string"
    )
    return flat_map_uploads(batches_df, ["folder", "file_name"], fetch_archive, schema)


def extract_archives(
    batches_df: DataFrame, lake: str, verified: bool = False
) -> DataFrame:
    """Extract one batch per folder, overwriting older files. Return one row per extracted file or rejected archive.

    Unless ``verified`` is set, each archive is fully validated before any file is written. If members share a path,
    the last one is used. ``member`` is the file's original name in the archive and ``path`` is its output location.
    """
    lake = files.qualify_path(batches_df.sparkSession, lake)

    def extract_archive(
        upload: BinaryIO, folder: str, file_name: str
    ) -> Iterator[tuple]:
        status, archive, _ = (
            ArchiveInspection(OK, ZipFile(upload))
            if verified
            else inspect_archive(upload)
        )
        if archive is None:
            yield folder, file_name, status, None, None, None, None
            return
        members = {member.filename: member for member in list_file_members(archive)}
        for name, path in _member_paths(
            lake_folder_path(lake, folder), members, file_name
        ).items():
            with archive.open(members[name]) as stream:
                yield folder, file_name, status, name, write_file(
                    path, stream
                ), members[name].CRC, path

    schema = "folder string, file_name string, status string, member string, size_bytes long, crc32 long, path string"
    return flat_map_uploads(
        batches_df, ["folder", "file_name"], extract_archive, schema
    )


def check_exports(exports_df: DataFrame) -> DataFrame:
    """Validate each export (``path``, ``table_name``) and return its ``path``, ``size_bytes`` and ``is_sound`` flag."""

    def check_file(stream: BinaryIO, path: str, table_name: str) -> Iterator[tuple]:
        yield path, get_upload_size(stream), check_export(
            stream, TABLES_BY_NAME[table_name]
        ).status == OK

    files_df = exports_df.selectExpr(
        "path AS file_path", "path AS location", "table_name"
    )
    return flat_map_uploads(
        files_df,
        ["file_path", "table_name"],
        check_file,
        "path string, size_bytes long, is_sound boolean",
    )


def list_exports(spark: SparkSession, lake: str) -> DataFrame:
    """Return the ``table_name``, ``path`` and ``size_bytes`` of each CSV export in the lake.

    Matches ``<table>.csv`` and CSV files in ``<table>/``, directly under the lake root or a drop folder's directory.
    """
    table_name = F.regexp_extract(
        "file_path", r"\A(?:folder=[^/]*/)?+([^/]+?)(?:/[^/]+)?\.csv\z", 1
    )
    files_df = list_files(spark, lake).select(
        table_name.alias("table_name"), F.expr("location AS path"), "size_bytes"
    )
    return files_df.filter(F.col("table_name").isin(list(TABLES_BY_NAME)))
