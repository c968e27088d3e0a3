"""Drop folders, where each storefront uploads full snapshots of its sales data as one ZIP archive per batch.

An upload is a row with a ``file_path``, a UTC ``modified_at`` timestamp, and either its inline ``content`` or a
storage ``location`` that tasks can open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.sources import files
from parcelvoice.sources.listing import list_files
from parcelvoice.sources.warehouse import AUDIT, Warehouse

DROP_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
STORED_UPLOADS_SCHEMA = "file_path string, modified_at timestamp_ntz, location string"
# Audit table listing the archives copied to the lake.
FETCHED_ARCHIVES = "fetched_archives"

# Matches batch archive file names.
BATCH_NAME_PATTERN = r"(?is)\Afunnel_.*\.zip\z"


def drop_files_path(data_dir: str) -> str:
    return files.join(data_dir, "drop_files.parquet")


def has_drop_table(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, drop_files_path(data_dir))


def open_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads from the ``drop_files`` table in ``data_dir``, else its last fetched archives, else a file listing."""
    warehouse = Warehouse(spark, data_dir)
    if has_drop_table(spark, data_dir):
        return spark.read.schema(DROP_FILES_SCHEMA).parquet(drop_files_path(data_dir))
    if warehouse.has(AUDIT, FETCHED_ARCHIVES):
        return copies_to_uploads(warehouse.read(AUDIT, FETCHED_ARCHIVES)).drop(
            "folder", "file_name"
        )
    return list_files(spark, data_dir).select("file_path", "modified_at", "location")


def copies_to_uploads(fetched_df: DataFrame) -> DataFrame:
    """Convert the manifest of fetched archives to upload rows. The upload time is unknown, so ``modified_at`` is null.

    Empty batches are not copied to the lake, and an upload with a null location is treated as empty.
    """
    return fetched_df.filter("file_name IS NOT NULL").selectExpr(
        "concat_ws('/', nullif(folder, ''), file_name) AS file_path",
        "CAST(null AS timestamp_ntz) AS modified_at",
        "path AS location",
        "folder",
        "file_name",
    )


def add_path_columns(
    uploads_df: DataFrame, batch_pattern: str = BATCH_NAME_PATTERN
) -> DataFrame:
    """Add ``folder``, ``file_name`` and ``is_batch`` columns derived from ``file_path``."""
    file_name = F.substring_index("file_path", "/", -1)
    folder = F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    return uploads_df.withColumns(
        {
            "folder": folder,
            "file_name": file_name,
            "is_batch": file_name.rlike(batch_pattern),
        }
    )


def batches(
    uploads_df: DataFrame, batch_pattern: str = BATCH_NAME_PATTERN
) -> DataFrame:
    """Filter uploads to batch archives, adding ``folder`` and ``file_name`` columns."""
    return (
        add_path_columns(uploads_df, batch_pattern).filter("is_batch").drop("is_batch")
    )


def latest_batches(
    uploads_df: DataFrame, batch_pattern: str = BATCH_NAME_PATTERN
) -> DataFrame:
    """Return the ``batch_count`` and latest batch ``file_name`` (null if there is none) for each ``folder``.

    Names are compared lexicographically by code point, so ``_9`` is later than ``_10``. File content is not read.
    """
    return (
        add_path_columns(uploads_df, batch_pattern)
        .groupBy("folder")
        .agg(
            F.expr("count_if(is_batch) AS batch_count"),
            F.expr("max(if(is_batch, file_name, null)) AS file_name"),
        )
    )
