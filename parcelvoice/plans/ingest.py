"""Ingest batch archives from drop folders into the lake: select, validate, fetch and extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.schema import ORDER_REVIEWS
from parcelvoice.session import materialize
from parcelvoice.sources import archives, drops, lake
from parcelvoice.sources.warehouse import AUDIT, LAKE, Warehouse

log = logging.getLogger(__name__)


def select_latest_batches(drop_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest batch selected for each folder, and the matching uploads.

    The selection is materialized first so Spark knows its size and, if it is small, can avoid shuffling older archives.
    """
    selection = materialize(drops.latest_batches(drop_files), "latest-batches")
    return selection, drops.batches(drop_files).join(
        selection, ["folder", "file_name"], "semi"
    )


def land_snapshot(warehouse: Warehouse, drop_files: DataFrame) -> int:
    """Validate each folder's latest batch and extract loadable ones into the lake, with no fallback to older batches.

    Validation results, including rejected folders and missing files, are written to ``audit/batch_checks``, and the
    manifest of extracted files to ``audit/snapshot_files``. Returns the number of batches extracted.
    """
    _, latest_batches = select_latest_batches(drop_files)
    checks = warehouse.replace(
        AUDIT, "batch_checks", drops.batches(archives.check_batches(latest_batches))
    )
    loadable = drops.batches(drop_files).join(
        checks.filter("loadable"), "file_path", "semi"
    )
    warehouse.replace(
        AUDIT,
        "snapshot_files",
        lake.extract_archives(loadable, warehouse.path(LAKE), verified=True),
    )

    missing_expr = "sum(if(loadable, size(filter(exports, export -> export.status = 'missing')), 0))"
    landed, rejected, missing = checks.selectExpr(
        "count_if(loadable)", "count_if(NOT loadable)", missing_expr
    ).first()
    if rejected or missing:
        audit_path = warehouse.path(AUDIT, "batch_checks")
        log.warning(
            "%d folders were refused and %d files are missing; see %s",
            rejected,
            missing,
            audit_path,
        )
    return landed


def list_snapshot_exports(warehouse: Warehouse) -> DataFrame:
    """List the exports extracted by the last ``land_snapshot`` call, excluding older files in the lake."""
    csv_files = warehouse.read(AUDIT, "snapshot_files").filter(
        F.col("member").endswith(".csv")
    )
    return csv_files.select(
        F.regexp_replace("member", r"\.csv\z", "").alias("table_name"),
        "path",
        "size_bytes",
    )


@job
def fetch_latest_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy each drop folder's latest batch into the lake and report its status: fetched, empty or no batch.

    To run an archive job on these copies, pass the warehouse as its data directory.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    selection, latest_batches = select_latest_batches(drops.open_drops(spark, data_dir))
    copies = lake.fetch_archives(latest_batches, warehouse.path(LAKE))
    report = selection.join(copies.drop("file_name"), "folder", "left").fillna(
        {"status": "no_batch"}
    )
    return warehouse.replace(AUDIT, drops.FETCHED_ARCHIVES, report).drop("path")


@job
def extract_latest_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract each drop folder's latest batch into the lake and list the extracted files and rejected archives."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    _, latest_batches = select_latest_batches(drops.open_drops(spark, data_dir))
    extracted = lake.extract_archives(latest_batches, warehouse.path(LAKE))
    return warehouse.replace(AUDIT, "extracted_files", extracted).drop("path")


@job
def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch archive is empty, corrupt, unsafe to extract or valid."""
    return archives.check_archives(drops.batches(drops.open_drops(spark, data_dir)))


@job
def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export in every valid archive is missing, invalid or valid, without loading it."""
    return archives.explode_export_checks(
        archives.check_batches(drops.batches(drops.open_drops(spark, data_dir)))
    )


@job
def read_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews directly from all batch archives, preserving the text exactly."""
    return archives.read_table(
        drops.batches(drops.open_drops(spark, data_dir)), ORDER_REVIEWS
    )
