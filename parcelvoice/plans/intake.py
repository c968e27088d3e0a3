"""Incrementally load each folder's latest batch into an existing staging layer without data loss.

Unlike a full refresh, which rebuilds everything from fully valid batches, this load works per folder and table.
A folder stops at its first failure and keeps its existing rows for the remaining tables; other folders continue.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import utc
from parcelvoice.plans.history import (
    compute_folder_group_count,
    get_replay_table,
    get_stored_group_counts,
)
from parcelvoice.plans.ingest import select_latest_batches
from parcelvoice.plans.staging import get_export_sizes, read_exports_by_size
from parcelvoice.schema import TABLES, Table
from parcelvoice.session import run_in_parallel, materialize
from parcelvoice.sources import drops, files, lake
from parcelvoice.sources.warehouse import AUDIT, LAKE, STAGING, Warehouse

log = logging.getLogger(__name__)

BULK_UNTIL = "2023-12-28"

# Table load order within a folder. An invalid export blocks every table after it.
LOAD_ORDER = (
    "category_translation",
    "customers",
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "mql",
    "closed_deals",
)

# Audit tables that every run appends to: extracted files, per-table status and run outcome.
FILES = "intake_files"
REPORTS = "intake_tables"
RUNS = "intake_runs"
FILES_SCHEMA = "run int, folder string, file_name string, member string, path string"
REPORT_SCHEMA = """
    run int, folder string, table_name string, archive_status string, status string, row_count long, source_file string
"""
FOLDER_TABLE_KEYS = ["folder", "table_name"]


def _get_next_run_id(warehouse: Warehouse) -> int:
    dir_names = files.list_names(warehouse.spark, warehouse.path(AUDIT, FILES))
    return 1 + max(
        (
            int(name.partition("=")[2])
            for name in dir_names
            if name.startswith("batch_id=")
        ),
        default=0,
    )


def _unpack_latest(
    warehouse: Warehouse, drop_files: DataFrame, run_id: int
) -> DataFrame:
    """Fetch and extract each folder's latest batch, and return ``archive_status`` for folders that have a batch."""
    _, latest_batches = select_latest_batches(drop_files)
    with files.temporary_folder(
        warehouse.spark, warehouse.path(LAKE), "landing"
    ) as landing_dir:
        copies = materialize(
            lake.fetch_archives(latest_batches, landing_dir), "landed-archives"
        )
        extracted = lake.extract_archives(
            drops.copies_to_uploads(copies), warehouse.path(LAKE)
        )
        extracted = warehouse.append_batch(
            AUDIT, FILES, extracted.withColumn("run", F.lit(run_id)), run_id
        )
    rejected = extracted.filter("status != 'ok'").selectExpr(
        "folder", "status AS archive_status"
    )
    return (
        copies.select("folder")
        .join(rejected, "folder", "left")
        .fillna({"archive_status": "ok"})
    )


def _build_load_plan(warehouse: Warehouse, folders: DataFrame) -> DataFrame:
    """Return the load ``status`` and latest lake file per folder and table. The file may come from an earlier run."""
    latest_files = (
        warehouse.read_live(AUDIT, FILES, FILES_SCHEMA)
        .filter(F.col("member").isin([table.file_name for table in TABLES]))
        .join(folders.filter("archive_status = 'ok'"), "folder", "semi")
        .groupBy("folder", F.substring_index("member", ".", 1).alias("table_name"))
        .agg(
            F.max_by("path", "run").alias("path"),
            F.max_by("file_name", "run").alias("source_file"),
        )
    )
    steps = folders.select(
        "*", F.posexplode(F.lit(list(LOAD_ORDER))).alias("position", "table_name")
    )
    steps = steps.join(
        latest_files.join(lake.check_exports(latest_files), "path"),
        FOLDER_TABLE_KEYS,
        "left",
    )
    first_invalid_position = F.min(F.when(~F.col("is_sound"), F.col("position"))).over(
        Window.partitionBy("folder")
    )
    status = (
        F.when(
            (F.col("archive_status") != "ok")
            | (F.col("position") > first_invalid_position),
            "not_run",
        )
        .when(F.isnull("path"), "skipped")
        .when(F.col("is_sound"), "loaded")
        .otherwise("failed")
    )
    return materialize(steps.withColumn("status", status), "load-plan")


def _load_folder_exports(
    warehouse: Warehouse, exports: DataFrame, group_counts: Mapping[str, int]
) -> DataFrame:
    """Overwrite the rows of each folder and table in ``exports``, and return per-folder row counts for all tables."""
    sizes = get_export_sizes(exports)

    def load_table(table: Table) -> DataFrame:
        _, text_bytes, _ = sizes.get(table.name, (0, 0, 0))
        target = get_replay_table(
            warehouse,
            table,
            compute_folder_group_count(text_bytes, group_counts[table.name]),
        )
        if table.name in sizes:
            folders = exports.filter(F.col("table_name") == table.name).select("folder")
            df = read_exports_by_size(
                exports, table, sizes, labels=("folder", "source_file")
            )
            # A sorted write scans its input twice. A merge caches it, but an initial load would reread every file.
            target.replace_keys(
                folders, df if target.exists() else materialize(df, "first-load")
            )
        return target.read().select(
            "folder", F.lit(table.name).alias("table_name"), "source_file"
        )

    staged = reduce(
        DataFrame.union, run_in_parallel(warehouse.spark, load_table, TABLES)
    )
    return staged.groupBy(FOLDER_TABLE_KEYS).agg(
        F.count("*").alias("rows"), F.max("source_file").alias("stored_source")
    )


def summarize_runs(report: DataFrame) -> DataFrame:
    """Aggregate report totals per run. A run is ``failed`` if any folder stopped or nothing was loaded."""
    return report.groupBy("run").agg(*_outcome_aggregates())


def _outcome_aggregates() -> list[Column]:
    is_stopped = F.col("status").isin("failed", "not_run")
    loaded_count = F.count_if(F.col("status") == "loaded")
    stopped_count = F.count_distinct(F.when(is_stopped, F.col("folder")))
    has_failed = (stopped_count > 0) | (loaded_count == 0)
    return [
        stopped_count.alias("stopped_folders"),
        loaded_count.alias("loaded_files"),
        has_failed.alias("failed"),
    ]


def last_run_failed(report: DataFrame) -> bool:
    last_run = summarize_runs(report).orderBy(F.desc("run")).first()
    return last_run is None or last_run.failed


def ingest(
    warehouse: Warehouse, drop_files: DataFrame, until: str | None = None
) -> DataFrame:
    """Ingest the files uploaded before ``until`` (all files if unset) and return a report per folder and table.

    A table is ``loaded`` when its lake file, which may come from an earlier batch, overwrites the folder's rows.
    It is ``skipped`` if the file is missing, ``failed`` if it is invalid, and ``not_run`` after a failure or if the
    archive is rejected. ``row_count`` and ``source_file`` describe the post-load state. The report is appended to
    ``audit/intake_tables`` and the outcome to ``audit/intake_runs``. Staging written by a full refresh raises
    ``LayoutMismatchError`` before anything is modified.
    """
    folders = drops.add_path_columns(drop_files).select("folder").distinct()
    group_counts = get_stored_group_counts(warehouse)
    run_id = _get_next_run_id(warehouse)
    eligible_files = (
        drop_files.filter(F.col("modified_at") < utc(until)) if until else drop_files
    )
    folders = folders.join(
        _unpack_latest(warehouse, eligible_files, run_id), "folder", "left"
    )
    plan = _build_load_plan(warehouse, folders.fillna({"archive_status": "no_batch"}))
    staging_stats = _load_folder_exports(
        warehouse, plan.filter("status = 'loaded'"), group_counts
    )

    # An empty export leaves no rows to record its source batch, so look that up in previous reports.
    empty_loads = warehouse.read_live(AUDIT, REPORTS, REPORT_SCHEMA).filter(
        "status = 'loaded' AND row_count = 0"
    )
    latest_empty_loads = empty_loads.groupBy(FOLDER_TABLE_KEYS).agg(
        F.max_by("source_file", "run").alias("emptied_by")
    )
    report = plan.join(staging_stats, FOLDER_TABLE_KEYS, "left").join(
        latest_empty_loads, FOLDER_TABLE_KEYS, "left"
    )
    report = report.selectExpr(
        f"{run_id} AS run",
        *FOLDER_TABLE_KEYS,
        "archive_status",
        "status",
        "coalesce(rows, 0) AS row_count",
        "if(status = 'loaded', source_file, coalesce(stored_source, emptied_by)) AS source_file",
    )
    report = warehouse.append_batch(AUDIT, REPORTS, report, run_id)
    outcome = warehouse.append_batch(
        AUDIT,
        RUNS,
        report.agg(F.lit(run_id).alias("run"), *_outcome_aggregates()),
        run_id,
    ).first()
    level, run_status = (
        (logging.ERROR, "failed") if outcome.failed else (logging.INFO, "succeeded")
    )
    totals = outcome.loaded_files, outcome.stopped_folders
    log.log(
        level,
        "Run %d %s: %d files were loaded and %d folders stopped",
        run_id,
        run_status,
        *totals,
    )
    return report


@job
def ingest_to_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    until: str | None = BULK_UNTIL,
) -> DataFrame:
    """Load each folder's latest batch into staging, up to its first invalid export, and report each table's status.

    If staging does not exist yet, files uploaded before ``until`` are bulk loaded first in a separate run.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    drop_files = drops.open_drops(spark, data_dir)
    needs_bulk_load = until and not files.exists(spark, warehouse.path(STAGING))
    cutoffs = [until, None] if needs_bulk_load else [None]
    return reduce(
        DataFrame.union, [ingest(warehouse, drop_files, cutoff) for cutoff in cutoffs]
    )
