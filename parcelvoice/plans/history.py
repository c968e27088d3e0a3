"""Jobs over each folder's full snapshot history: staging replay, snapshot diffs and order status history.

All three jobs use one small metadata row per batch to select the exports they need, and extract only those.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.operators.joins import join_lookup
from parcelvoice.schema import ORDERS, TABLES, Table
from parcelvoice.session import run_in_parallel, materialize
from parcelvoice.sources import archives, drops
from parcelvoice.sources.warehouse import HISTORY, STAGING, KeyedTable, Warehouse

# Target raw text size per partition. Replay tables are hash-partitioned into folder groups, and a load rewrites only
# the affected ones. Each rewrite costs a job and a file regardless of size, so small folders must share a partition.
GROUP_BYTES = 64 << 20
MAX_FOLDER_GROUPS = 4096


def loadable_batches(drop_files: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``folder``, ``file_name`` and available ``table_names`` of each loadable batch."""
    batch_checks = archives.check_batches(drops.batches(drop_files))
    return materialize(
        drops.batches(archives.get_loadable_exports(batch_checks)), "loadable-batches"
    )


def _read_selected_records(drop_files: DataFrame, selection: DataFrame) -> DataFrame:
    return archives.read_records(
        drop_files.join(selection.select("file_path", "table_names"), "file_path")
    )


def _batch_order_window() -> WindowSpec:
    """Return a window over each folder's batches, oldest first. Used on small metadata rows only, never on records."""
    return Window.partitionBy("folder").orderBy("file_name")


def get_replay_table(
    warehouse: Warehouse, table: Table, num_groups: int = 1
) -> KeyedTable:
    """Return a staging table with folder and batch lineage. New rows are hashed into ``num_groups`` partitions."""
    schema = ", ".join(
        f"{name} string" for name in ("folder", "source_file", *table.columns)
    )
    return warehouse.keyed(
        STAGING,
        table.name,
        schema,
        ["folder"],
        F.pmod(F.xxhash64("folder"), num_groups),
    )


def get_stored_group_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return each table's folder group count. Raises ``LayoutMismatchError`` if a full refresh wrote staging."""
    return {
        table.name: len(get_replay_table(warehouse, table).partitions())
        for table in TABLES
    }


def compute_folder_group_count(text_bytes: int, stored_group_count: int) -> int:
    """Return the number of folder groups for ``text_bytes`` of input, without going below the stored count."""
    return min(
        max(math.ceil(text_bytes / GROUP_BYTES), stored_group_count, 1),
        MAX_FOLDER_GROUPS,
    )


def replay(warehouse: Warehouse, drop_files: DataFrame) -> DataFrame:
    """Backfill staging as if every batch were loaded in order, and return a report per folder and table.

    A file overwrites its folder's rows and a missing file leaves them unchanged, so each table is loaded directly from
    the latest batch that contains it. Folders not in ``drop_files`` keep their rows. Staging written by a full refresh
    has no folder lineage and raises ``LayoutMismatchError`` before anything is modified.
    """
    sources = materialize(
        loadable_batches(drop_files)
        .withColumn("table_name", F.explode(F.lit([table.name for table in TABLES])))
        .groupBy("folder", "table_name")
        .agg(
            F.expr(
                "max(if(array_contains(table_names, table_name), file_path, null)) AS file_path"
            ),
            F.expr("max(file_path) AS last_path"),
        ),
        "replay-sources",
    )
    group_counts = get_stored_group_counts(warehouse)
    available_sources = sources.filter("file_path IS NOT NULL")
    selection = available_sources.groupBy("file_path").agg(
        F.collect_list("table_name").alias("table_names")
    )
    extracted = drops.add_path_columns(
        _read_selected_records(drop_files, selection)
    ).withColumnRenamed("file_name", "source_file")
    records = materialize(extracted, "replayed-records", partition_by="table_name")
    text_bytes = dict(
        records.groupBy("table_name")
        .agg(F.sum(F.octet_length(F.concat_ws(",", "fields"))))
        .collect()
    )

    def load_table(table: Table) -> DataFrame:
        num_groups = compute_folder_group_count(
            text_bytes.get(table.name, 0), group_counts[table.name]
        )
        target = get_replay_table(warehouse, table, num_groups)
        folders = available_sources.filter(F.col("table_name") == table.name).select(
            "folder"
        )
        target.replace_keys(
            folders,
            archives.select_table_records(records, table, "folder", "source_file"),
        )
        return target.read().select("folder", F.lit(table.name).alias("table_name"))

    row_counts = (
        reduce(DataFrame.union, run_in_parallel(warehouse.spark, load_table, TABLES))
        .groupBy("folder", "table_name")
        .count()
    )
    return sources.join(row_counts, ["folder", "table_name"], "left").selectExpr(
        "folder",
        "table_name",
        "substring_index(file_path, '/', -1) AS source_file",
        "coalesce(count, 0) AS row_count",
        "NOT file_path <=> last_path AS is_stale",
    )


def compare_snapshots(drop_files: DataFrame) -> DataFrame:
    """Count added, removed and unchanged records per batch and table against the folder's previous loadable batch."""
    window = _batch_order_window()
    batches = loadable_batches(drop_files).select(
        "file_path",
        F.lag("file_path").over(window).alias("previous_path"),
        F.lead("file_path").over(window).alias("next_path"),
        F.array_intersect(
            "table_names", F.coalesce(F.lag("table_names").over(window), F.array())
        ).alias("as_new"),
        F.array_intersect(
            "table_names", F.coalesce(F.lead("table_names").over(window), F.array())
        ).alias("as_old"),
    )
    selection = batches.withColumn("table_names", F.array_union("as_new", "as_old"))

    # Each record is used in up to two comparisons and is shuffled as a hash of its exact text.
    comparison_sides_expr = """inline(array(
        struct(file_path AS compared_at, 0 AS old, 1 AS new, array_contains(as_new, table_name) AS needed),
        struct(next_path AS compared_at, 1 AS old, 0 AS new, array_contains(as_old, table_name) AS needed)
    ))"""
    hashes = _read_selected_records(drop_files, selection).withColumn(
        "record", F.unhex(F.sha2(F.to_json("fields"), 256))
    )
    changes = (
        join_lookup(hashes, batches, "file_path", "inner")
        .selectExpr("table_name", "record", comparison_sides_expr)
        .filter("needed")
        .groupBy(F.col("compared_at").alias("file_path"), "table_name", "record")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy("file_path", "table_name")
        .agg(
            F.expr("sum(new - least(old, new)) AS rows_added"),
            F.expr("sum(old - least(old, new)) AS rows_removed"),
            F.expr("sum(least(old, new)) AS rows_kept"),
        )
    )
    comparisons = batches.select(
        "file_path", F.explode("as_new").alias("table_name"), "previous_path"
    )
    return comparisons.join(changes, ["file_path", "table_name"], "left").fillna(0)


def build_status_history(drop_files: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per folder, order and interval of consecutive snapshots with one status."""
    batch_window = _batch_order_window()
    snapshots = (
        loadable_batches(drop_files)
        .filter(F.array_contains("table_names", ORDERS.name))
        .withColumns(
            {
                "table_names": F.lit([ORDERS.name]),
                "position": F.row_number().over(batch_window),
                "next_name": F.lead("file_name").over(batch_window),
            }
        )
    )
    statuses = (
        archives.select_table_records(
            _read_selected_records(drop_files, snapshots), ORDERS, "file_path"
        )
        .groupBy("file_path", "order_id")
        .agg(F.min("order_status").alias("order_status"))
    )
    # Orders are deduplicated above, so each window partition has at most one row per snapshot.
    window = Window.partitionBy("folder", "order_id").orderBy("position")
    position = F.col("position")
    status = F.col("order_status")
    is_continuation = (F.lag(position).over(window) == position - 1) & (
        F.lag(status).over(window) == status
    )
    timeline = join_lookup(statuses, snapshots, "file_path", "inner").withColumns(
        {
            "run_start": F.when(is_continuation, None).otherwise(F.col("file_name")),
            "next_status": F.when(
                F.lead(position).over(window) == position + 1,
                F.lead(status).over(window),
            ),
        }
    )
    intervals = timeline.withColumn(
        "valid_from", F.max("run_start").over(window)
    ).filter("NOT next_status <=> order_status")
    return intervals.selectExpr(
        "folder",
        "order_id",
        "valid_from",
        "next_name AS valid_to",
        "order_status",
        "CASE WHEN next_status IS NOT NULL THEN 'changed' WHEN next_name IS NOT NULL THEN 'removed' END AS ended_by",
    )


@job
def replay_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill staging from every folder's batches and flag tables that are stale because of a missing file."""
    return replay(Warehouse.at(spark, warehouse_dir), drops.open_drops(spark, data_dir))


@job
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and unchanged rows per snapshot. An update counts as one removal and one addition."""
    return compare_snapshots(drops.open_drops(spark, data_dir))


@job
def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the history of order statuses that each new snapshot would otherwise overwrite."""
    status_history = build_status_history(drops.open_drops(spark, data_dir))
    return Warehouse.at(spark, warehouse_dir).replace(
        HISTORY, "order_status", status_history
    )
