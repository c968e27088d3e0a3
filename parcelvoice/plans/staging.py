"""Load exports into the staging layer as strings, without sorting or transforming them."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.operators.core import Layer
from parcelvoice.schema import TABLES, Table
from parcelvoice.session import run_in_parallel, create_small_df
from parcelvoice.sources.csv_files import SPLIT_BYTES, read_exports
from parcelvoice.sources.lake import list_exports
from parcelvoice.sources.warehouse import STAGING, Warehouse, row_counts

log = logging.getLogger(__name__)

# Task sizing: the estimated cost of opening a file, in bytes read, and the minimum target size of a task.
OPEN_COST_BYTES = 64 << 10
MIN_TASK_BYTES = 4 << 20


def _compute_task_count(spark: SparkSession, file_count: int, total_bytes: int) -> int:
    """Return a task count that targets one task per core, subject to minimum and maximum task sizes."""
    cost_bytes = total_bytes + file_count * OPEN_COST_BYTES
    bytes_per_task = min(
        max(cost_bytes / spark.sparkContext.defaultParallelism, MIN_TASK_BYTES),
        4 * SPLIT_BYTES,
    )
    return max(math.ceil(cost_bytes / bytes_per_task), 1)


def get_export_sizes(exports: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Return the file count, total bytes and largest file size for each table that has files in ``exports``."""
    known_exports = exports.filter(
        F.col("table_name").isin([table.name for table in TABLES])
    )
    size_stats = F.struct(F.count("*"), F.sum("size_bytes"), F.max("size_bytes"))
    return dict(known_exports.groupBy("table_name").agg(size_stats).collect())


def read_exports_by_size(
    exports: DataFrame,
    table: Table,
    sizes: Mapping[str, tuple[int, int, int]],
    split_bytes: int = SPLIT_BYTES,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Read one table's exports, deriving the task count from the ``sizes`` returned by ``get_export_sizes``."""
    file_count, total_bytes, max_file_bytes = sizes.get(table.name, (0, 0, 0))
    split_size = split_bytes if max_file_bytes > split_bytes else None
    task_count = _compute_task_count(exports.sparkSession, file_count, total_bytes)
    return read_exports(
        exports.filter(F.col("table_name") == table.name),
        table,
        split_size,
        task_count,
        labels,
    )


def _count_stored_rows(stored_tables: Mapping[str, DataFrame]) -> dict[str, int]:
    counts = dict(zip(stored_tables, row_counts(*stored_tables.values())))
    for name, count in counts.items():
        log.info("staging.%s holds %d rows", name, count)
    return counts


def load_exports(
    warehouse: Warehouse,
    exports: DataFrame,
    skip_missing: bool = True,
    distinct: Collection[Table] = (),
    split_bytes: int = SPLIT_BYTES,
    checked: bool = False,
) -> dict[str, int | None]:
    """Overwrite each staging table from its files in ``exports`` (``table_name``, ``path``, ``size_bytes``).

    Returns the stored row counts. A table without files is left unchanged and reported as None, or is truncated if
    ``skip_missing`` is false. Tables in ``distinct`` are deduplicated.

    An unreadable file fails the load and leaves existing tables intact: if any target table exists, all exports are
    parsed once before the first overwrite, unless ``checked`` marks them as already validated.
    """
    sizes = get_export_sizes(exports)

    def read(table: Table) -> DataFrame:
        return read_exports_by_size(exports, table, sizes, split_bytes)

    def load(table: Table) -> DataFrame:
        return warehouse.replace(
            STAGING,
            table.name,
            read(table).distinct() if table in distinct else read(table),
        )

    targets = {
        table.name: table for table in TABLES if table.name in sizes or not skip_missing
    }
    if skipped := [table.name for table in TABLES if table.name not in targets]:
        log.warning(
            "These tables have no export and keep their old rows: %s",
            ", ".join(skipped),
        )
    if not checked and any(warehouse.has(STAGING, name) for name in targets):
        run_in_parallel(
            warehouse.spark, lambda table: read(table).count(), targets.values()
        )
    counts = _count_stored_rows(
        dict(zip(targets, run_in_parallel(warehouse.spark, load, targets.values())))
    )
    return {table.name: counts.get(table.name) for table in TABLES}


def load_lake(warehouse: Warehouse, lake_dir: str) -> dict[str, int | None]:
    """Load all exports in a lake folder into staging."""
    return load_exports(warehouse, list_exports(warehouse.spark, lake_dir))


def load_tables(warehouse: Warehouse, tables: Layer) -> dict[str, int]:
    """Overwrite the staging layer with all-string tables. Nulls are filled with '' to match the exports."""

    def load(table: Table) -> tuple[str, DataFrame]:
        return table.name, warehouse.replace(
            STAGING, table.name, tables[table.name].fillna("")
        )

    return _count_stored_rows(dict(run_in_parallel(warehouse.spark, load, TABLES)))


@job
def lake_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports of a lake folder into staging, and report which tables were loaded or skipped."""
    counts = load_lake(Warehouse.at(spark, warehouse_dir), data_dir)
    report = (
        (name, "skipped" if count is None else "loaded", count)
        for name, count in counts.items()
    )
    return create_small_df(
        spark, report, "table_name string, status string, row_count long"
    )
