"""Daily refresh pipeline: archives to lake, staging, core and marts, resumable from the failed stage."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelvoice.catalog import job
from parcelvoice.operators.core import Layer
from parcelvoice.plans import ingest, staging
from parcelvoice.plans.analytics import (
    MARTS,
    Mart,
    MartBuildError,
    get_failed_marts,
    write_marts,
)
from parcelvoice.plans.core import load_core
from parcelvoice.schema import CATEGORY_TRANSLATION, TABLES
from parcelvoice.session import create_small_df
from parcelvoice.sources import files
from parcelvoice.sources.drops import open_drops
from parcelvoice.sources.tables import (
    read_raw_tables,
    read_stored_core,
    read_stored_staging,
)
from parcelvoice.sources.warehouse import (
    ANALYTICS,
    AUDIT,
    CORE,
    LAKE,
    STAGING,
    Warehouse,
    row_counts,
)

log = logging.getLogger(__name__)


class NoLoadableBatchError(RuntimeError):
    """No drop folder has a loadable batch. No table was modified, and an immediate retry would not help."""


class Stage(NamedTuple):
    """An idempotent step that reads only persisted upstream output and returns row counts by table."""

    layer: str
    run: Callable[[], dict[str, int]]


def _get_layer_version(stored_tables: Layer) -> str:
    """Hash the layer's file paths. Every write uses new file names, so overwriting any table changes the hash."""
    paths = sorted(
        path for table in TABLES for path in stored_tables[table.name].inputFiles()
    )
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def _build_modelling_stages(warehouse: Warehouse, marts: Sequence[Mart]) -> list[Stage]:
    def run_core() -> dict[str, int]:
        return {
            counts.table_name: counts.core_rows
            for counts in load_core(warehouse, read_stored_staging(warehouse))
        }

    def run_analytics() -> dict[str, int]:
        tables = read_stored_core(warehouse)
        results = write_marts(warehouse, tables, marts, _get_layer_version(tables))
        if failed_marts := get_failed_marts(results):
            raise MartBuildError(", ".join(failed_marts))
        return {result.mart_name: result.row_count for result in results}

    return [Stage(CORE, run_core), Stage(ANALYTICS, run_analytics)]


def _has_data(warehouse: Warehouse) -> bool:
    table_ids = [(layer, table.name) for layer in (STAGING, CORE) for table in TABLES]
    table_ids += [(ANALYTICS, mart.name) for mart in MARTS]
    return any(
        row_counts(
            *(
                warehouse.read(*table_id)
                for table_id in table_ids
                if warehouse.has(*table_id)
            )
        )
    )


def build_stages_from_archives(
    warehouse: Warehouse,
    drop_files: DataFrame,
    marts: Sequence[Mart] = MARTS,
    allow_empty: bool = True,
) -> list[Stage]:
    """Build the refresh stages for a snapshot of each drop folder's latest batch, where that batch is loadable.

    If none is, the lake stage raises ``NoLoadableBatchError``, unless ``allow_empty`` is set and the warehouse is empty.
    """

    def run_lake() -> dict[str, int]:
        if not ingest.land_snapshot(warehouse, drop_files) and (
            not allow_empty or _has_data(warehouse)
        ):
            raise NoLoadableBatchError(
                f"No drop folder has a loadable batch; see {warehouse.path(AUDIT, 'batch_checks')}"
            )
        return {}

    def run_staging() -> dict[str, int]:
        # Deduplicate the translation table, since every archive contains a full copy.
        exports = ingest.list_snapshot_exports(warehouse)
        dedup_tables = [CATEGORY_TRANSLATION]
        return staging.load_exports(
            warehouse, exports, skip_missing=False, distinct=dedup_tables, checked=True
        )

    return [
        Stage(LAKE, run_lake),
        Stage(STAGING, run_staging),
        *_build_modelling_stages(warehouse, marts),
    ]


def build_stages_from_tables(
    warehouse: Warehouse, tables: Layer, marts: Sequence[Mart] = MARTS
) -> list[Stage]:
    """Build the refresh stages for a snapshot of tables whose columns are all strings."""
    return [
        Stage(STAGING, lambda: staging.load_tables(warehouse, tables)),
        *_build_modelling_stages(warehouse, marts),
    ]


def _begin_attempt(warehouse: Warehouse, run_id: str) -> tuple[str, int]:
    """Record a new attempt, and return the run's checkpoint directory and the attempt number.

    Only the warehouse's latest run can be resumed, because each run overwrites the tables of earlier runs.
    """
    spark = warehouse.spark
    runs_root = warehouse.path(AUDIT, "runs")
    run_number = max(
        (int(name) for name in files.list_names(spark, runs_root) if name.isdigit()),
        default=0,
    )
    first_attempt_path = files.join(runs_root, str(run_number), "attempt-1")
    if not (
        files.exists(spark, first_attempt_path)
        and files.read_text(spark, first_attempt_path) == run_id
    ):
        run_number += 1
    run_dir = files.join(runs_root, str(run_number))
    attempt = 1
    while files.exists(spark, files.join(run_dir, f"attempt-{attempt}")):
        attempt += 1
    files.create_text_file(spark, files.join(run_dir, f"attempt-{attempt}"), run_id)
    return run_dir, attempt


def _run_pending_stages(
    warehouse: Warehouse, stages: Sequence[Stage], run_id: str
) -> DataFrame:
    """Run the stages that have no checkpoint for this run."""
    spark = warehouse.spark
    run_dir, attempt = _begin_attempt(warehouse, run_id)
    report = []
    for stage in stages:
        checkpoint_path = files.join(run_dir, f"{stage.layer}.json")
        if files.exists(spark, checkpoint_path):
            log.info("The %s stage is already finished", stage.layer)
        else:
            files.create_text_file(
                spark,
                checkpoint_path,
                json.dumps({"attempt": attempt, "row_counts": stage.run()}),
            )
        checkpoint = json.loads(files.read_text(spark, checkpoint_path))
        report += [
            (stage.layer, name, checkpoint["attempt"], count)
            for name, count in checkpoint["row_counts"].items()
        ]
    return create_small_df(
        spark, report, "layer string, table_name string, written_in int, row_count long"
    )


def refresh(
    warehouse: Warehouse,
    stages: Sequence[Stage],
    run_id: str | None = None,
    retries: int = 0,
) -> DataFrame:
    """Run the stages in order, and return each table's row count and the attempt that wrote it.

    Completed stages are checkpointed under ``audit/runs``. Retries skip those stages, as does a later call with the
    same ``run_id``, such as the run date. A different or omitted ``run_id`` triggers a full refresh.
    """
    run_id = run_id or uuid.uuid4().hex
    for _ in range(retries):
        try:
            return _run_pending_stages(warehouse, stages, run_id)
        except NoLoadableBatchError:
            raise
        except Exception as error:
            log.warning("Run %s stopped and is tried again: %s", run_id, error)
    return _run_pending_stages(warehouse, stages, run_id)


@job
def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    retries: int = 1,
    allow_empty: bool = True,
) -> DataFrame:
    """Rebuild the whole warehouse from the newest batch of each drop folder, and list every table's size."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    stages = build_stages_from_archives(
        warehouse, open_drops(spark, data_dir), allow_empty=allow_empty
    )
    return refresh(warehouse, stages, run_id, retries).drop("written_in")


@job
def table_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
    retries: int = 1,
) -> DataFrame:
    """Rebuild the whole warehouse from raw tables, and list every table's size."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    stages = build_stages_from_tables(warehouse, read_raw_tables(spark, data_dir))
    return refresh(warehouse, stages, run_id, retries).drop("written_in")
