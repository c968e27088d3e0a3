"""Load the core layer as typed, sorted tables and quarantine rows that fail type conversion."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice import schema
from parcelvoice.catalog import job
from parcelvoice.operators.core import Layer, rejected_rows, to_core
from parcelvoice.schema import TABLES, TEXT, Table
from parcelvoice.session import run_in_parallel, create_small_df
from parcelvoice.sources.tables import open_staging
from parcelvoice.sources.warehouse import (
    CORE,
    QUARANTINE,
    Warehouse,
    range_partition,
    row_counts,
)

log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when the core and quarantine row counts do not sum to the staging row count."""


class CoreCounts(NamedTuple):
    table_name: str
    staging_rows: int
    core_rows: int
    rejected_rows: int


class StrictOutcome(NamedTuple):
    table_name: str
    position: int
    status: str
    row_count: int | None = None
    bad_rows: int | None = None
    error: str | None = None


def _write_core(warehouse: Warehouse, staged: DataFrame, table: Table) -> DataFrame:
    if any(table.field(name).kind != TEXT for name in table.sort_by):
        # The sort key must be parsed before the shuffle anyway, and timestamps shuffle in fewer bytes than strings.
        return warehouse.replace(
            CORE, table.name, to_core(staged, table), table.sort_by
        )
    # Computing range boundaries takes an extra pass. Partition before casting so that pass does no parsing.
    partitioned_df = range_partition(staged, table.sort_by)
    return warehouse.replace(
        CORE,
        table.name,
        to_core(partitioned_df, table).sortWithinPartitions(*table.sort_by),
    )


def _write_quarantine(
    warehouse: Warehouse, staged: DataFrame, table: Table
) -> DataFrame:
    return warehouse.replace(
        QUARANTINE, table.name, rejected_rows(staged, table).hint("rebalance")
    )


def write_core_and_quarantine(
    warehouse: Warehouse, staged: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return a core table and its quarantine table. String-only tables skip the quarantine write."""
    if not table.typed_fields:
        return _write_core(warehouse, staged, table), rejected_rows(staged, table)
    writers = [_write_core, _write_quarantine]
    return tuple(
        run_in_parallel(
            warehouse.spark, lambda write: write(warehouse, staged, table), writers
        )
    )


def load_core(warehouse: Warehouse, staging: Layer) -> list[CoreCounts]:
    """Overwrite all core tables and reconcile core and quarantine row counts against staging."""

    def load_table(table: Table) -> CoreCounts:
        staged = staging[table.name]
        counts = CoreCounts(
            table.name,
            *row_counts(staged, *write_core_and_quarantine(warehouse, staged, table)),
        )
        if counts.staging_rows != counts.core_rows + counts.rejected_rows:
            raise RowCountMismatchError(counts)
        log.info(
            "core.%s holds %d rows; %d were rejected",
            table.name,
            counts.core_rows,
            counts.rejected_rows,
        )
        return counts

    return run_in_parallel(warehouse.spark, load_table, TABLES)


def load_core_strict(warehouse: Warehouse, staging: Layer) -> list[StrictOutcome]:
    """Overwrite core tables in order until one has an invalid row. That table and all later ones are unchanged."""
    outcomes = []
    for position, table in enumerate(TABLES, 1):
        if outcomes and outcomes[-1].status != "loaded":
            outcomes.append(StrictOutcome(table.name, position, "not_run"))
            continue
        staged = staging[table.name]
        bad_row_count, violation = (
            rejected_rows(staged, table)
            .agg(F.count("*"), F.min(F.get("offences", 0)))
            .first()
        )
        if bad_row_count:
            error = f"{violation.column_name}: {violation.raw_value!r} is {violation.reason.replace('_', ' ')}"
            log.error(
                "core.%s has %d bad rows, for example %s",
                table.name,
                bad_row_count,
                error,
            )
            outcomes.append(
                StrictOutcome(
                    table.name, position, "failed", bad_rows=bad_row_count, error=error
                )
            )
        else:
            row_count = _write_core(warehouse, staged, table).count()
            outcomes.append(StrictOutcome(table.name, position, "loaded", row_count))
    return outcomes


@job
def transform_to_core(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the core layer and report the reconciled staging, core and rejected row counts per table."""
    counts = load_core(
        Warehouse.at(spark, warehouse_dir), open_staging(spark, data_dir)
    )
    return create_small_df(
        spark,
        counts,
        "table_name string, staging_rows long, core_rows long, rejected_rows long",
    )


@job
def strict_core_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the core layer, failing fast on invalid rows, and report each table as loaded, failed or not run."""
    outcomes = load_core_strict(
        Warehouse.at(spark, warehouse_dir), open_staging(spark, data_dir)
    )
    report_schema = "table_name string, position int, status string, row_count long, bad_rows long, error string"
    return create_small_df(spark, outcomes, report_schema)


def _reload_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    core_df, _ = write_core_and_quarantine(
        Warehouse.at(spark, warehouse_dir),
        open_staging(spark, data_dir)[table.name],
        table,
    )
    return core_df


@job
def core_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the customer delivery records, exactly as exported."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.CUSTOMERS)


@job
def core_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the orders, parsing the five lifecycle timestamps as UTC."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.ORDERS)


@job
def core_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the order items, with typed item numbers, deadlines and amounts."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.ORDER_ITEMS)


@job
def core_order_reviews(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the reviews, with typed scores and timestamps and null for missing comments."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.ORDER_REVIEWS)


@job
def core_order_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the payments, with typed sequence numbers, instalments and values."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.ORDER_PAYMENTS)


@job
def core_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the product catalogue, with a nullable category and typed measurements."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.PRODUCTS)


@job
def core_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the sellers, exactly as exported."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.SELLERS)


@job
def core_geolocation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the geolocation points for each zip code prefix, with numeric coordinates."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.GEOLOCATION)


@job
def core_category_translation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the English category names, exactly as exported."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.CATEGORY_TRANSLATION)


@job
def core_mql(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the marketing qualified leads, with nullable contact timestamp and origin."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.MQL)


@job
def core_closed_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the closed deals, keeping nine of the fourteen source columns."""
    return _reload_table(spark, data_dir, warehouse_dir, schema.CLOSED_DEALS)
