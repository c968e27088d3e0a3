"""Read tables from a data directory containing either a warehouse or a set of raw tables.

Raw tables are string-typed Parquet copies of the exports, named ``raw_<table>.parquet``. They serve as a staging layer.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from parcelvoice.operators.core import Layer, build_core_layer
from parcelvoice.schema import Table
from parcelvoice.sources import files
from parcelvoice.sources.warehouse import CORE, STAGING, Warehouse


def raw_path(data_dir: str, table: Table) -> str:
    return files.join(data_dir, f"raw_{table.name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> Layer:
    return Layer(
        lambda table: spark.read.schema(table.staging_schema).parquet(
            raw_path(data_dir, table)
        )
    )


def read_stored_staging(warehouse: Warehouse) -> Layer:
    return Layer(
        lambda table: warehouse.read(STAGING, table.name, table.staging_schema).select(
            *table.columns
        )
    )


def read_stored_core(warehouse: Warehouse) -> Layer:
    return Layer(lambda table: warehouse.read(CORE, table.name, table.core_schema))


def open_staging(spark: SparkSession, data_dir: str) -> Layer:
    """Return the string-typed staging tables of a data directory."""
    warehouse = Warehouse(spark, data_dir)
    if files.exists(spark, warehouse.path(STAGING)):
        return read_stored_staging(warehouse)
    return read_raw_tables(spark, data_dir)


def open_core(spark: SparkSession, data_dir: str) -> Layer:
    """Return the typed tables of a data directory: the stored core layer if present, otherwise staging cast on read."""
    warehouse = Warehouse(spark, data_dir)
    if files.exists(spark, warehouse.path(CORE)):
        return read_stored_core(warehouse)
    return build_core_layer(open_staging(spark, data_dir))
