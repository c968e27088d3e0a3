"""Start streaming queries over Parquet directories, with checkpoints stored in the same warehouse as their output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from parcelvoice.schema import Table
from parcelvoice.session import configure_session
from parcelvoice.sources.tables import raw_path
from parcelvoice.sources.warehouse import STATE, Warehouse

# Rows can arrive arbitrarily late, so no watermark evicts state. RocksDB keeps that state on disk, off the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process available data and stop, or run indefinitely at interval ``every`` (e.g. "1 minute")."""

    every: str | None = None
    files_per_batch: int = 10_000


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, trigger_config: Pace
) -> DataFrame:
    """Stream rows from a single Parquet file, or from a directory's Parquet files as they arrive."""
    # The file source only accepts a single file if its path is a glob pattern.
    parent_dir, _, name = path.rpartition("/")
    reader = spark.readStream.option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.schema(schema).parquet(f"{parent_dir}/{{{name}}}")


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, trigger_config: Pace = Pace()
) -> DataFrame:
    """Read a raw table as a streaming DataFrame of string columns."""
    return stream_parquet(
        spark, raw_path(data_dir, table), table.staging_schema, trigger_config
    )


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Start the streaming query ``name``, resuming from its checkpoint in this warehouse if one exists."""
    configure_session(warehouse.spark, STREAM_DEFAULTS)
    writer = (
        writer.trigger(processingTime=trigger_config.every)
        if trigger_config.every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(STATE, name, "checkpoint")
    ).start()
