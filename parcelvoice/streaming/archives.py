"""Ingest batch archives into the raw history tables as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelvoice.catalog import job
from parcelvoice.schema import ORDERS, TABLES, Table
from parcelvoice.session import cached, run_in_parallel
from parcelvoice.sources import archives, drops
from parcelvoice.sources.warehouse import AUDIT, HISTORY, Warehouse
from parcelvoice.streaming.runner import Pace, start
from parcelvoice.streaming.uploads import follow_uploads

NAME = "archive_ingest"
LEDGER = "ingested_batches"


def start_archive_ingest(
    warehouse: Warehouse, drop_files: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Append each loadable batch's records to the eleven history tables, and all validation results to the ledger."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation_df = warehouse.append_batch(
            AUDIT, LEDGER, archives.check_batches(batch_df), batch_id
        )
        with cached(
            archives.read_records(
                batch_df.join(archives.get_loadable_exports(validation_df), "file_path")
            )
        ) as records_df:

            def append_history(table: Table) -> None:
                table_df = archives.select_table_records(
                    records_df, table, "file_path"
                ).hint("rebalance", "file_path")
                warehouse.append_batch(HISTORY, table.name, table_df, batch_id)

            run_in_parallel(warehouse.spark, append_history, TABLES)

    return start(
        drops.batches(drop_files).writeStream.foreachBatch(process_batch),
        warehouse,
        NAME,
        pace,
    )


def read_history_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read all ingested records of a table, with the ``file_path`` of their source archive."""
    return warehouse.read_live(
        HISTORY, table.name, table.staging_schema.add("file_path", "string")
    )


def build_ingest_report(warehouse: Warehouse) -> DataFrame:
    """Report the outcome (loaded or refused) and history row counts for each batch in the ledger."""
    history_dfs = (
        read_history_table(warehouse, table).select(
            "file_path", F.lit(table == ORDERS).alias("is_order")
        )
        for table in TABLES
    )
    counts_df = (
        reduce(DataFrame.union, history_dfs)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if("is_order").alias("stored_orders"),
        )
    )
    ledger_df = warehouse.read_live(AUDIT, LEDGER, "file_path string, loadable boolean")
    outcomes_df = ledger_df.selectExpr(
        "file_path", "if(loadable, 'loaded', 'refused') AS outcome"
    )
    return outcomes_df.join(counts_df, "file_path", "left").fillna(0)


@job
def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load every batch archive into the history layer exactly once, and report the outcome of each."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    follow_uploads(warehouse, data_dir, NAME, start_archive_ingest, pace)
    return build_ingest_report(warehouse)
