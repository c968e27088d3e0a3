"""Run streaming queries over a data directory's uploads, stored either as a table or in drop folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelvoice.functions.dates import truncate_to_period, utc
from parcelvoice.session import cached
from parcelvoice.sources import drops
from parcelvoice.sources.listing import list_files
from parcelvoice.sources.warehouse import STATE, Warehouse
from parcelvoice.streaming.runner import Pace, start, stream_parquet

StartStream = Callable[[Warehouse, DataFrame, Pace], StreamingQuery]


def note_arrivals(warehouse: Warehouse, drop_root: str, arrivals: str) -> None:
    """Append newly discovered batches in the drop folders to the ``arrivals`` manifest table.

    Streams read this manifest because Spark's file source would skip hidden and empty files in the folders.
    """
    existing_df = warehouse.read_live(STATE, arrivals, drops.STORED_UPLOADS_SCHEMA)
    new_df = drops.batches(list_files(warehouse.spark, drop_root)).join(
        existing_df, "file_path", "anti"
    )
    if not (warehouse.has(STATE, arrivals) and new_df.isEmpty()):
        new_df.select(*existing_df.columns).hint("rebalance").write.mode(
            "append"
        ).parquet(warehouse.path(STATE, arrivals))


def queue_by_week(warehouse: Warehouse, data_dir: str, queue: str) -> None:
    """Append new batches in ``data_dir`` to ``queue``, writing one file of paths per week, oldest first."""
    existing_df = warehouse.read_live(STATE, queue, drops.STORED_UPLOADS_SCHEMA)
    new_df = (
        drops.batches(drops.open_drops(warehouse.spark, data_dir))
        .drop("content")
        .join(existing_df, "file_path", "anti")
    )
    with cached(
        new_df.withColumn("week", truncate_to_period("modified_at", "week"))
    ) as pending_df:
        for (week,) in pending_df.select("week").distinct().orderBy("week").collect():
            week_df = pending_df.filter(F.col("week").eqNullSafe(week))
            week_df.repartition(1).write.mode("append").parquet(
                warehouse.path(STATE, queue)
            )


def read_queued_uploads(queued_df: DataFrame, data_dir: str) -> DataFrame:
    """Return the uploads referenced by the queue rows. A table source is only scanned over their time range."""
    if not drops.has_drop_table(queued_df.sparkSession, data_dir):
        return queued_df
    modified_at = F.col("modified_at")
    min_ts, max_ts = map(
        utc,
        queued_df.agg(
            F.min(modified_at).cast("string"), F.max(modified_at).cast("string")
        ).first(),
    )
    uploads_df = drops.open_drops(queued_df.sparkSession, data_dir).filter(
        modified_at.between(min_ts, max_ts) | modified_at.isNull()
    )
    return uploads_df.join(queued_df.select("file_path"), "file_path", "semi")


def _await_termination(
    query: StreamingQuery,
    warehouse: Warehouse,
    name: str,
    poll: Callable[[], None],
    trigger: Pace,
) -> None:
    """Wait for the query to terminate. With an interval trigger, a second query polls for uploads at that interval."""
    queries = [query]
    try:
        if trigger.every:
            ticks_df = (
                warehouse.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            queries.append(
                start(
                    ticks_df.writeStream.foreachBatch(lambda *_: poll()),
                    warehouse,
                    f"{name}/watch",
                    trigger,
                )
            )
        while not any(active_query.awaitTermination(1) for active_query in queries):
            pass
    finally:
        for active_query in queries:
            active_query.stop()


def follow_uploads(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    start_stream: StartStream,
    trigger: Pace,
) -> None:
    """Run the stream ``name`` over the uploads, with no ordering guarantee."""
    spark = warehouse.spark
    arrivals = f"{name}/arrivals"
    if drops.has_drop_table(spark, data_dir):
        uploads_df = stream_parquet(
            spark, drops.drop_files_path(data_dir), drops.DROP_FILES_SCHEMA, trigger
        )
        start_stream(warehouse, uploads_df, trigger).awaitTermination()
        return
    poll = partial(note_arrivals, warehouse, data_dir, arrivals)
    poll()
    uploads_df = stream_parquet(
        spark, warehouse.path(STATE, arrivals), drops.STORED_UPLOADS_SCHEMA, trigger
    )
    _await_termination(
        start_stream(warehouse, uploads_df, trigger), warehouse, name, poll, trigger
    )


def follow_in_order(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    start_stream: StartStream,
    trigger: Pace,
) -> None:
    """Run the stream ``name`` over a chronological queue of uploads, with at most one week per micro-batch."""
    queue = f"{name}/queue"
    single_file_trigger = replace(trigger, files_per_batch=1)
    poll = partial(queue_by_week, warehouse, data_dir, queue)
    poll()
    queued_df = stream_parquet(
        warehouse.spark,
        warehouse.path(STATE, queue),
        drops.STORED_UPLOADS_SCHEMA,
        single_file_trigger,
    )
    _await_termination(
        start_stream(warehouse, queued_df, trigger), warehouse, name, poll, trigger
    )
