"""An incremental feed of new reviews, built by deduplicating full snapshots of each storefront's reviews.

The deduplication state keeps each review's digest until its live window expires. Older reviews that are resent are
checked against the stream's stored output instead, so duplicates are detected regardless of age.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelvoice.catalog import job
from parcelvoice.functions.dates import utc
from parcelvoice.operators.core import rejected_rows, to_core
from parcelvoice.operators.joins import filter_by_keys
from parcelvoice.schema import ORDER_REVIEWS, TIME
from parcelvoice.session import cached, run_in_parallel
from parcelvoice.sources import archives, drops
from parcelvoice.sources.warehouse import HISTORY, QUARANTINE, Warehouse
from parcelvoice.streaming.runner import Pace, start
from parcelvoice.streaming.state import StateTable
from parcelvoice.streaming.uploads import follow_in_order, read_queued_uploads

NAME = "review_feed"
ROUTE_TABLES = {"live": NAME, "late": "late_reviews"}
LIVE_DAYS = 14

# Deduplication key: records that match on all of these columns are the same review.
IDENTITY_SCHEMA = StructType(
    [*StructType().add("folder", "string"), *ORDER_REVIEWS.core_schema]
)
STORED_SCHEMA = (
    StructType([*IDENTITY_SCHEMA])
    .add("arrived_at", "timestamp_ntz")
    .add("route", "string")
    .add("digest", "binary")
)


def read_stored_reviews(
    warehouse: Warehouse, before_batch: int | None = None
) -> DataFrame:
    """Return the union of the live feed and the late-arriving reviews."""
    live_df, late_df = (
        warehouse.read_live(HISTORY, table, STORED_SCHEMA, before_batch)
        for table in ROUTE_TABLES.values()
    )
    return live_df.union(late_df)


def get_dedup_state(warehouse: Warehouse) -> StateTable:
    """Return the state table of ``digest`` and ``review_answer_timestamp`` for reviews still in their live window."""
    return StateTable(warehouse, NAME)


def _deduplicate_arrivals(records_df: DataFrame, live_until: Column) -> DataFrame:
    """Cast and deduplicate raw review records, keeping the earliest arrival and routing it as live or late."""
    reviews_df = to_core(records_df, ORDER_REVIEWS, kept=["folder", "arrived_at"])
    identity_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in IDENTITY_SCHEMA.names))
    )
    first_arrival = F.min(F.struct("arrived_at", *IDENTITY_SCHEMA.names)).alias("first")
    deduped_df = (
        reviews_df.groupBy(F.unhex(F.sha2(identity_json, 256)).alias("digest"))
        .agg(first_arrival)
        .select("digest", "first.*")
    )
    route = F.when(F.col("arrived_at") > live_until, "late").otherwise("live")
    return deduped_df.withColumn("route", route).select(*STORED_SCHEMA.names)


def start_review_feed(
    warehouse: Warehouse,
    queue: DataFrame,
    pace: Pace,
    data_dir: str,
    live_days: int = LIVE_DAYS,
) -> StreamingQuery:
    """Store each review from loadable batches once, as late if it first arrived over ``live_days`` after its answer.

    ``queue`` streams the uploads in ``data_dir`` chronologically. An out-of-order upload, dated before those of an
    earlier micro-batch, is still deduplicated but does not update the arrival time of reviews already stored.
    """
    live_until = F.col("review_answer_timestamp") + F.make_dt_interval(F.lit(live_days))
    dedup_state = get_dedup_state(warehouse)
    max_arrival_state = StateTable(warehouse, f"{NAME}/clock")

    def get_max_arrival_before(batch_id: int) -> Column:
        return utc(
            str(max_arrival_state.before(batch_id).first().arrived_at)
            if batch_id
            else TIME.least
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        uploads_df = drops.batches(
            read_queued_uploads(batch_df, data_dir)
        ).withColumnRenamed("modified_at", "arrived_at")
        previous_max_arrival = get_max_arrival_before(batch_id)
        stored_df = read_stored_reviews(warehouse, before_batch=batch_id)
        state_df = (dedup_state.before(batch_id) if batch_id else stored_df).select(
            "digest", "review_answer_timestamp"
        )
        metadata_columns = ["file_path", "folder", "arrived_at"]
        with cached(
            archives.read_table(
                uploads_df, ORDER_REVIEWS, metadata_columns, loadable_only=True
            )
        ) as records_df:
            warehouse.append_batch(
                QUARANTINE,
                NAME,
                rejected_rows(records_df, ORDER_REVIEWS).hint("rebalance"),
                batch_id,
            )
            max_arrival_state.store(
                batch_id,
                records_df.agg(
                    F.greatest(F.max("arrived_at"), previous_max_arrival).alias(
                        "arrived_at"
                    )
                ),
            )
            max_arrival = get_max_arrival_before(batch_id + 1)
            # The tables are sorted by folder, so the scan skips most data outside the folders that sent old reviews.
            folders_df = records_df.select("folder").distinct()
            expired_df = filter_by_keys(
                stored_df.filter(live_until < previous_max_arrival), folders_df
            ).select(*state_df.columns)
            unseen_df = _deduplicate_arrivals(records_df, live_until).join(
                state_df.union(expired_df), "digest", "anti"
            )
            with cached(unseen_df) as new_reviews_df:

                def append_route(route: str) -> None:
                    routed_df = new_reviews_df.filter(F.col("route") == route)
                    warehouse.append_batch(
                        HISTORY,
                        ROUTE_TABLES[route],
                        routed_df,
                        batch_id,
                        sort_by=["folder"],
                    )

                run_in_parallel(warehouse.spark, append_route, ROUTE_TABLES)
                dedup_state.store(
                    batch_id,
                    state_df.union(new_reviews_df.select(*state_df.columns)).filter(
                        live_until >= max_arrival
                    ),
                )

    return start(queue.writeStream.foreachBatch(process_batch), warehouse, NAME, pace)


@job
def stream_new_reviews(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit each review once when its first snapshot arrives, routing those over two weeks late to a separate table."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    follow_in_order(
        warehouse, data_dir, NAME, partial(start_review_feed, data_dir=data_dir), pace
    )
    return read_stored_reviews(warehouse).drop("digest")
