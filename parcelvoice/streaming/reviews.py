"""Streaming jobs that update the sentiment mart, daily topic counts and seller ratings as reviews arrive.

Each job precomputes its static lookup data once at startup, not once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelvoice.catalog import job
from parcelvoice.functions.dates import truncate_to_period
from parcelvoice.operators import facts, marts
from parcelvoice.operators.core import Layer, rejected_rows, to_core
from parcelvoice.operators.joins import expand_copies, join_lookup, filter_by_keys
from parcelvoice.operators.reviews import label_reviews
from parcelvoice.schema import ORDER_REVIEWS
from parcelvoice.session import cached, run_in_parallel, materialize
from parcelvoice.sources.tables import open_core
from parcelvoice.sources.warehouse import (
    ANALYTICS,
    QUARANTINE,
    STATE,
    KeyedTable,
    Warehouse,
    range_partition,
)
from parcelvoice.streaming.runner import Pace, start, stream_table
from parcelvoice.streaming.state import StateTable, deduplicate_stream

SENTIMENT_MART = "live_review_sentiment"
DAILY_TOPICS = "live_daily_topics"
SCORECARD = "live_seller_scorecard"


def _cluster_by_order(static_df: DataFrame) -> DataFrame:
    return range_partition(static_df, ["order_id"]).sortWithinPartitions("order_id")


def _filter_to_batch_orders(static_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter a static table to the orders in a micro-batch.

    For a table stored with ``_cluster_by_order``, this avoids shuffling the full table and often avoids scanning it.
    """
    return filter_by_keys(static_df, batch_df.select("order_id").distinct())


def start_sentiment_mart(
    warehouse: Warehouse, staged_df: DataFrame, core: Layer, pace: Pace = Pace()
) -> StreamingQuery:
    """Label, enrich and append incoming reviews to the mart, quarantining those that fail type casting."""
    order_context_df = materialize(
        _cluster_by_order(marts.order_context(core)), "order-context"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviews_df = to_core(batch_df, ORDER_REVIEWS)
        dfs_by_layer = {
            ANALYTICS: expand_copies(
                marts.review_sentiment_counted(
                    reviews_df, _filter_to_batch_orders(order_context_df, batch_df)
                ),
                "review_id",
            ),
            QUARANTINE: rejected_rows(batch_df, ORDER_REVIEWS).hint("rebalance"),
        }

        def write_layer(layer: str) -> None:
            warehouse.append_batch(layer, SENTIMENT_MART, dfs_by_layer[layer], batch_id)

        run_in_parallel(warehouse.spark, write_layer, dfs_by_layer)

    return start(
        staged_df.writeStream.foreachBatch(process_batch),
        warehouse,
        SENTIMENT_MART,
        pace,
    )


@job
def stream_sentiment_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Label and enrich reviews as they arrive, and return the sentiment mart that they are appended to."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staged_df = stream_table(spark, data_dir, ORDER_REVIEWS, pace)
    start_sentiment_mart(
        warehouse, staged_df, open_core(spark, data_dir), pace
    ).awaitTermination()
    return warehouse.read_live(ANALYTICS, SENTIMENT_MART, marts.SENTIMENT_SCHEMA)


def get_daily_topics_table(warehouse: Warehouse) -> KeyedTable:
    """Return the daily topic counts table, where each row records the last micro-batch that updated it."""
    key_columns = ["day", "customer_state", "customer_feedback_topic"]
    schema = """
        day date, customer_state string, customer_feedback_topic string, review_count long, avg_score double,
        score_sum long, last_batch long
    """
    return warehouse.keyed(
        ANALYTICS, DAILY_TOPICS, schema, key_columns, truncate_to_period("day", "year")
    )


def _merge_counts(table: KeyedTable, increments_df: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's ``reviews`` and ``scores`` to the stored totals. Idempotent if the batch is replayed."""

    def apply_increment(total_col: str, increment_col: str) -> Column:
        return F.zeroifnull(total_col) + F.when(
            F.col("last_batch") == batch_id, 0
        ).otherwise(F.col(increment_col))

    def update_counts(existing_df: DataFrame) -> DataFrame:
        return (
            increments_df.join(existing_df, list(table.key), "left")
            .withColumns(
                {
                    "review_count": apply_increment("review_count", "reviews"),
                    "score_sum": apply_increment("score_sum", "scores"),
                }
            )
            .withColumns(
                {
                    "avg_score": F.try_divide("score_sum", "review_count"),
                    "last_batch": F.lit(batch_id),
                }
            )
            .to(table.schema)
        )

    table.merge(increments_df.select(*table.key), update_counts)


def start_daily_topics(
    warehouse: Warehouse, staged_df: DataFrame, core: Layer, pace: Pace = Pace()
) -> StreamingQuery:
    """Count reviews per day, customer state and topic. Duplicates are dropped no matter how late they arrive."""
    table = get_daily_topics_table(warehouse)
    customer_states_df = materialize(
        _cluster_by_order(facts.order_facts(core).select("order_id", "customer_state")),
        "order-states",
    )
    # Keep a digest of each review in the deduplication state instead of its full text.
    reviews_df = label_reviews(to_core(staged_df, ORDER_REVIEWS)).select(
        F.unhex(F.sha2(F.to_json(F.struct(*ORDER_REVIEWS.columns)), 256)).alias(
            "digest"
        ),
        F.to_date("review_answer_timestamp").alias("day"),
        "order_id",
        "customer_feedback_topic",
        "review_score",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate before the join so that even a hot order key has only one row per day and topic.
        per_order_df = batch_df.groupBy(
            "order_id", "day", "customer_feedback_topic"
        ).agg(F.count("*").alias("reviews"), F.sum("review_score").alias("scores"))
        per_order_df = warehouse.replace(STATE, f"{DAILY_TOPICS}/arrived", per_order_df)
        increments_df = (
            join_lookup(
                per_order_df,
                _filter_to_batch_orders(customer_states_df, per_order_df),
                "order_id",
                defaults={"customer_state": ""},
            )
            .groupBy(*table.key)
            .agg(F.sum("reviews").alias("reviews"), F.sum("scores").alias("scores"))
        )
        _merge_counts(
            table,
            warehouse.replace(STATE, f"{DAILY_TOPICS}/added", increments_df),
            batch_id,
        )

    return start(
        deduplicate_stream(reviews_df).writeStream.foreachBatch(process_batch),
        warehouse,
        DAILY_TOPICS,
        pace,
    )


@job
def stream_daily_topics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return live daily counts of feedback topics per customer state."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staged_df = stream_table(spark, data_dir, ORDER_REVIEWS, pace)
    start_daily_topics(
        warehouse, staged_df, open_core(spark, data_dir), pace
    ).awaitTermination()
    return get_daily_topics_table(warehouse).read().drop("score_sum", "last_batch")


def _update_seller_totals(
    totals_df: DataFrame, lines_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Add a micro-batch to the seller totals. The null ``seller_id`` row sums all reviews for the marketplace mean."""
    per_order_df = events_df.groupBy("order_id").agg(
        F.sum("weight").alias("weight"),
        F.count("review_score").alias("reviews"),
        F.sum("review_score").alias("scores"),
    )
    seller_increments_df = join_lookup(
        _filter_to_batch_orders(lines_df, events_df), per_order_df, "order_id", "inner"
    ).selectExpr(
        "seller_id",
        "double(lines) * weight AS lines",
        "double(late_lines) * weight AS late_lines",
        "double(lines) * scores AS score_sum",
    )
    marketplace_increments_df = per_order_df.selectExpr(
        "double(reviews) AS lines", "double(scores) AS score_sum"
    )
    increments_df = seller_increments_df.unionByName(
        marketplace_increments_df, allowMissingColumns=True
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in totals_df.columns if name != "seller_id"
    )
    return (
        totals_df.unionByName(increments_df, allowMissingColumns=True)
        .groupBy("seller_id")
        .agg(*sum_exprs)
    )


def start_seller_scorecard(
    warehouse: Warehouse, staged_df: DataFrame, core: Layer, pace: Pace = Pace()
) -> StreamingQuery:
    """Update the scorecard incrementally from stored running totals, without rereading earlier reviews.

    The totals are based on a snapshot of items and orders, taken at the stream's first start and stored alongside them.
    """
    totals_state = StateTable(warehouse, SCORECARD)
    lines_table = f"{SCORECARD}/lines"

    def publish_scorecard(totals_df: DataFrame) -> None:
        mean_score = (
            totals_df.filter("seller_id IS NULL")
            .agg(F.expr("sum(score_sum) / sum(lines)"))
            .scalar()
        )
        sellers_df = totals_df.filter("seller_id IS NOT NULL").withColumn(
            "scored_lines", F.col("lines")
        )
        warehouse.replace(
            ANALYTICS, SCORECARD, marts.rate_sellers(sellers_df, mean_score)
        )

    if not warehouse.has(STATE, lines_table):
        warehouse.replace(
            STATE, lines_table, _cluster_by_order(marts.seller_order_lines(core))
        )
    lines_df = warehouse.read(STATE, lines_table)
    initial_totals_df = lines_df.groupBy("seller_id").agg(
        F.expr("count(*) AS orders"),
        F.expr("double(sum(lines)) AS lines"),
        F.expr("double(sum(late_lines)) AS late_lines"),
        F.expr("0D AS score_sum"),
    )
    if not warehouse.has(ANALYTICS, SCORECARD):
        publish_scorecard(initial_totals_df)

    # An unreviewed order counts once, with score 0. Each review adds a count; the first also retracts the initial one.
    reviews_df = to_core(staged_df, ORDER_REVIEWS).select(
        "order_id", "review_score", F.lit(1).alias("weight")
    )
    retractions_df = deduplicate_stream(reviews_df.select("order_id")).withColumn(
        "weight", F.lit(-1)
    )
    events_df = reviews_df.unionByName(retractions_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals_df = (
            totals_state.before(batch_id) if batch_id else initial_totals_df
        )
        with cached(batch_df):
            publish_scorecard(
                totals_state.store(
                    batch_id,
                    _update_seller_totals(previous_totals_df, lines_df, batch_df),
                )
            )

    return start(
        events_df.writeStream.foreachBatch(process_batch), warehouse, SCORECARD, pace
    )


@job
def stream_seller_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep seller ratings current as reviews arrive, and return the stored scorecard."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staged_df = stream_table(spark, data_dir, ORDER_REVIEWS, pace)
    start_seller_scorecard(
        warehouse, staged_df, open_core(spark, data_dir), pace
    ).awaitTermination()
    return warehouse.read(ANALYTICS, SCORECARD)
