"""Streaming jobs over order updates: the live overdue orders table, and alerts on late deliveries with a low score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelvoice.catalog import job
from parcelvoice.functions.dates import SECONDS_PER_DAY, days_between, seconds_between
from parcelvoice.functions.lexicon import LOW_SCORE
from parcelvoice.operators.core import to_core
from parcelvoice.operators.facts import FINAL_STATUSES, latest_order_version
from parcelvoice.schema import ORDER_REVIEWS, ORDERS
from parcelvoice.sources.warehouse import ANALYTICS, Warehouse
from parcelvoice.streaming.runner import Pace, start, stream_table
from parcelvoice.streaming.state import StateTable, deduplicate_stream

OVERDUE = "live_overdue_orders"
OVERDUE_SCHEMA = "order_id string, order_status string, promised_at timestamp_ntz, days_overdue long, waiting_on string"
ALERTS = "late_delivery_alerts"
ALERTS_SCHEMA = "order_id string, review_id string, answered_at timestamp_ntz, review_score smallint, days_delay long"


def _update_open_orders(
    previous_df: DataFrame | None, updates_df: DataFrame
) -> DataFrame:
    """Return each open order's ``version`` after a micro-batch, plus a null-key sentinel row holding the ``clock``."""
    df = updates_df.selectExpr(
        "explode(array(order_id, null)) AS order_id", "version", "clock"
    )
    if previous_df is not None:
        df = df.unionByName(previous_df)
    merged_df = df.groupBy("order_id").agg(
        F.max("version").alias("version"), F.max("clock").alias("clock")
    )
    is_open = F.isnull("version.order_delivered_customer_date") & ~F.col(
        "version.order_status"
    ).isin(*FINAL_STATUSES)
    return merged_df.filter(is_open | F.isnull("order_id"))


def _find_overdue_orders(open_orders_df: DataFrame) -> DataFrame:
    promised_at = F.col("version.order_estimated_delivery_date")
    return (
        open_orders_df.withColumn("now", open_orders_df.agg(F.max("clock")).scalar())
        .filter(F.isnotnull("order_id") & (promised_at < F.col("now")))
        .select(
            "order_id",
            "version.order_status",
            promised_at.alias("promised_at"),
            days_between(promised_at, "now").alias("days_overdue"),
            F.expr(
                "if(version.order_delivered_carrier_date IS NULL, 'seller', 'carrier') AS waiting_on"
            ),
        )
    )


def start_overdue_orders(
    warehouse: Warehouse, staged_df: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the table of undelivered orders past their promised date, as of the latest purchase time seen.

    Streaming state holds the most advanced version of every order, so a late, stale update cannot revert it. Only open
    orders, a small fraction of the total, are rewritten on each micro-batch.
    """
    open_orders_state = StateTable(warehouse, OVERDUE)
    versions_df = (
        to_core(staged_df, ORDERS)
        .groupBy("order_id")
        .agg(
            latest_order_version().alias("version"),
            F.max("order_purchase_timestamp").alias("clock"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_orders_df = open_orders_state.store(
            batch_id, _update_open_orders(open_orders_state.before(batch_id), batch_df)
        )
        warehouse.replace(ANALYTICS, OVERDUE, _find_overdue_orders(open_orders_df))

    return start(
        versions_df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        OVERDUE,
        pace,
    )


@job
def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track order updates as they arrive, and return the stored list of orders past their promised date."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    start_overdue_orders(
        warehouse, stream_table(spark, data_dir, ORDERS, pace), pace
    ).awaitTermination()
    return warehouse.read_live(ANALYTICS, OVERDUE, OVERDUE_SCHEMA)


def late_delivery_alerts(
    orders_df: DataFrame,
    reviews_df: DataFrame,
    within_days: int = 60,
    num_salts: int = 8,
) -> DataFrame:
    """Return distinct pairs of a late delivery and a low-score review submitted ``within_days`` of the purchase.

    Accepts batch or streaming inputs. Both sides are filtered and deduplicated before the join to keep its state small.
    Each order's reviews are salted across ``num_salts`` join keys; this value must not change across stream restarts.
    """
    delivered_col = "order_delivered_customer_date"
    promised_col = "order_estimated_delivery_date"
    late_orders_df = orders_df.filter(
        f"order_status = 'delivered' AND {delivered_col} > {promised_col}"
    ).select(
        "order_id",
        "order_purchase_timestamp",
        days_between(promised_col, delivered_col).alias("days_delay"),
    )
    low_scores_df = reviews_df.filter(
        F.col("review_score").between(1, LOW_SCORE)
    ).selectExpr(
        "order_id",
        "review_id",
        "review_answer_timestamp AS answered_at",
        "review_score",
    )
    is_within_window = seconds_between(
        "order_purchase_timestamp", "answered_at"
    ).between(0, within_days * SECONDS_PER_DAY)
    low_scores_df = deduplicate_stream(low_scores_df).withColumn(
        "salt", F.pmod(F.hash("review_id", "answered_at"), num_salts)
    )
    late_orders_df = deduplicate_stream(late_orders_df).withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    )
    matched_df = low_scores_df.join(late_orders_df, ["order_id", "salt"]).filter(
        is_within_window
    )
    return matched_df.drop("order_purchase_timestamp", "salt").dropDuplicates()


def start_late_delivery_alerts(
    warehouse: Warehouse,
    staged_orders_df: DataFrame,
    staged_reviews_df: DataFrame,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each alert once, regardless of whether the order or the review arrives first or how late the other is."""
    alerts_df = late_delivery_alerts(
        to_core(staged_orders_df, ORDERS), to_core(staged_reviews_df, ORDER_REVIEWS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(ANALYTICS, ALERTS, batch_df, batch_id)

    return start(
        alerts_df.writeStream.foreachBatch(process_batch), warehouse, ALERTS, pace
    )


@job
def stream_late_order_reviews(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the order and review streams, and return the stored alerts on late deliveries with a low score."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    orders_df, reviews_df = (
        stream_table(spark, data_dir, table, pace) for table in (ORDERS, ORDER_REVIEWS)
    )
    start_late_delivery_alerts(
        warehouse, orders_df, reviews_df, pace
    ).awaitTermination()
    return warehouse.read_live(ANALYTICS, ALERTS, ALERTS_SCHEMA)
