"""Merge incremental data into existing tables, as an alternative to a full rebuild.

Both tables are partitioned by purchase month. Increments mostly affect recent orders, so a merge rewrites few
partitions regardless of how much history is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import truncate_to_period, utc
from parcelvoice.operators import marts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.facts import get_latest_orders
from parcelvoice.operators.joins import join_lookup, filter_by_keys
from parcelvoice.schema import ORDERS
from parcelvoice.session import cached, materialize
from parcelvoice.sources.tables import open_core
from parcelvoice.sources.warehouse import ANALYTICS, KeyedTable, Warehouse

# The backfill jobs bulk load everything before this cutoff and merge the rest incrementally.
BACKFILL_UNTIL = "2023-10-01"


def get_current_orders_table(warehouse: Warehouse) -> KeyedTable:
    month = truncate_to_period("order_purchase_timestamp", "month")
    return warehouse.keyed(
        ANALYTICS, "current_orders", ORDERS.core_schema, ["order_id"], month
    )


def upsert_orders(table: KeyedTable, increment: DataFrame) -> None:
    """Upsert core order rows, keeping the latest version of each order by lifecycle progress.

    The latest version is selected as a maximum, so upserts are idempotent and independent of arrival order.
    """
    if not table.exists():
        table.overwrite(get_latest_orders(increment))
        return
    with cached(get_latest_orders(increment)) as updates:
        table.merge(
            updates.select("order_id"),
            lambda existing: get_latest_orders(existing.unionByName(updates)),
        )


def write_delivery_mart(warehouse: Warehouse, core: Layer) -> KeyedTable:
    """Write the delivery mart as a keyed table that ``merge_delivery_mart`` can update incrementally."""
    table = get_delivery_mart_table(warehouse)
    table.overwrite(marts.delivery_impact(core))
    return table


def get_delivery_mart_table(warehouse: Warehouse) -> KeyedTable:
    month = truncate_to_period("purchase_date", "month")
    return warehouse.keyed(
        ANALYTICS,
        "incremental_delivery_mart",
        marts.DELIVERY_SCHEMA,
        ["order_id"],
        month,
    )


def merge_delivery_mart(table: KeyedTable, core: Layer, order_ids: DataFrame) -> None:
    """Recompute the mart for ``order_ids`` only. The IDs must be distinct and ``core`` must include their new rows."""
    filtered_core = Layer(lambda source: filter_by_keys(core[source.name], order_ids))
    table.replace_keys(order_ids, marts.delivery_impact(filtered_core))


@job
def current_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Keep the latest version of each order by upserting the versions dated before ``until``, then the rest."""
    table = get_current_orders_table(Warehouse.at(spark, warehouse_dir))
    orders = open_core(spark, data_dir)["orders"]
    last_event_time = F.greatest(
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    upsert_orders(table, orders.filter(last_event_time < utc(until)))
    upsert_orders(table, orders.filter(last_event_time >= utc(until)))
    return table.read()


@job
def incremental_delivery_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Build the delivery mart up to ``until``, merge later orders and reviews, and flag the refreshed rows."""
    core = open_core(spark, data_dir)
    orders = core["orders"]
    reviews = core["order_reviews"]
    is_old_order = F.col("order_purchase_timestamp") < utc(until)
    is_old_review = F.col("review_answer_timestamp") < utc(until)
    backfill_core = core.replacing(
        orders=orders.filter(is_old_order), order_reviews=reviews.filter(is_old_review)
    )
    table = write_delivery_mart(Warehouse.at(spark, warehouse_dir), backfill_core)

    changed_ids = (
        orders.filter(~is_old_order)
        .select("order_id")
        .union(reviews.filter(~is_old_review).select("order_id"))
    )
    order_ids = materialize(changed_ids.distinct(), "changed-orders")
    merge_delivery_mart(table, core, order_ids)
    refresh_flags = order_ids.withColumn("refreshed", F.lit(True))
    return join_lookup(
        table.read(), refresh_flags, "order_id", defaults={"refreshed": False}
    )
