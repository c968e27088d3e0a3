"""Deduplicated fact tables: one row per order, item or zip prefix, without the duplicates that inflate the marts.

Every lookup table here is unique on its join key, so Spark prunes the join and its upstream scans when a report
selects none of its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.functions.dates import days_between, late_flag
from parcelvoice.functions.geo import great_circle_km
from parcelvoice.operators.core import Layer
from parcelvoice.operators.joins import join_lookup
from parcelvoice.operators.marts import build_product_listings
from parcelvoice.operators.ordered import compute_exact_medians
from parcelvoice.operators.reviews import get_rated_reviews
from parcelvoice.schema import ORDER_ITEMS, ORDERS
from parcelvoice.session import materialize

# Columns used to rank the versions of an order, in priority order. Nulls sort lowest.
PROGRESS_COLUMNS = (
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_estimated_delivery_date",
    "order_purchase_timestamp",
    "order_status",
    "customer_id",
)

# Terminal statuses: the order is no longer in progress.
FINAL_STATUSES = ("delivered", "canceled", "unavailable")

IS_COMPLETED = "order_status = 'delivered' AND delivered_at IS NOT NULL"


def latest_order_version() -> Column:
    """Return an aggregate that selects an order's latest version as a struct, ranked by ``PROGRESS_COLUMNS``."""
    return F.max(F.struct(*PROGRESS_COLUMNS))


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate core orders by ``order_id``, keeping the latest version according to ``PROGRESS_COLUMNS``."""
    versions = orders.groupBy("order_id").agg(latest_order_version().alias("version"))
    return versions.selectExpr(
        "order_id",
        *(f"version.{name}" for name in ORDERS.columns if name != "order_id"),
    )


def _get_min_row_per_key(rows: DataFrame, key: str, **columns: str) -> DataFrame:
    """Return the minimum row per key, comparing ``columns`` (alias=source column) in the order given."""
    fields = ", ".join(f"{source} AS {alias}" for alias, source in columns.items())
    return (
        rows.groupBy(key)
        .agg(F.expr(f"min(struct({fields})) AS chosen"))
        .selectExpr(key, "chosen.*")
    )


def order_facts(core: Layer) -> DataFrame:
    """Return one row per order with its buyer, region and mean review score, plus delivery metrics if completed."""
    orders = get_latest_orders(core["orders"]).withColumnsRenamed(
        {
            "order_purchase_timestamp": "purchased_at",
            "order_delivered_carrier_date": "handed_at",
            "order_delivered_customer_date": "delivered_at",
            "order_estimated_delivery_date": "promised_at",
        }
    )
    scores = (
        get_rated_reviews(core["order_reviews"])
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("review_score"))
    )
    customer_columns = {
        "customer_state": "customer_state",
        "customer_city": "customer_city",
        "customer_zip": "customer_zip_code_prefix",
        "buyer_id": "customer_unique_id",
    }
    customers = _get_min_row_per_key(
        core["customers"], "customer_id", **customer_columns
    )
    joined = join_lookup(
        orders.join(scores, "order_id", "left"),
        customers,
        "customer_id",
        defaults=dict.fromkeys(customer_columns, ""),
    )
    is_completed = F.expr(IS_COMPLETED)
    return joined.select(
        "order_id",
        "order_status",
        "purchased_at",
        "handed_at",
        "delivered_at",
        "promised_at",
        *customer_columns,
        "review_score",
        F.when(is_completed, late_flag("delivered_at", "promised_at")).alias("is_late"),
        F.when(is_completed, days_between("promised_at", "delivered_at")).alias(
            "days_delay"
        ),
        F.when(is_completed, days_between("purchased_at", "delivered_at")).alias(
            "delivery_days"
        ),
    )


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's centre as the median of its distinct valid coordinates, which is robust to outliers."""
    points = (
        geolocation.selectExpr(
            "geolocation_zip_code_prefix AS zip_prefix",
            "geolocation_lat AS lat",
            "geolocation_lng AS lng",
        )
        .filter(
            "zip_prefix != '' AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat != 0 OR lng != 0)"
        )
        .distinct()
    )
    return compute_exact_medians(
        points, "zip_prefix", ["lat", "lng"]
    ).withColumnRenamed("row_count", "point_count")


def with_seller(rows: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add ``seller_state`` and ``seller_zip`` by joining on ``seller_id``. Both default to '' for unknown sellers."""
    address_columns = {
        "seller_state": "seller_state",
        "seller_zip": "seller_zip_code_prefix",
    }
    return join_lookup(
        rows,
        _get_min_row_per_key(sellers, "seller_id", **address_columns),
        "seller_id",
        defaults=dict.fromkeys(address_columns, ""),
    )


def with_route(rows: DataFrame, core: Layer) -> DataFrame:
    """Add the seller address, endpoint coordinates and ``distance_km`` using ``seller_id`` and ``customer_zip``."""
    rows = with_seller(rows, core["sellers"])
    # Materialize the centres so Spark knows their size before deciding whether the join needs to shuffle ``rows``.
    centres = materialize(zip_centres(core["geolocation"]), "zip-centres")
    for endpoint in ("seller", "customer"):
        coordinates = centres.selectExpr(
            f"zip_prefix AS {endpoint}_zip",
            f"lat AS {endpoint}_lat",
            f"lng AS {endpoint}_lng",
        )
        rows = join_lookup(rows, coordinates, f"{endpoint}_zip")
    return rows.withColumn(
        "distance_km",
        great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )


def join_distinct_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join core items to ``orders`` and deduplicate the result, keeping all order columns.

    Deduplicating after the join lets the join, the distinct and any grouping by order share one shuffle of the items.
    """
    return join_lookup(items, orders, "order_id", "inner", colocate=True).distinct()


def build_item_facts(
    items: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the items from ``join_distinct_items`` with a ``shipped_late`` flag and the given ``order_columns``."""
    joined = join_distinct_items(
        items, orders.select("order_id", "handed_at", *order_columns)
    )
    return joined.withColumn(
        "shipped_late", late_flag("handed_at", "shipping_limit_date")
    )


def item_facts(core: Layer) -> DataFrame:
    """Return one row per sold item with its category, seller location, late shipping flag and shipping distance."""
    categories = (
        build_product_listings(core)
        .groupBy("product_id")
        .agg(F.expr("min(nullif(category_english, '')) category"))
    )
    items = with_route(
        build_item_facts(core["order_items"], order_facts(core), "customer_zip"), core
    )
    items = join_lookup(items, categories, "product_id", defaults={"category": ""})
    return items.select(
        *ORDER_ITEMS.columns,
        "seller_state",
        "seller_zip",
        "category",
        "shipped_late",
        "distance_km",
    )


def shipments(items: DataFrame, orders: DataFrame, *order_columns: str) -> DataFrame:
    """Aggregate the output of ``build_item_facts`` by order and seller."""
    return (
        build_item_facts(items, orders, *order_columns)
        .groupBy("order_id", "seller_id", *order_columns)
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("sum(shipped_late) AS late_items"),
            F.expr("sum(price) AS revenue"),
            F.expr("sum(freight_value) AS freight"),
        )
    )


def aggregate_baskets(
    items: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Aggregate item facts by order into ``item_count``, ``seller_count`` and total ``freight``."""
    return (
        shipments(items, orders, *order_columns)
        .groupBy("order_id", *order_columns)
        .agg(
            F.expr("sum(item_count) AS item_count"),
            F.expr("count(*) AS seller_count"),
            F.expr("sum(freight) AS freight"),
        )
    )
