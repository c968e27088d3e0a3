"""Regional reports on delivery performance, market reach and shipping distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.conversions import empty_to_null
from parcelvoice.functions.dates import truncate_to_period
from parcelvoice.functions.measures import percent, weighted_mean
from parcelvoice.operators import facts
from parcelvoice.operators.facts import IS_COMPLETED
from parcelvoice.operators.joins import COPIES, count_copies, join_lookup
from parcelvoice.operators.spatial import cluster_by_distance, add_nearest_site_distance
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core


def compute_rates_by_city(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute the regional mart's metrics from order facts and core items and sellers, counting each order once."""
    # An order is interstate if and only if its min or max seller state differs from the customer's state.
    items_by_order = (
        facts.with_seller(items.distinct(), sellers)
        .withColumn("seller_state", empty_to_null(F.col("seller_state")))
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS items"),
            F.expr("sum(freight_value) AS freight"),
            F.expr("min(seller_state) AS first_state"),
            F.expr("max(seller_state) AS last_state"),
        )
    )
    is_interstate = F.expr(
        "customer_state != '' AND (first_state != customer_state OR last_state != customer_state)"
    )
    order_count = F.count("*")
    return (
        orders.join(items_by_order, "order_id", "left")
        .groupBy("customer_state", "customer_city")
        .agg(
            order_count.alias("total_orders"),
            F.avg("review_score").alias("avg_review_score"),
            percent(F.expr("count_if(is_late = 1)"), order_count).alias(
                "pct_orders_late"
            ),
            F.expr("sum(freight) / sum(items) AS avg_freight_value"),
            percent(F.count_if(is_interstate), order_count).alias(
                "pct_interstate_orders"
            ),
        )
    )


@job
def regional_logistics_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report regional metrics as per-order rates, without join fan-out or zero-filled scores."""
    core = open_core(spark, data_dir)
    return compute_rates_by_city(
        facts.order_facts(core), core["order_items"], core["sellers"]
    )


def estimate_distinct_counts(
    items: DataFrame, orders: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct counts by state and month with HyperLogLog sketches. A null dimension means "all".

    A precision of 14 bits gives an error of about 1%. Totals are merged from the (state, month) sketches, so each
    item is sketched once rather than once for each of the four grouping sets.
    """
    id_columns = {
        "approx_orders": "order_id",
        "approx_buyers": "buyer_id",
        "approx_sellers": "seller_id",
    }
    item_facts = facts.build_item_facts(
        items, orders, "customer_state", "purchased_at", "buyer_id"
    )
    sketches = item_facts.groupBy(
        "customer_state", truncate_to_period("purchased_at", "month").alias("month")
    ).agg(
        F.count("*").alias("item_count"),
        *(
            F.hll_sketch_agg(empty_to_null(F.col(key)), precision_bits).alias(name)
            for name, key in id_columns.items()
        ),
    )
    return sketches.cube("customer_state", "month").agg(
        F.sum("item_count").alias("item_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_columns
        ),
    )


@job
def approx_regional_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, buyers and sellers by state and month, with totals, for dashboard filters."""
    core = open_core(spark, data_dir)
    return estimate_distinct_counts(core["order_items"], facts.order_facts(core))


def compute_distance_savings(items: DataFrame, min_saving_km: float = 100) -> DataFrame:
    """Compare shipping distance with that from the nearest seller that ever sold the product, per customer state."""
    coordinate_columns = ["customer_lat", "customer_lng", "seller_lat", "seller_lng"]
    valid_items = items.filter("product_id != '' AND seller_lat IS NOT NULL")
    routes = materialize(
        count_copies(
            valid_items,
            "product_id",
            "customer_state",
            *coordinate_columns,
            "distance_km",
        ),
        "routes",
    )
    seller_locations = materialize(
        routes.selectExpr(
            "product_id", "seller_lat AS lat", "seller_lng AS lng"
        ).distinct(),
        "sellers",
    )
    routes_with_distance = routes.dropna(subset="distance_km").withColumnsRenamed(
        {"customer_lat": "lat", "customer_lng": "lng"}
    )

    item_count = F.col(COPIES)
    shipped_km = F.col("distance_km")
    nearest_km = F.col("nearest_km")
    return (
        add_nearest_site_distance(routes_with_distance, seller_locations, "product_id")
        .groupBy("customer_state")
        .agg(
            F.sum(item_count).alias("item_count"),
            F.sum(
                F.when(shipped_km - nearest_km > min_saving_km, item_count).otherwise(0)
            ).alias("improvable_items"),
            weighted_mean(shipped_km, item_count).alias("avg_km"),
            weighted_mean(nearest_km, item_count).alias("avg_nearest_km"),
        )
    )


@job
def nearer_seller_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per state how much shipping distance the nearest seller of the same product would have saved."""
    core = open_core(spark, data_dir)
    items = facts.build_item_facts(
        core["order_items"], facts.order_facts(core), "customer_state", "customer_zip"
    )
    return compute_distance_savings(facts.with_route(items, core))


def find_late_delivery_zones(
    orders: DataFrame,
    zip_centres: DataFrame,
    link_km: float = 40,
    min_orders: int = 5,
    min_late_pct: int = 10,
) -> DataFrame:
    """Cluster zip prefixes with high late delivery rates into zones, returning each prefix with its zone totals.

    A zone is a connected component of prefixes, where two prefixes are linked if they are within ``link_km``.
    """
    late_zips = (
        orders.filter(IS_COMPLETED)
        .groupBy(F.col("customer_zip").alias("zip_prefix"))
        .agg(F.count("*").alias("orders"), F.sum("is_late").alias("late_orders"))
        .filter(
            f"orders >= {min_orders} AND late_orders * 100 >= orders * {min_late_pct}"
        )
        .join(zip_centres, "zip_prefix")
    )
    clustered_zips = cluster_by_distance(
        materialize(late_zips, "troubled-zips"), link_km
    )
    zones = clustered_zips.groupBy("cluster").agg(
        F.expr("min(zip_prefix) AS zone_id"),
        F.expr("count(*) AS zone_zips"),
        F.expr("sum(orders) AS zone_orders"),
        F.expr("sum(late_orders) AS zone_late_orders"),
    )
    return join_lookup(
        clustered_zips.select("zip_prefix", "cluster"), zones, "cluster"
    ).drop("cluster")


@job
def late_delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring zip prefixes with frequent late deliveries into zones, across city and state borders."""
    core = open_core(spark, data_dir)
    return find_late_delivery_zones(
        facts.order_facts(core), facts.zip_centres(core["geolocation"])
    )
