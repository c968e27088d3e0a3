"""Seller acquisition and buyer retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    truncate_to_period,
    seconds_between,
)
from parcelvoice.functions.lexicon import HIGH_SCORE, LOW_SCORE
from parcelvoice.functions.measures import first_match, percent, percent_true
from parcelvoice.operators import facts
from parcelvoice.operators.joins import join_lookup
from parcelvoice.sources.tables import open_core


def compute_repeat_purchase_rates(
    orders: DataFrame, within_days: int = 180
) -> DataFrame:
    """Compute repeat purchase rates by the quarter, delivery outcome and rating of each buyer's first order.

    A repeat purchase is another order placed at most ``within_days`` days after the first. Buyers whose first
    order is too recent to have a full observation window are excluded.
    """
    window_seconds = within_days * SECONDS_PER_DAY
    orders_with_buyer = orders.filter("buyer_id != ''")
    first_order = F.expr(
        "min(struct(purchased_at AS at, order_id, is_late, review_score)) AS first"
    )
    first_orders = (
        orders_with_buyer.groupBy("buyer_id")
        .agg(first_order)
        .selectExpr(
            "buyer_id", "first.at AS first_at", "first.is_late", "first.review_score"
        )
        .withColumn("now", orders.agg(F.max("purchased_at")).scalar())
        .filter(seconds_between("first_at", "now") >= window_seconds)
    )
    buyers = (
        join_lookup(
            orders_with_buyer.select("buyer_id", "purchased_at"),
            first_orders,
            "buyer_id",
            "inner",
        )
        .groupBy("buyer_id", "first_at", "is_late", "review_score")
        .agg(
            F.bool_or(
                seconds_between("first_at", "purchased_at").between(1, window_seconds)
            ).alias("returned")
        )
    )
    is_late = F.col("is_late")
    score = F.col("review_score")
    delivery = first_match(
        [(is_late == 1, "late"), (is_late == 0, "on_time")], "not_completed"
    )
    rating_rules = [
        (score.isNull(), "none"),
        (score <= LOW_SCORE, "low"),
        (score >= HIGH_SCORE, "high"),
    ]
    cohort = truncate_to_period("first_at", "quarter").alias("cohort")
    return buyers.groupBy(
        cohort,
        delivery.alias("delivery"),
        first_match(rating_rules, "middle").alias("rating"),
    ).agg(
        F.count("*").alias("buyers"),
        F.count_if("returned").alias("returned_buyers"),
        percent_true(F.col("returned")).alias("return_pct"),
    )


@job
def repeat_purchase_by_first_experience(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Measure how a late or poorly rated first order affects the repeat purchase rate."""
    return compute_repeat_purchase_rates(facts.order_facts(open_core(spark, data_dir)))


def compute_cohort_activity(orders: DataFrame) -> DataFrame:
    """Compute quarterly active buyers and retention, with cohorts defined by the quarter of the first order.

    Window inputs have one row per (buyer, quarter) or (cohort, quarter), regardless of a buyer's order count.
    """
    quarter = truncate_to_period("purchased_at", "quarter").alias("quarter")
    quarters_later = (
        (F.year("quarter") - F.year("cohort")) * 4
        + F.quarter("quarter")
        - F.quarter("cohort")
    )
    return (
        orders.filter("buyer_id != ''")
        .select("buyer_id", quarter)
        .distinct()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("buyer_id")))
        .groupBy("cohort", quarters_later.alias("quarters_later"))
        .agg(F.count("*").alias("active_buyers"))
        .withColumn(
            "cohort_buyers", F.max("active_buyers").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention_pct", percent("active_buyers", "cohort_buyers"))
    )


@job
def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention in each later quarter for every quarterly cohort of new buyers."""
    return compute_cohort_activity(facts.order_facts(open_core(spark, data_dir)))


def build_lead_funnel(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Aggregate lead conversion by channel and quarter of first contact.

    The median is computed over whole days to keep its aggregation state small.
    """
    first_contact_sql = "min(struct(first_contact_date IS NULL, first_contact_date, origin IS NULL, origin)) AS first"
    first_contacts = leads.groupBy("mql_id").agg(F.expr(first_contact_sql))
    won_leads = deals.groupBy("mql_id").agg(
        F.min("won_date").alias("won_at"), F.lit(True).alias("won")
    )
    return (
        first_contacts.join(won_leads, "mql_id", "left")
        .groupBy(
            F.expr("coalesce(first.origin, 'unknown') AS origin"),
            truncate_to_period("first.first_contact_date", "quarter").alias("quarter"),
        )
        .agg(
            F.count("*").alias("leads"),
            F.count("won").alias("won_leads"),
            percent(F.count("won"), F.count("*")).alias("conversion_pct"),
            F.median(days_between("first.first_contact_date", "won_at")).alias(
                "median_days_to_win"
            ),
        )
    )


@job
def lead_conversion_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lead-to-seller conversion rate and time to convert per channel and quarter."""
    core = open_core(spark, data_dir)
    return build_lead_funnel(core["mql"], core["closed_deals"])


def summarize_new_seller_sales(
    deals: DataFrame, items: DataFrame, orders: DataFrame, days: int = 180
) -> DataFrame:
    """Summarize each new seller's sales in the ``days`` days after its first closed deal."""
    valid_deals = deals.filter("seller_id != '' AND won_date IS NOT NULL")
    won_sellers = valid_deals.groupBy("seller_id").agg(
        F.min("won_date").alias("won_at")
    )
    is_in_window = seconds_between("won_at", "purchased_at").between(
        0, days * SECONDS_PER_DAY - 1
    )
    shipments = facts.shipments(
        join_lookup(items, won_sellers, "seller_id", "semi"),
        orders,
        "purchased_at",
        "review_score",
    )
    seller_sales = (
        join_lookup(shipments, won_sellers, "seller_id", "inner")
        .filter(is_in_window)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.min(days_between("won_at", "purchased_at")).alias("days_to_first_order"),
            percent(F.sum("late_items"), F.sum("item_count")).alias(
                "late_shipping_pct"
            ),
            F.avg("review_score").alias("avg_score"),
        )
    )
    return won_sellers.join(seller_sales, "seller_id", "left").fillna(
        0, ["order_count", "revenue"]
    )


@job
def won_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, late shipping rates and review scores for new sellers in their first 180 days."""
    core = open_core(spark, data_dir)
    return summarize_new_seller_sales(
        core["closed_deals"], core["order_items"], facts.order_facts(core)
    )
