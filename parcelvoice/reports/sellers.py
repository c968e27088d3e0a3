"""Seller performance reports: scorecards, leaderboards, late shipping streaks and point-in-time ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import truncate_to_period
from parcelvoice.functions.measures import PRIOR_ORDERS, percent, smoothed_rating
from parcelvoice.operators import facts, marts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.joins import join_lookup, join_many_to_many
from parcelvoice.operators.ordered import compute_totals_as_of
from parcelvoice.operators.reviews import get_rated_reviews
from parcelvoice.session import run_in_parallel, materialize
from parcelvoice.sources.tables import open_core

HAS_SELLER = "seller_id != ''"


def build_deduplicated_scorecard(
    items: DataFrame, orders: DataFrame, prior_orders: int = PRIOR_ORDERS
) -> DataFrame:
    """Build a seller scorecard from the fact tables, counting each order and item once.

    Orders without a review do not contribute to the rating.
    """
    totals = (
        facts.shipments(items.filter(HAS_SELLER), orders, "review_score")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("count(review_score) AS rated_orders"),
            F.expr("coalesce(sum(review_score), 0) AS score_sum"),
            F.expr("sum(item_count) AS item_count"),
            F.expr("sum(late_items) AS late_items"),
        )
    )
    mean_score = orders.agg(F.avg("review_score")).scalar()
    return totals.select(
        "seller_id",
        "total_orders",
        "rated_orders",
        smoothed_rating(
            F.col("score_sum"), F.col("rated_orders"), mean_score, prior_orders
        ).alias("bayesian_rating"),
        "item_count",
        percent("late_items", "item_count").alias("late_shipping_pct"),
    )


@job
def seller_scorecard_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sellers without the duplicate rows and zero-filled scores of the quality mart."""
    core = open_core(spark, data_dir)
    return build_deduplicated_scorecard(core["order_items"], facts.order_facts(core))


def rank_top_and_bottom_sellers(
    core: Layer, top_n: int = 5, min_orders: int = 3
) -> DataFrame:
    """Return the ``top_n`` highest-rated and lowest-rated sellers per category.

    Each task keeps only its local ``top_n`` rows for each ranking.
    """
    categories = marts.build_product_listings(core).filter("category_english != ''")
    categories = categories.selectExpr(
        "product_id", "category_english AS product_category"
    ).distinct()
    eligible_sellers = (
        join_lookup(
            core["order_items"].filter(HAS_SELLER), categories, "product_id", "inner"
        )
        .groupBy("product_category", "seller_id")
        .agg(F.count_distinct("order_id").alias("category_orders"))
        .filter(F.col("category_orders") >= min_orders)
    )
    rated_sellers = eligible_sellers.join(
        marts.seller_scorecard(core), "seller_id"
    ).filter("seller_bayesian_rating IS NOT NULL")
    stack_sql = "stack(2, 'best', -seller_bayesian_rating, 'worst', seller_bayesian_rating) AS (side, merit)"
    stacked = rated_sellers.selectExpr("*", stack_sql)
    rank_window = Window.partitionBy("product_category", "side").orderBy(
        "merit", F.desc("category_orders"), "seller_id"
    )
    return stacked.select(
        "product_category",
        "side",
        F.row_number().over(rank_window).alias("place"),
        "seller_id",
        "category_orders",
        "seller_bayesian_rating",
        "seller_late_shipping_rate",
    ).filter(F.col("place") <= top_n)


@job
def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five best and five worst sellers in each product category, for reward or investigation."""
    return rank_top_and_bottom_sellers(open_core(spark, data_dir))


def find_late_shipping_streaks(
    items: DataFrame, orders: DataFrame, min_late_pct: int = 20, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive months in which a seller's monthly late shipping rate is at least ``min_late_pct``."""
    late_months = (
        facts.build_item_facts(items.filter(HAS_SELLER), orders)
        .groupBy(
            "seller_id",
            truncate_to_period("shipping_limit_date", "month").alias("month"),
        )
        .agg(
            F.count("*").alias("item_count"), F.sum("shipped_late").alias("late_items")
        )
        .filter(f"late_items * 100 >= item_count * {min_late_pct}")
    )
    # Gaps and islands: subtracting the row number from the month gives consecutive months the same key.
    streak_key = F.add_months(
        "month", -F.row_number().over(Window.partitionBy("seller_id").orderBy("month"))
    )
    return (
        late_months.withColumn("run", streak_key)
        .groupBy("seller_id", "run")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("int(count(*)) AS months"),
            F.expr("sum(item_count) AS item_count"),
            F.expr("sum(late_items) AS late_items"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


@job
def slow_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sellers that miss their shipping deadlines for several consecutive months."""
    core = open_core(spark, data_dir)
    return find_late_shipping_streaks(core["order_items"], facts.order_facts(core))


def compute_ratings_as_of_purchase(
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    prior_orders: int = PRIOR_ORDERS,
) -> DataFrame:
    """Compute the smoothed rating per order and seller, using only reviews answered before the purchase."""
    item_facts = facts.build_item_facts(
        items.filter(HAS_SELLER), orders, "purchased_at"
    )
    sales = item_facts.select("order_id", "seller_id", "purchased_at").distinct()
    review_events = (
        get_rated_reviews(reviews)
        .groupBy("order_id", F.col("review_answer_timestamp").alias("at"))
        .agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score_sum"))
    )
    sales, review_events = run_in_parallel(
        items.sparkSession,
        lambda df: materialize(df, "rating-inputs"),
        [sales, review_events],
    )
    sales = sales.withColumnRenamed("purchased_at", "at")
    seller_review_events = join_many_to_many(
        review_events, sales.select("order_id", "seller_id"), "order_id"
    )

    sum_columns = ["reviews", "score_sum"]
    seller_totals = compute_totals_as_of(
        sales, seller_review_events, ["seller_id"], "at", sum_columns
    )
    market_means = compute_totals_as_of(
        sales, review_events, [], "at", sum_columns
    ).selectExpr("at", "try_divide(score_sum, reviews) AS mean")
    return join_lookup(
        join_lookup(sales, seller_totals, ["seller_id", "at"]), market_means, "at"
    ).select(
        "order_id",
        "seller_id",
        F.col("at").alias("purchased_at"),
        F.col("reviews").alias("prior_reviews"),
        smoothed_rating(
            F.col("score_sum"), F.col("reviews"), F.col("mean"), prior_orders
        ).alias("rating_then"),
    )


@job
def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each seller's rating as of each order's purchase time, excluding later reviews."""
    core = open_core(spark, data_dir)
    return compute_ratings_as_of_purchase(
        core["order_items"], facts.order_facts(core), core["order_reviews"]
    )
