"""Jobs that expose the intermediate tables behind the marts and reports as standalone outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelvoice.catalog import job
from parcelvoice.operators import facts, marts
from parcelvoice.operators.reviews import label_reviews
from parcelvoice.sources.tables import open_core


@job
def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review Positive, Negative or Neutral by its Portuguese keywords, falling back to its score."""
    labelled = label_reviews(open_core(spark, data_dir)["order_reviews"])
    return labelled.select(
        "review_id", "order_id", "review_score", "sentiment_category"
    )


@job
def review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review into one of nine root-cause or praise topics."""
    labelled = label_reviews(open_core(spark, data_dir)["order_reviews"])
    return labelled.select(
        "review_id", "order_id", "sentiment_category", "customer_feedback_topic"
    )


@job
def order_primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English category of each order's first item."""
    return marts.get_primary_category(open_core(spark, data_dir))


@job
def order_freight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's freight as a percentage of its total item price."""
    return marts.compute_freight_ratio(open_core(spark, data_dir)["order_items"])


@job
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's order count, smoothed rating and late shipping rate, as defined in the quality mart."""
    return marts.seller_scorecard(open_core(spark, data_dir))


@job
def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per order, with buyer, region, review score and late delivery flag."""
    return facts.order_facts(open_core(spark, data_dir))


@job
def item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per sold item, with category, seller location, late shipping flag and distance."""
    return facts.item_facts(open_core(spark, data_dir))


@job
def zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outlier-resistant centre point per zip prefix."""
    return facts.zip_centres(open_core(spark, data_dir)["geolocation"])
