"""Delivery-time prediction of low review scores, so that support can contact the buyer before the review arrives.

The model trains on orders delivered and rated before a cutoff, and scores all orders delivered on or after it.
To prevent leakage, it uses neither reviews answered from the cutoff on nor any review of a scored order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import utc
from parcelvoice.functions.lexicon import LOW_SCORE
from parcelvoice.functions.measures import clamp
from parcelvoice.models.delivery import TRAIN_UNTIL
from parcelvoice.models.regression import fit_logistic, sigmoid
from parcelvoice.models.track_records import with_target_encoding
from parcelvoice.operators import facts
from parcelvoice.operators.core import Layer
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

# The effect of delay is nonlinear, so each interval (in days relative to the promised date) has its own slope.
DELAY_INTERVALS = {"nearly_late": (-4, 0), "first_week": (0, 7), "second_week": (7, 14)}
# Target encodings, mapped to the item column that each is grouped by.
TARGET_ENCODING_KEYS = {"seller": "seller_id", "product": "product_id"}
FEATURES = (
    "is_late",
    *DELAY_INTERVALS,
    "log_days",
    "log_items",
    *(
        f"{statistic}_{entity}"
        for entity in TARGET_ENCODING_KEYS
        for statistic in ("worst", "mean", "another")
    ),
)


def _get_point_in_time_orders(core: Layer, train_until: str) -> DataFrame:
    """Return the training and scoring orders. ``is_low`` is populated only for training orders."""
    prior_reviews = core["order_reviews"].filter(
        F.col("review_answer_timestamp") < utc(train_until)
    )
    orders = facts.order_facts(core.replacing(order_reviews=prior_reviews)).filter(
        facts.IS_COMPLETED
    )
    is_scored = F.col("delivered_at") >= utc(train_until)
    is_low = F.when(~is_scored, F.col("review_score") <= LOW_SCORE).cast("int")
    return orders.filter(is_scored | is_low.isNotNull()).select(
        "order_id",
        is_low.alias("is_low"),
        # A late order's score reflects the delay more than the product or seller.
        F.when(F.col("is_late") == 0, is_low).alias("low_on_time"),
        "is_late",
        *(
            clamp(F.col("days_delay"), *bounds).alias(name)
            for name, bounds in DELAY_INTERVALS.items()
        ),
        F.log1p(F.greatest("delivery_days", F.lit(0))).alias("log_days"),
    )


def _aggregate_target_encoding(
    items: DataFrame, name: str, key: str, base_rate: float
) -> DataFrame:
    """Return each order's maximum and mean target encoding of ``key``, and whether it has multiple ``key`` values."""
    order_keys = items.select("order_id", key, "low_on_time").distinct()
    return (
        with_target_encoding(
            order_keys, "record", order_keys, [key], "low_on_time", base_rate
        )
        .groupBy("order_id")
        .agg(
            F.max("record").alias(f"worst_{name}"),
            # Decimal addition is order-independent, which keeps the mean deterministic.
            F.avg(F.col("record").cast("decimal(8, 6)"))
            .cast("double")
            .alias(f"mean_{name}"),
            (F.count("*") > 1).cast("int").alias(f"another_{name}"),
        )
    )


def satisfaction_features(core: Layer, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """Build ``FEATURES`` for the training and scoring orders. The ``is_low`` label is null for scoring orders."""
    orders = materialize(_get_point_in_time_orders(core, train_until), "rated-orders")
    base_rate = orders.select(F.avg("low_on_time")).first()[0] or 0.0
    joined_items = facts.join_distinct_items(
        core["order_items"], orders.select("order_id", "low_on_time")
    )
    items = materialize(
        joined_items.select("order_id", "low_on_time", *TARGET_ENCODING_KEYS.values()),
        "rated-items",
    )
    df = orders.join(
        items.groupBy("order_id").agg(F.log(F.count("*")).alias("log_items")),
        "order_id",
        "left",
    )
    for name, key in TARGET_ENCODING_KEYS.items():
        df = df.join(
            _aggregate_target_encoding(items, name, key, base_rate), "order_id", "left"
        )
    return materialize(
        df.select("order_id", "is_low", *FEATURES).fillna(0, list(FEATURES)),
        "satisfaction-features",
    )


def predict_low_score_risks(features: DataFrame) -> DataFrame:
    """Predict each scored order's probability of a mean score of at most 2, if rated, using logistic regression."""
    fit = fit_logistic(features.filter("is_low IS NOT NULL"), FEATURES, "is_low")
    return features.filter("is_low IS NULL").select(
        "order_id", sigmoid(fit.linear_score()).alias("low_score_risk")
    )


@job
def predict_low_score(
    spark: SparkSession, data_dir: str, until: str = TRAIN_UNTIL
) -> DataFrame:
    """Predict, as of its delivery, how likely each recent order is to be rated badly."""
    return predict_low_score_risks(
        satisfaction_features(open_core(spark, data_dir), until)
    )
