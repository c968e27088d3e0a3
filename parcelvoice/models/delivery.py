"""Purchase-time predictions of late delivery risk and of the delivery time to promise.

Both models train on orders purchased and delivered before a cutoff, and score all orders purchased on or after it.
To prevent leakage, features exclude anything that happens to a scored order after its purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import days_between, utc
from parcelvoice.functions.measures import clamp
from parcelvoice.models.regression import fit_least_squares, fit_logistic, sigmoid
from parcelvoice.models.track_records import with_target_encoding
from parcelvoice.operators import facts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.facts import IS_COMPLETED
from parcelvoice.operators.joins import join_lookup
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

TRAIN_UNTIL = "2023-07-01"

# Target-encoded delay features, mapped to their grouping columns.
DELAY_ENCODING_KEYS = {
    "state_lag": ("customer_state",),
    "city_lag": ("customer_state", "customer_city"),
    "month_lag": ("month",),
}
FEATURES = (
    "log_promised_days",
    "distance_1000_km",
    "distance_unknown",
    "seller_lag",
    *DELAY_ENCODING_KEYS,
)

# Cap day counts before target encoding, so that one lost parcel does not skew a whole city.
MAX_DAYS = 30


def _get_point_in_time_orders(orders: DataFrame, train_until: str) -> DataFrame:
    """Return the training and scoring orders. Outcome columns are populated only where ``is_training``."""
    purchased_before_cutoff = F.col("purchased_at") < utc(train_until)
    is_training = (
        F.expr(IS_COMPLETED)
        & purchased_before_cutoff
        & (F.col("delivered_at") < utc(train_until))
    )

    def log_days(days: Column) -> Column:
        return F.log1p(F.greatest(days, F.lit(0)))

    outcomes = {
        "is_late": F.col("is_late"),
        "log_days": log_days(F.col("delivery_days")),
        "delay": clamp(F.col("days_delay"), -MAX_DAYS, MAX_DAYS),
        "handling": clamp(days_between("purchased_at", "handed_at"), 0, MAX_DAYS),
    }
    return orders.filter(is_training | ~purchased_before_cutoff).select(
        "order_id",
        is_training.alias("is_training"),
        "customer_state",
        "customer_city",
        "customer_zip",
        F.month("purchased_at").alias("month"),
        log_days(days_between("purchased_at", "promised_at")).alias(
            "log_promised_days"
        ),
        *(
            F.when(is_training, outcome).alias(name)
            for name, outcome in outcomes.items()
        ),
    )


def _aggregate_parcel_features(
    orders: DataFrame, core: Layer, mean_handling: float
) -> DataFrame:
    """Return the maximum seller lag and distance per order with items, since the last parcel completes a delivery."""
    items = join_lookup(core["order_items"], orders, "order_id", "inner", colocate=True)
    parcels = materialize(
        items.select("order_id", "seller_id", "customer_zip", "handling").distinct(),
        "forecast-parcels",
    )
    parcels = with_target_encoding(
        parcels, "seller_lag", parcels, ["seller_id"], "handling", mean_handling
    )
    return (
        facts.with_route(parcels, core)
        .groupBy("order_id")
        .agg(
            F.max("seller_lag").alias("seller_lag"),
            (F.max("distance_km") / 1000).alias("distance_1000_km"),
        )
    )


def build_delivery_features(core: Layer, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """Build ``FEATURES`` for the training and scoring orders. Labels are populated only where ``is_training``."""
    orders = materialize(
        _get_point_in_time_orders(facts.order_facts(core), train_until),
        "forecast-orders",
    )
    mean_delay, mean_handling = (
        mean or 0.0 for mean in orders.select(F.avg("delay"), F.avg("handling")).first()
    )
    df = orders.join(
        _aggregate_parcel_features(orders, core, mean_handling), "order_id", "left"
    )
    for name, keys in DELAY_ENCODING_KEYS.items():
        df = with_target_encoding(df, name, orders, keys, "delay", mean_delay)
    df = df.withColumn(
        "distance_unknown", F.isnull("distance_1000_km").cast("int")
    ).fillna(0, list(FEATURES))
    return materialize(
        df.select("order_id", "is_training", "is_late", "log_days", *FEATURES),
        "forecast-features",
    )


def predict_late_risks(features: DataFrame) -> DataFrame:
    """Predict each scored order's probability of late delivery using logistic regression."""
    fit = fit_logistic(features.filter("is_training"), FEATURES, "is_late")
    return features.filter("NOT is_training").select(
        "order_id", sigmoid(fit.linear_score()).alias("late_risk")
    )


def delivery_forecasts(features: DataFrame, service_level: float = 0.9) -> DataFrame:
    """Predict each scored order's median delivery days, and the whole days to promise to meet ``service_level``.

    The fit is on a log scale, since longer routes also vary more. Both predictions add a quantile of its residuals.
    """
    train_df = features.filter("is_training")
    fitted = fit_least_squares(train_df, FEATURES, "log_days").linear_score()
    # Rounded residuals have few distinct values, so their exact quantiles are cheap.
    quantiles = train_df.agg(
        F.percentile(F.rint((F.col("log_days") - fitted) * 1000), [0.5, service_level])
    ).first()[0]
    median_days, upper_days = (
        F.greatest(F.expm1(fitted + q / 1000), F.lit(0.0)) for q in quantiles or (0, 0)
    )
    promise_days = F.greatest(F.floor(upper_days), F.ceil(median_days)).cast("int")
    scoring_df = features.filter("NOT is_training")
    return scoring_df.select(
        "order_id",
        median_days.alias("expected_days"),
        promise_days.alias("promise_days"),
    )


@job
def predict_late_delivery(
    spark: SparkSession, data_dir: str, until: str = TRAIN_UNTIL
) -> DataFrame:
    """Predict, as of its purchase, how likely each recent order is to miss its promised date."""
    return predict_late_risks(
        build_delivery_features(open_core(spark, data_dir), until)
    )


@job
def predict_delivery_days(
    spark: SparkSession, data_dir: str, until: str = TRAIN_UNTIL
) -> DataFrame:
    """Predict each recent order's delivery time, and suggest a delivery promise with a 90% on-time rate."""
    return delivery_forecasts(
        build_delivery_features(open_core(spark, data_dir), until)
    )
