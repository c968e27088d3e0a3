"""Review score drivers: the impact of delivery problems, and seller and product effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.measures import PRIOR_ORDERS
from parcelvoice.models.regression import INTERCEPT, fit_least_squares
from parcelvoice.operators import facts
from parcelvoice.operators.facts import IS_COMPLETED
from parcelvoice.operators.joins import join_lookup
from parcelvoice.session import create_small_df, materialize
from parcelvoice.sources.tables import open_core

SCORE_TERMS = (
    "is_late",
    "days_late",
    "delivery_days",
    "item_count",
    "seller_count",
    "freight",
)
CHECKPOINT_INTERVAL = 2


def fit_score_regression(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Regress the review score of completed orders on ``SCORE_TERMS`` by least squares. Return one row per term."""
    rated_orders = orders.filter(IS_COMPLETED).filter("review_score IS NOT NULL")
    baskets = facts.aggregate_baskets(
        items, rated_orders, "is_late", "days_delay", "delivery_days", "review_score"
    )
    train_df = baskets.withColumn("days_late", F.greatest("days_delay", F.lit(0)))
    fit = fit_least_squares(train_df, SCORE_TERMS, "review_score")
    rows = (
        (term, fit.coefficients.get(term), fit.row_count, fit.r_squared)
        for term in (INTERCEPT, *SCORE_TERMS)
    )
    schema = "term string, coefficient double, order_count long, r_squared double"
    return create_small_df(orders.sparkSession, rows, schema)


@job
def score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many review points each day of delay, extra item, extra seller and unit of freight costs."""
    core = open_core(spark, data_dir)
    return fit_score_regression(core["order_items"], facts.order_facts(core))


def fit_rating_effects(
    items: DataFrame, iterations: int = 10, prior_orders: int = PRIOR_ORDERS
) -> DataFrame:
    """Model a score as the global mean plus seller and product effects, fitted by alternating least squares.

    Effects shrink towards 0 as if each had ``prior_orders`` more average scores. The iterations run on data
    pre-aggregated to one row per seller and product, regardless of that pair's order count.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    seller_products = materialize(
        items.filter(
            "seller_id != '' AND product_id != '' AND review_score IS NOT NULL"
        )
        .select("order_id", "seller_id", "product_id", "review_score")
        .distinct()
        .groupBy("seller_id", "product_id")
        .agg(F.count("*").alias("orders"), F.sum("review_score").alias("score_sum")),
        "seller-products",
    )
    global_mean = (
        seller_products.selectExpr("sum(score_sum) / sum(orders)").first()[0] or 0.0
    )

    def fit_effects(
        kind: str, other_kind: str, other_effects: DataFrame | None
    ) -> DataFrame:
        if other_effects is None:
            df = seller_products.withColumn("effect", F.lit(0.0))
        else:
            df = join_lookup(
                seller_products,
                other_effects.select(f"{other_kind}_id", "effect"),
                f"{other_kind}_id",
            )
        return df.groupBy(f"{kind}_id").agg(
            F.expr("sum(orders) AS observations"),
            F.expr("sum(score_sum) / sum(orders) AS raw_score"),
            F.expr(
                f"sum(score_sum - orders * ({global_mean}D + effect)) / (sum(orders) + {prior_orders}) AS effect"
            ),
        )

    def build_report(kind: str, effects: DataFrame) -> DataFrame:
        adjusted = f"{global_mean}D + effect AS adjusted_score"
        return effects.selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS entity_id",
            "observations",
            "raw_score",
            adjusted,
        )

    product_effects = None
    for remaining in reversed(range(iterations)):
        seller_effects = fit_effects("seller", "product", product_effects)
        if remaining % CHECKPOINT_INTERVAL == 0:
            seller_effects = materialize(seller_effects, "seller-effects")
        product_effects = fit_effects("product", "seller", seller_effects)
    return build_report("seller", seller_effects).union(
        build_report("product", product_effects)
    )


@job
def seller_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate how much of a rating is due to the seller and how much to the products that it sells."""
    core = open_core(spark, data_dir)
    return fit_rating_effects(
        facts.build_item_facts(
            core["order_items"], facts.order_facts(core), "review_score"
        )
    )
