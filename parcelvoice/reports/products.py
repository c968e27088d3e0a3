"""Reports on product defect rates and review scores by listing attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.lexicon import DEFECT
from parcelvoice.functions.measures import band_from, binomial_tail, percent
from parcelvoice.functions.text import contains_any
from parcelvoice.operators import marts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.joins import COPIES, join_lookup, join_counted_lookup
from parcelvoice.operators.reviews import (
    IS_RATED,
    aggregate_scores_by_order,
    with_match_text,
)
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

ATTRIBUTE_BOUNDS = {
    "photos": ("product_photos_qty", (0, 2, 4, 7)),
    "description": ("product_description_lenght", (0, 250, 500, 1000, 2000)),
    "weight": ("product_weight_g", (0, 500, 2000, 10000)),
}


def summarize_scores_by_attribute_band(core: Layer) -> DataFrame:
    """Summarize the quality mart's rated rows by category and attribute band, pre-aggregating per product."""
    order_scores = aggregate_scores_by_order(core["order_reviews"].filter(IS_RATED))
    product_scores = (
        join_lookup(core["order_items"], order_scores, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.sum("reviews").alias("reviews"), F.sum("score_sum").alias("score_sum"))
    )
    id_columns = ["product_category", "product_id", "rows", "score_sum"]
    band_totals = (
        join_counted_lookup(
            product_scores, marts.build_product_listings(core), "product_id"
        )
        .select(
            F.expr("coalesce(category_english, '') AS product_category"),
            "product_id",
            F.expr(f"reviews * {COPIES} AS rows"),
            F.expr(f"double(score_sum) * {COPIES} AS score_sum"),
            *(
                band_from(F.col(column), bounds).alias(name)
                for name, (column, bounds) in ATTRIBUTE_BOUNDS.items()
            ),
        )
        .unpivot(id_columns, list(ATTRIBUTE_BOUNDS), "attribute", "band_from")
        .groupBy("product_category", "attribute", "band_from")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("count(DISTINCT product_id) AS product_count"),
            F.expr("sum(score_sum) AS score_sum"),
        )
    )
    category_window = Window.partitionBy("product_category", "attribute")
    return band_totals.withColumns(
        {
            "avg_score": F.expr("score_sum / row_count"),
            "category_avg_score": F.sum("score_sum").over(category_window)
            / F.sum("row_count").over(category_window),
        }
    ).drop("score_sum")


@job
def score_by_product_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relate photo count, description length and weight to review scores within each product category."""
    return summarize_scores_by_attribute_band(open_core(spark, data_dir))


def compute_defect_rates(
    items: DataFrame, reviews: DataFrame, significance_level: float = 0.05
) -> DataFrame:
    """Compute defect rates for products with at least one defect complaint.

    ``chance`` is the p-value of a one-sided exact binomial test against the marketplace defect rate. ``is_faulty``
    is true when it is below ``significance_level`` divided by the number of products (Bonferroni correction), so
    the probability of any false positive is at most ``significance_level``.
    Only reviewed single-product orders are counted, since a review does not identify a product.
    """
    single_product_orders = (
        items.groupBy("order_id")
        .agg(
            F.min("product_id").alias("product_id"),
            F.max("product_id").alias("last_product"),
        )
        .filter("order_id != '' AND product_id != '' AND product_id = last_product")
    )
    has_defect = F.bool_or(contains_any(F.col("match_text"), DEFECT.terms)).alias(
        "has_defect"
    )
    product_counts = materialize(
        single_product_orders.join(
            with_match_text(reviews).groupBy("order_id").agg(has_defect), "order_id"
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviewed_orders"),
            F.count_if("has_defect").alias("defect_orders"),
        ),
        "product-defects",
    )
    defects = F.col("defect_orders")
    reviewed = F.col("reviewed_orders")
    num_tests, market_rate = product_counts.agg(
        F.count("*"), F.zeroifnull(F.try_divide(F.sum(defects), F.sum(reviewed)))
    ).first()
    p_value = F.udf(
        lambda k, n: binomial_tail(k, n, market_rate), "double", useArrow=True
    )(defects, reviewed)
    # Evaluate the UDF once per distinct pair of counts: millions of products share only a few thousand pairs.
    join_keys = ["reviewed_orders", "defect_orders"]
    p_values = materialize(
        product_counts.filter(defects > 0)
        .select(*join_keys)
        .distinct()
        .withColumn("chance", p_value),
        "chances",
    )
    return join_lookup(product_counts, p_values, join_keys, "inner").select(
        *product_counts.columns,
        percent(defects, reviewed).alias("defect_pct"),
        F.lit(market_rate * 100).alias("market_defect_pct"),
        "chance",
        (F.col("chance") * num_tests < significance_level).alias("is_faulty"),
    )


@job
def faulty_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose defect complaint rate is significantly above the marketplace rate."""
    core = open_core(spark, data_dir)
    return compute_defect_rates(core["order_items"], core["order_reviews"])
