"""The four analytics marts and the order and seller aggregates they are built from.

The marts reflect the source exports as is. Duplicate keys fan out, and unmatched rows default to '' or 0 unless
``fill_defaults`` is false, so an unreviewed order scores 0. See ``facts`` for the cleaned, one-row-per-order view.

The joins never materialize this fan-out. They propagate row counts, sums are weighted by those counts, and the
``*_counted`` functions return a mart with a ``copies`` column for reports to aggregate.

Materialized steps are sorted to cluster similar rows, which shrinks their files and every downstream shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelvoice.functions.dates import days_between, late_flag
from parcelvoice.functions.lexicon import PORTUGUESE, Lexicon
from parcelvoice.functions.measures import (
    PRIOR_ORDERS,
    percent,
    round2,
    smoothed_rating,
)
from parcelvoice.functions.text import byte_length
from parcelvoice.operators.core import Layer
from parcelvoice.operators.joins import (
    COPIES,
    count_copies,
    expand_copies,
    join_lookup,
    join_counted_lookup,
)
from parcelvoice.operators.ordered import compute_totals_as_of
from parcelvoice.operators.reviews import label_reviews, aggregate_scores_by_order
from parcelvoice.session import materialize

# Added to an order's total price so that free goods produce a very large freight ratio instead of null.
PRICE_EPSILON = 0.0001

DELIVERY_SCHEMA = """
    order_id string, customer_id string, review_score smallint, purchase_date timestamp_ntz,
    estimated_delivery_date timestamp_ntz, actual_delivery_date timestamp_ntz, is_late int, days_delay long,
    seller_handling_days long, carrier_transit_days long, freight_value_pct double
"""
SENTIMENT_SCHEMA = """
    review_id string, order_id string, review_score smallint, review_comment_message string, comment_length long,
    sentiment_category string, customer_feedback_topic string, customer_city string, customer_state string,
    category_english string
"""


def build_product_listings(core: Layer) -> DataFrame:
    """Return products with ``copies``, one row per category translation (``category_english``, null if missing)."""
    english_name = F.col("product_category_name_english").alias("category_english")
    translations = count_copies(
        core["category_translation"], "product_category_name", english_name
    )
    return join_counted_lookup(core["products"], translations, "product_category_name")


def get_primary_category(core: Layer) -> DataFrame:
    """Return the English category of each order's lowest-numbered item, breaking ties by name ('' sorts first)."""
    min_category = F.min(F.coalesce("category_english", F.lit(""))).alias(
        "category_english"
    )
    products = build_product_listings(core).groupBy("product_id").agg(min_category)
    items = join_lookup(
        core["order_items"], products, "product_id", defaults={"category_english": ""}
    )
    first_item = F.min(F.struct("order_item_id", "category_english"))
    return items.groupBy("order_id").agg(
        first_item["category_english"].alias("category_english")
    )


def compute_freight_ratio(
    items: DataFrame, epsilon: float = PRICE_EPSILON
) -> DataFrame:
    """Compute freight as a percentage of total price for each order that has items."""
    freight_pct = percent(F.sum("freight_value"), F.sum("price") + epsilon)
    return items.groupBy("order_id").agg(round2(freight_pct).alias("freight_value_pct"))


def _count_order_regions(core: Layer) -> DataFrame:
    """Count order rows by customer region, late delivery flag and order."""
    is_late = late_flag(
        "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    orders = core["orders"].select("order_id", "customer_id", is_late.alias("is_late"))
    regions = count_copies(
        core["customers"], "customer_id", "customer_state", "customer_city"
    )
    orders_with_region = join_counted_lookup(orders, regions, "customer_id")
    columns = ["customer_state", "customer_city", "is_late", "order_id"]
    return count_copies(orders_with_region, *columns).sortWithinPartitions(*columns)


def _count_order_scores(core: Layer) -> DataFrame:
    return count_copies(
        core["order_reviews"], "order_id", "review_score"
    ).sortWithinPartitions("review_score", "order_id")


def order_context(core: Layer) -> DataFrame:
    """Return the order attributes used to enrich reviews: regions with ``copies``, and the primary category."""
    return (
        core.derived(_count_order_regions)
        .drop("is_late")
        .join(get_primary_category(core), "order_id", "left")
    )


def review_sentiment_counted(
    reviews: DataFrame,
    context: DataFrame,
    lexicon: Lexicon = PORTUGUESE,
    fill_defaults: bool = True,
) -> DataFrame:
    """Build the sentiment mart with ``copies`` from ``reviews`` and the ``order_context`` of their orders."""
    context_columns = ["customer_city", "customer_state", "category_english"]
    mart = join_counted_lookup(
        label_reviews(reviews, lexicon), context, "order_id"
    ).select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        byte_length("review_comment_message").alias("comment_length"),
        "sentiment_category",
        "customer_feedback_topic",
        *context_columns,
        COPIES,
    )
    return mart.fillna("", context_columns) if fill_defaults else mart


def review_sentiment(
    core: Layer, lexicon: Lexicon = PORTUGUESE, fill_defaults: bool = True
) -> DataFrame:
    """Build the sentiment mart: each review with its sentiment, topic, customer region and order's primary category."""
    mart = review_sentiment_counted(
        core["order_reviews"], order_context(core), lexicon, fill_defaults
    )
    return expand_copies(mart, "review_id")


def delivery_impact_counted(core: Layer, fill_defaults: bool = True) -> DataFrame:
    """Build the delivery mart with ``copies``, collapsing an order's reviews with the same score into one row."""
    purchased_at = "order_purchase_timestamp"
    shipped_at = "order_delivered_carrier_date"
    delivered_at = "order_delivered_customer_date"
    promised_at = "order_estimated_delivery_date"
    orders = core["orders"].filter("order_status = 'delivered'")
    scored_orders = join_counted_lookup(
        orders, core.derived(_count_order_scores), "order_id", colocate=True
    )
    freight = compute_freight_ratio(core["order_items"]).withColumn(
        "has_items", F.lit(True)
    )
    default_value = F.lit(0 if fill_defaults else None)
    return join_lookup(scored_orders, freight, "order_id", colocate=True).select(
        "order_id",
        "customer_id",
        F.coalesce("review_score", default_value.cast("smallint")).alias(
            "review_score"
        ),
        F.col(purchased_at).alias("purchase_date"),
        F.col(promised_at).alias("estimated_delivery_date"),
        F.col(delivered_at).alias("actual_delivery_date"),
        late_flag(delivered_at, promised_at).alias("is_late"),
        F.zeroifnull(days_between(promised_at, delivered_at)).alias("days_delay"),
        F.zeroifnull(days_between(purchased_at, shipped_at)).alias(
            "seller_handling_days"
        ),
        F.zeroifnull(days_between(shipped_at, delivered_at)).alias(
            "carrier_transit_days"
        ),
        F.when(F.col("has_items"), F.col("freight_value_pct"))
        .otherwise(default_value)
        .alias("freight_value_pct"),
        COPIES,
    )


def delivery_impact(core: Layer, fill_defaults: bool = True) -> DataFrame:
    """Build the delivery mart: lateness, handling days, transit days and freight ratio per delivered order and review.

    Lateness compares timestamps while durations count calendar days, so an order can be late with a delay of 0 days.
    """
    return expand_copies(delivery_impact_counted(core, fill_defaults), "order_id")


def _count_additional_late_lines(
    core: Layer, multi_hand_off_orders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count late hand-offs by ``keys``, excluding the last, for items due between an order's first and last ones."""
    multi_hand_off_orders = materialize(multi_hand_off_orders, "tangled-orders")
    items = join_lookup(core["order_items"], multi_hand_off_orders, "order_id", "inner")
    items = items.filter(
        "first_hand_off <= shipping_limit_date AND shipping_limit_date < last_hand_off"
    )
    exclusive_cutoff = F.expr("shipping_limit_date + INTERVAL 1 MICROSECOND AS at")
    items = materialize(
        count_copies(items, *keys, "hand_offs", exclusive_cutoff), "tangled-items"
    )
    hand_offs = join_lookup(
        core["orders"], multi_hand_off_orders, "order_id", "semi"
    ).filter("order_delivered_carrier_date IS NOT NULL")
    hand_offs = materialize(
        hand_offs.selectExpr(
            "order_id", "order_delivered_carrier_date AS at", "1 AS in_time"
        ),
        "hand-offs",
    )
    return (
        join_lookup(
            items,
            compute_totals_as_of(items, hand_offs, ["order_id"], "at", ["in_time"]),
            ["order_id", "at"],
        )
        .groupBy(*keys)
        .agg(F.expr(f"sum({COPIES} * (hand_offs - in_time - 1)) AS further"))
    )


def _summarize_orders(
    orders: DataFrame, reviews: DataFrame | None = None, list_scores: bool = False
) -> DataFrame:
    """Aggregate by ``order_id``: ``versions``, hand-off count and range, and optionally ``reviews`` and ``score_sum``.

    With ``list_scores``, ``reviews`` must come from ``_count_order_scores``, and each score is collected into
    ``scores`` with its count. A score is one byte, so the array has at most 256 elements.
    """
    df = orders.selectExpr(
        "order_id", "1 AS version", "order_delivered_carrier_date AS at"
    )
    agg_exprs = [
        "sum(version) versions",
        "count(at) hand_offs",
        "min(at) first_hand_off",
        "max(at) last_hand_off",
    ]
    if reviews is not None:
        scores = (
            reviews
            if list_scores
            else reviews.select("order_id", "review_score", F.lit(1).alias(COPIES))
        )
        agg_exprs += [
            f"sum({COPIES}) reviews",
            f"sum({COPIES} * review_score) score_sum",
        ]
        if list_scores:
            agg_exprs.append(
                f"collect_list(struct(review_score, {COPIES})) FILTER (WHERE {COPIES} > 0) scores"
            )
        df = df.unionByName(scores, allowMissingColumns=True)
    summaries = df.groupBy("order_id").agg(*map(F.expr, agg_exprs))
    sort_columns = [
        name
        for name in ("reviews", "score_sum", "last_hand_off")
        if name in summaries.columns
    ]
    return materialize(
        summaries.sortWithinPartitions(*sort_columns), "order-summaries", compact=True
    )


def _aggregate_order_lines(
    core: Layer, summaries: DataFrame, keys: Sequence[str] = ("order_id", "seller_id")
) -> DataFrame:
    """Compute the ``seller_order_lines`` counts by ``keys``, keeping any review columns from ``summaries``.

    Items are joined to one row per order with its first and last hand-off. That determines lateness except for items
    due between the two in an order with more than two hand-offs, which are counted with a running total.
    """
    all_late = F.col("first_hand_off") > F.col("shipping_limit_date")
    late_count = F.when(all_late, F.col("hand_offs")).otherwise(
        late_flag("last_hand_off", "shipping_limit_date")
    )
    lines = (
        join_lookup(
            core["order_items"],
            summaries,
            "order_id",
            defaults={"versions": 1},
            colocate=True,
        )
        .groupBy(
            *keys,
            *(
                name
                for name in ("reviews", "score_sum", "scores")
                if name in summaries.columns
            ),
        )
        .agg(
            F.count("*").alias("items"),
            F.sum("versions").alias("lines"),
            F.sum(late_count).alias("late_lines"),
        )
    )
    multi_hand_off_orders = summaries.filter(
        "hand_offs > 2 AND first_hand_off < last_hand_off"
    )
    if multi_hand_off_orders.isEmpty():
        return lines
    lines = lines.join(
        materialize(
            _count_additional_late_lines(core, multi_hand_off_orders, keys),
            "late-lines",
        ),
        list(keys),
        "left",
    )
    return lines.withColumn(
        "late_lines", F.col("late_lines") + F.zeroifnull("further")
    ).drop("further")


def seller_order_lines(core: Layer) -> DataFrame:
    """Count ``lines`` (items times order rows) and ``late_lines`` (shipped past the deadline) by order and seller."""
    return _aggregate_order_lines(core, _summarize_orders(core["orders"])).drop("items")


def rate_sellers(
    totals: DataFrame, mean_score: Column, prior_orders: int = PRIOR_ORDERS
) -> DataFrame:
    """Build the scorecard from per-seller ``orders``, ``lines``, ``late_lines``, ``scored_lines`` and ``score_sum``."""
    order_count = F.col("orders")
    rating = smoothed_rating(
        order_count * F.try_divide("score_sum", "scored_lines"),
        order_count,
        mean_score,
        prior_orders,
    )
    return totals.select(
        "seller_id",
        order_count.alias("total_seller_orders"),
        round2(rating).alias("seller_bayesian_rating"),
        round2(percent("late_lines", "lines")).alias("seller_late_shipping_rate"),
    )


def _build_scorecard(
    lines: DataFrame, summaries: DataFrame, prior_orders: int, fill_defaults: bool
) -> DataFrame:
    """Build the scorecard from ``_aggregate_order_lines`` rows. ``is_first`` must flag one per order and seller."""
    totals = (
        lines.fillna({"reviews": 1, "score_sum": 0} if fill_defaults else {})
        .groupBy("seller_id")
        .agg(
            F.expr("count_if(is_first) AS orders"),
            F.expr("sum(double(lines) * coalesce(reviews, 1)) AS lines"),
            F.expr("sum(double(late_lines) * coalesce(reviews, 1)) AS late_lines"),
            F.expr("sum(double(lines) * reviews) AS scored_lines"),
            F.expr("sum(double(lines) * score_sum) AS score_sum"),
        )
    )
    mean_score = summaries.agg(F.sum("score_sum") / F.sum("reviews")).scalar()
    return rate_sellers(totals, mean_score, prior_orders)


def seller_scorecard(
    core: Layer, prior_orders: int = PRIOR_ORDERS, fill_defaults: bool = True
) -> DataFrame:
    """Compute each seller's distinct orders, smoothed rating and late shipping rate. Lines count once per review."""
    summaries = _summarize_orders(core["orders"], core["order_reviews"])
    lines = _aggregate_order_lines(core, summaries).withColumn("is_first", F.lit(True))
    return _build_scorecard(lines, summaries, prior_orders, fill_defaults)


def product_seller_quality_counted(
    core: Layer, prior_orders: int = PRIOR_ORDERS, fill_defaults: bool = True
) -> DataFrame:
    """Build the quality mart with ``copies``, collapsing an order's identical items and same-score reviews.

    Items and reviews are read and joined once. The mart rows and the scorecard both reuse the materialized result.
    """
    products = count_copies(
        build_product_listings(core),
        "product_id",
        F.col("category_english").alias("product_category"),
        "product_photos_qty",
        "product_weight_g",
        F.col("product_description_lenght").alias("product_description_length"),
    )
    keys = ("order_id", "product_id", "seller_id")
    summaries = _summarize_orders(
        core["orders"], core.derived(_count_order_scores), list_scores=True
    )
    # The window runs on aggregated items, so even a skewed order has only one row per product and seller.
    is_first = (
        F.row_number().over(
            Window.partitionBy("order_id", "seller_id").orderBy("product_id")
        )
        == 1
    )
    sales = _aggregate_order_lines(core, summaries, keys).withColumn(
        "is_first", is_first
    )
    sales = materialize(
        sales.sortWithinPartitions("seller_id", "product_id", "score_sum"),
        "sales",
        compact=True,
    )
    mart = sales.select(*keys, "items", F.inline_outer("scores"))
    mart = mart.selectExpr(
        *keys, "review_score", f"items * coalesce({COPIES}, 1) AS {COPIES}"
    )
    mart = join_counted_lookup(mart, products, "product_id")
    defaults = {"review_score": 0, "product_category": ""} if fill_defaults else None
    return join_lookup(
        mart,
        _build_scorecard(sales, summaries, prior_orders, fill_defaults),
        "seller_id",
        defaults=defaults,
    )


def product_seller_quality(
    core: Layer, prior_orders: int = PRIOR_ORDERS, fill_defaults: bool = True
) -> DataFrame:
    """Build the quality mart: product attributes and seller scorecard per item and review, for all order statuses."""
    return expand_copies(
        product_seller_quality_counted(core, prior_orders, fill_defaults), "order_id"
    )


def regional_logistics(core: Layer, fill_defaults: bool = True) -> DataFrame:
    """Build the regional mart: metrics by customer state and city over all order, review, item and seller combinations.

    ``pct_orders_late`` divides late combinations by distinct orders, so it can exceed 100.
    """
    region_keys = ["customer_state", "customer_city"]
    orders = core.derived(_count_order_regions)
    items_by_origin = (
        join_counted_lookup(
            core["order_items"],
            count_copies(core["sellers"], "seller_id", "seller_state"),
            "seller_id",
        )
        .groupBy("order_id", "seller_state")
        .agg(
            F.sum(COPIES).alias("items"),
            F.sum(F.col("freight_value") * F.col(COPIES)).alias("freight"),
        )
    )
    joined = orders.join(
        aggregate_scores_by_order(core["order_reviews"]), "order_id", "left"
    ).join(items_by_origin, "order_id", "left")
    if fill_defaults:
        string_defaults = dict.fromkeys([*region_keys, "seller_state"], "")
        joined = joined.fillna(
            {
                **string_defaults,
                "reviews": 1,
                "score_sum": 0,
                "items": 1,
                "freight": 0.0,
            }
        )

    # Fan-out weights: the number of combinations per review, per item and for the whole row.
    review_count, item_count = (
        F.coalesce(name, F.lit(1)).cast("double") for name in ("reviews", "items")
    )
    review_weight = F.col(COPIES) * item_count
    item_weight = F.col(COPIES) * review_count
    row_weight = review_weight * review_count

    def count_combinations_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), row_weight).otherwise(0))

    # Averages often fall on a half cent. Remove floating-point error from the sum so they round deterministically.
    total_freight = F.rint(F.sum(item_weight * F.col("freight")) * 1e6) / 1e6
    total_orders = F.count_distinct("order_id")
    metrics = {
        "avg_review_score": F.sum(review_weight * F.col("score_sum"))
        / F.sum(review_weight * F.col("reviews")),
        "pct_orders_late": percent(
            count_combinations_where("is_late = 1"), total_orders
        ),
        "avg_freight_value": total_freight / F.sum(item_weight * F.col("items")),
        "pct_interstate_shipments": percent(
            count_combinations_where("customer_state != seller_state"),
            F.sum(row_weight),
        ),
    }
    rounded_metrics = (round2(metric).alias(name) for name, metric in metrics.items())
    return (
        joined.filter("customer_state IS NOT NULL")
        .groupBy(*region_keys)
        .agg(total_orders.alias("total_orders"), *rounded_metrics)
    )
