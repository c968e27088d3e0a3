"""Reports on delivery performance, causes of delay and their impact on review scores."""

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
from parcelvoice.functions.lexicon import LOW_SCORE
from parcelvoice.functions.measures import (
    band_from,
    first_match,
    percent,
    weighted_mean,
)
from parcelvoice.operators import facts, marts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.facts import FINAL_STATUSES, IS_COMPLETED
from parcelvoice.operators.joins import COPIES
from parcelvoice.operators.ordered import compute_running_totals
from parcelvoice.operators.reviews import IS_RATED
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

# Inclusive upper bound of each delay band, in days; anything later is "late_8_plus".
DELAY_BANDS = {
    "early_8_plus": -8,
    "early_1_7": -1,
    "on_day": 0,
    "late_1_3": 3,
    "late_4_7": 7,
}
DISTANCE_BOUNDS_KM = (0, 50, 200, 500, 1000, 2000)
STAGES = {
    "handling": ("purchased_at", "handed_at"),
    "transit": ("handed_at", "delivered_at"),
    "total": ("purchased_at", "delivered_at"),
}


def summarize_scores_by_delay_band(weighted_mart: DataFrame) -> DataFrame:
    """Aggregate the count-weighted delivery mart's scores and stage durations by delay band. Score 0 means unrated."""
    bands = [
        (F.col("days_delay") <= max_days, band)
        for band, max_days in DELAY_BANDS.items()
    ]
    band = first_match(
        [(F.isnull("actual_delivery_date"), "unknown"), *bands], "late_8_plus"
    )
    weight, is_rated = F.col(COPIES), F.expr(IS_RATED)
    rating = F.when(is_rated, F.col("review_score"))
    return weighted_mart.groupBy(band.alias("delay_band")).agg(
        F.sum(weight).alias("row_count"),
        F.sum(F.when(is_rated, weight).otherwise(0)).alias("rated_rows"),
        weighted_mean(rating, weight).alias("avg_score"),
        (weighted_mean(rating <= LOW_SCORE, weight) * 100).alias("low_score_pct"),
        weighted_mean(F.col("seller_handling_days"), weight).alias("avg_handling_days"),
        weighted_mean(F.col("carrier_transit_days"), weight).alias("avg_transit_days"),
    )


@job
def score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by delivery delay relative to the promised date."""
    return summarize_scores_by_delay_band(
        marts.delivery_impact_counted(open_core(spark, data_dir))
    )


def attribute_lateness(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Assign a cause to each late order in the order facts: "seller" if an on-time hand-off would avoid the delay."""
    deadlines = items.groupBy("order_id").agg(
        F.min("shipping_limit_date").alias("deadline")
    )
    delay = seconds_between("promised_at", "delivered_at")
    overrun = seconds_between("deadline", "handed_at")
    cause = first_match(
        [
            (overrun.isNull(), "unknown"),
            (overrun <= 0, "carrier"),
            (overrun >= delay, "seller"),
        ],
        "both",
    )
    return (
        orders.filter("is_late = 1")
        .join(deadlines, "order_id", "left")
        .select(
            "order_id",
            delay.alias("late_seconds"),
            F.when(overrun < 0, 0).otherwise(overrun).alias("seller_overrun_seconds"),
            cause.alias("cause"),
        )
    )


@job
def late_order_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each late delivery to the seller, the carrier or both."""
    core = open_core(spark, data_dir)
    return attribute_lateness(facts.order_facts(core), core["order_items"])


def compute_lane_metrics(
    items: DataFrame, orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate completed shipments by seller and customer state. Exact percentiles use a delivery-days histogram."""
    lane_keys = ["seller_state", "customer_state"]
    order_columns = ["customer_state", "delivery_days", "is_late", "review_score"]
    histogram = (
        facts.with_seller(
            facts.shipments(items, orders.filter(IS_COMPLETED), *order_columns), sellers
        )
        .groupBy(*lane_keys, "delivery_days")
        .agg(
            F.expr("count(*) AS shipments"),
            F.expr("sum(is_late) AS late"),
            F.expr("sum(freight) AS freight"),
            F.expr("count(review_score) AS rated"),
            F.expr("sum(review_score) AS score_sum"),
        )
    )
    lane_window = Window.partitionBy(*lane_keys)
    shipment_count = F.sum("shipments")
    return (
        histogram.withColumn(
            "reached", shipment_count.over(lane_window.orderBy("delivery_days"))
        )
        .withColumn("total", shipment_count.over(lane_window))
        .groupBy(*lane_keys)
        .agg(
            shipment_count.alias("shipments"),
            percent(F.sum("late"), shipment_count).alias("late_pct"),
            *(
                F.expr(
                    f"min(delivery_days) FILTER (WHERE reached * 100 >= total * {p}) AS p{p}_days"
                )
                for p in (50, 90)
            ),
            F.expr("sum(freight) / sum(shipments) AS avg_freight"),
            F.expr("try_divide(sum(score_sum), sum(rated)) AS avg_score"),
        )
    )


@job
def state_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery time, late rate, freight and scores for each lane from seller state to customer state."""
    core = open_core(spark, data_dir)
    return compute_lane_metrics(
        core["order_items"], facts.order_facts(core), core["sellers"]
    )


def summarize_costs_by_distance_band(
    core: Layer, bounds_km: tuple[int, ...] = DISTANCE_BOUNDS_KM
) -> DataFrame:
    """Aggregate the items of completed orders by distance band. Band -1 means the distance is unknown."""
    completed = facts.order_facts(core).filter(IS_COMPLETED)
    items = facts.build_item_facts(
        core["order_items"],
        completed,
        "customer_zip",
        "delivery_days",
        "is_late",
        "review_score",
    )
    return (
        facts.with_route(items, core)
        .groupBy(band_from(F.col("distance_km"), bounds_km).alias("from_km"))
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("avg(freight_value) AS avg_freight"),
            F.expr("avg(delivery_days) AS avg_delivery_days"),
            F.expr("avg(is_late) * 100 AS late_pct"),
            F.expr("avg(review_score) AS avg_score"),
        )
    )


@job
def distance_band_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight cost, delivery time, late rate and review score by shipping distance."""
    return summarize_costs_by_distance_band(open_core(spark, data_dir))


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders per state and day, up to the latest purchase date.

    To avoid exploding each order into one row per day, it emits a +1 delta when it opens or becomes due and a -1 delta
    on delivery. The backlog is the running total of these deltas by date.
    """
    last_purchase_date = orders.agg(F.max(F.to_date("purchased_at"))).scalar()
    intervals = (
        orders.filter(
            F.col("delivered_at").isNotNull()
            | ~F.col("order_status").isin(*FINAL_STATUSES)
        )
        .selectExpr(
            "customer_state",
            "date(purchased_at) AS opens",
            "date(greatest(purchased_at, promised_at)) AS due",
            "date(delivered_at) AS closes",
        )
        .filter("closes IS NULL OR closes > opens")
    )
    deltas_expr = "stack(3, opens, 1, 0, least(due, closes), 0, 1, closes, -1, -1) AS (day, opened, fell_due)"
    daily_deltas = (
        intervals.selectExpr("customer_state", deltas_expr)
        .filter("day IS NOT NULL")
        .groupBy("customer_state", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("fell_due").alias("fell_due"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = daily_deltas.select(
        "customer_state",
        "day",
        F.date_sub(F.lead("day").over(state_window), 1).alias("until"),
        F.sum("opened").over(state_window).alias("open_orders"),
        F.sum("fell_due").over(state_window).alias("overdue_orders"),
    )
    return (
        running_totals.withColumn("until", F.least("until", last_purchase_date))
        .filter("open_orders > 0 AND day <= until")
        .selectExpr(
            "customer_state",
            "explode(sequence(day, until)) AS day",
            "open_orders",
            "overdue_orders",
        )
    )


@job
def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily backlog of open and overdue orders for each state."""
    return compute_daily_backlog(facts.order_facts(open_core(spark, data_dir)))


def summarize_scores_by_freight_decile(
    orders: DataFrame, freight_ratios: DataFrame
) -> DataFrame:
    """Aggregate rated, completed orders by exact freight share decile. Ties share a decile, so some may be absent."""
    rated_orders = orders.filter(IS_COMPLETED).filter("review_score IS NOT NULL")
    histogram = materialize(
        rated_orders.join(
            freight_ratios.filter("freight_value_pct IS NOT NULL"), "order_id"
        )
        .groupBy(F.col("freight_value_pct").alias("share"))
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(review_score) AS score_sum"),
            F.expr("count_if(is_late = 0) AS punctual"),
            F.expr(
                "sum(review_score) FILTER (WHERE is_late = 0) AS punctual_score_sum"
            ),
        ),
        "freight-shares",
    )
    # Log-scale blocks of width 0.01 keep the block count bounded across the full range of doubles.
    block = F.expr("rint(signum(share) * log1p(abs(share)) * 100)")
    return (
        compute_running_totals(
            histogram,
            [],
            "share",
            block,
            ["orders", "score_sum", "punctual", "punctual_score_sum"],
        )
        .withColumn("all_orders", histogram.agg(F.sum("orders")).scalar())
        .groupBy(F.expr("int(1 + 10 * orders_before DIV all_orders) AS decile"))
        .agg(
            F.expr("sum(orders) AS order_count"),
            F.expr("min(share) AS min_pct"),
            F.expr("max(share) AS max_pct"),
            F.expr("sum(score_sum) / sum(orders) AS avg_score"),
            F.expr(
                "try_divide(sum(punctual_score_sum), sum(punctual)) AS punctual_avg_score"
            ),
        )
    )


@job
def score_by_freight_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether orders with a high freight share get worse reviews, even when they arrive on time."""
    core = open_core(spark, data_dir)
    return summarize_scores_by_freight_decile(
        facts.order_facts(core), marts.compute_freight_ratio(core["order_items"])
    )


def estimate_stage_percentiles(orders: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate stage duration percentiles in seconds, by state and overall (null), within ``1 / accuracy`` in rank."""
    durations = (
        orders.filter(IS_COMPLETED)
        .select(
            "customer_state",
            *(
                seconds_between(*bounds).alias(stage)
                for stage, bounds in STAGES.items()
            ),
        )
        .unpivot("customer_state", list(STAGES), "stage", "seconds")
        .filter("seconds >= 0")
    )
    percentiles = (50, 90, 99)
    estimates = durations.groupingSets(
        [["stage", "customer_state"], ["stage"]], "stage", "customer_state"
    ).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("seconds", [p / 100 for p in percentiles], accuracy).alias(
            "found"
        ),
    )
    percentile_exprs = (
        f"double(found[{index}]) AS p{p}_seconds" for index, p in enumerate(percentiles)
    )
    return estimates.selectExpr(
        "stage", "customer_state", "order_count", *percentile_exprs
    )


@job
def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of seller handling, carrier transit and total delivery time per state."""
    return estimate_stage_percentiles(facts.order_facts(open_core(spark, data_dir)))


def compute_promise_margins(orders: DataFrame, on_time_rate: float = 0.9) -> DataFrame:
    """Aggregate completed orders by state and quarter, reporting the slack in promised dates as ``spare_days``.

    Moving every promised date that many days earlier (later, if negative) meets ``on_time_rate``. As in ``late_pct``, a
    partial day of delay counts as late. The exact percentile uses whole days to keep its aggregation buffer small.
    """
    delay_percentile = F.expr(
        f"percentile_disc({on_time_rate}) WITHIN GROUP (ORDER BY days_lacking)"
    )
    return (
        orders.filter(IS_COMPLETED)
        .withColumn(
            "days_lacking",
            F.ceil(seconds_between("promised_at", "delivered_at") / SECONDS_PER_DAY),
        )
        .groupBy(
            "customer_state",
            truncate_to_period("purchased_at", "quarter").alias("quarter"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.avg(days_between("purchased_at", "promised_at")).alias(
                "avg_promised_days"
            ),
            F.avg("delivery_days").alias("avg_delivery_days"),
            percent(F.sum("is_late"), F.count("*")).alias("late_pct"),
            (-delay_percentile).cast("long").alias("spare_days"),
        )
    )


@job
def promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by how many days promised dates overestimate or underestimate delivery time, per state and quarter."""
    return compute_promise_margins(facts.order_facts(open_core(spark, data_dir)))
