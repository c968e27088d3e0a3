"""Review reports: score trends, dashboard KPIs and complaint analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import truncate_to_period
from parcelvoice.functions.lexicon import (
    LOW_SCORE,
    NEGATIVE,
    POSITIVE,
    SHORTAGE,
    WRONG_ITEM,
)
from parcelvoice.functions.measures import (
    band_from,
    first_match,
    percent,
    percent_true,
    round2,
)
from parcelvoice.functions.text import contains_any
from parcelvoice.operators import facts, marts
from parcelvoice.operators.core import Layer
from parcelvoice.operators.facts import FINAL_STATUSES, IS_COMPLETED
from parcelvoice.operators.joins import COPIES, count_copies, join_lookup
from parcelvoice.operators.reviews import (
    label_reviews,
    get_rated_reviews,
    aggregate_scores_by_order,
    with_match_text,
)
from parcelvoice.sources.tables import open_core

TOPIC = "customer_feedback_topic"
IS_NEGATIVE = f"sentiment_category = '{NEGATIVE}'"
DASHBOARD_FILTERS = ("customer_state", "category_english", TOPIC)
BASKET_BOUNDS = (1, 2, 3, 5, 10)
# Portuguese phrases indicating that a parcel was not received.
NOT_RECEIVED_PHRASES = (
    "não recebi",
    "nao recebi",
    "não veio",
    "nao veio",
    "não chegou",
    "nao chegou",
)


def _build_sentiment_mart(core: Layer) -> DataFrame:
    return marts.review_sentiment_counted(
        core["order_reviews"], marts.order_context(core)
    )


def summarize_ratings_by_year(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the distinct order count and the mean score over joined order-review rows, by purchase year."""
    order_years = count_copies(
        orders, "order_id", F.year("order_purchase_timestamp").alias("purchase_year")
    )
    mean_score = F.expr(
        f"sum(double({COPIES}) * score_sum) / sum(double({COPIES}) * reviews)"
    )
    return (
        order_years.join(aggregate_scores_by_order(reviews), "order_id", "left")
        .groupBy("purchase_year")
        .agg(
            F.count("*").alias("total_orders"),
            round2(mean_score).alias("avg_overall_rating"),
        )
        .orderBy("purchase_year")
    )


@job
def yearly_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count and mean review score per year as a sanity check after a data refresh."""
    core = open_core(spark, data_dir)
    return summarize_ratings_by_year(core["orders"], core["order_reviews"])


def build_sentiment_cube(counted_mart: DataFrame) -> DataFrame:
    """Aggregate the counted sentiment mart over every subset of dashboard filters. A null dimension means "all"."""
    measures = {
        "rows": "1",
        "score_sum": "review_score",
        "negative": f"int({IS_NEGATIVE})",
        "positive": f"int(sentiment_category = '{POSITIVE}')",
        "comments": "int(comment_length IS NOT NULL)",
        "comment_bytes": "comment_length",
    }
    order_totals = counted_mart.groupBy("order_id", *DASHBOARD_FILTERS).agg(
        *(
            F.expr(f"sum({COPIES} * {expression}) AS {name}")
            for name, expression in measures.items()
        )
    )
    # Nearly every order falls in one group and can use a plain count. Only the rest need a distinct count in the cube.
    in_multiple_groups = F.count("*").over(Window.partitionBy("order_id")) > 1
    return (
        order_totals.withColumn(
            "shared_order", F.when(in_multiple_groups, F.col("order_id"))
        )
        .cube(*DASHBOARD_FILTERS)
        .agg(
            F.expr("sum(rows) AS review_rows"),
            F.expr(
                "count_if(shared_order IS NULL) + count(DISTINCT shared_order) AS order_count"
            ),
            F.expr("sum(score_sum) / sum(rows) AS avg_score"),
            F.expr("sum(negative) / sum(rows) * 100 AS negative_pct"),
            F.expr("sum(positive) / sum(rows) * 100 AS positive_pct"),
            F.expr(
                "try_divide(sum(comment_bytes), sum(comments)) AS avg_comment_length"
            ),
        )
    )


@job
def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sentiment metrics for every dashboard filter on state, category and topic."""
    return build_sentiment_cube(_build_sentiment_mart(open_core(spark, data_dir)))


def summarize_ratings_by_month(reviews: DataFrame) -> DataFrame:
    """Summarize scores for every month from the first rated review to the last, including months with no reviews.

    The unpartitioned windows process only one row per month.
    """
    monthly_totals = (
        label_reviews(get_rated_reviews(reviews))
        .groupBy(truncate_to_period("review_creation_date", "month").alias("reviewed"))
        .agg(
            F.expr(
                f"struct(count(*) AS n, sum(review_score) AS score, count_if({IS_NEGATIVE}) AS negative) AS sums"
            )
        )
    )
    fill_until = F.coalesce(
        F.add_months(F.lead("reviewed").over(Window.orderBy("reviewed")), -1),
        "reviewed",
    )
    all_months = (
        monthly_totals.withColumn("until", fill_until)
        .selectExpr(
            "*", "explode(sequence(reviewed, until, INTERVAL 1 MONTH)) AS month"
        )
        .selectExpr("month", "if(month = reviewed, sums, null) AS sums")
    )
    month_window = Window.orderBy("month")
    rolling_window = month_window.rowsBetween(-2, 0)
    mean_score = F.try_divide("sums.score", "sums.n")
    return all_months.select(
        "month",
        F.zeroifnull("sums.n").alias("review_count"),
        mean_score.alias("avg_score"),
        percent("sums.negative", "sums.n").alias("negative_pct"),
        F.try_divide(
            F.sum("sums.score").over(rolling_window),
            F.sum("sums.n").over(rolling_window),
        ).alias("rolling_score"),
        F.lag(mean_score, 12).over(month_window).alias("year_ago_score"),
    )


@job
def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly review scores with a three-month rolling average and a year-over-year comparison."""
    return summarize_ratings_by_month(open_core(spark, data_dir)["order_reviews"])


def rank_complaint_topics(counted_mart: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` complaint topics per category. Window inputs have one row per English category and topic."""
    counts = count_copies(counted_mart.filter(IS_NEGATIVE), "category_english", TOPIC)

    def sum_over(*partition_columns: str) -> Column:
        return F.sum(COPIES).over(Window.partitionBy(*partition_columns))

    share = F.col(COPIES) / sum_over("category_english")
    rank = F.row_number().over(
        Window.partitionBy("category_english").orderBy(F.desc(COPIES), TOPIC)
    )
    return counts.select(
        "category_english",
        rank.alias("topic_rank"),
        TOPIC,
        F.col(COPIES).alias("complaints"),
        (share * 100).alias("share_pct"),
        (share / (sum_over(TOPIC) / sum_over())).alias("lift"),
    ).filter(F.col("topic_rank") <= top_n)


@job
def top_complaints_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three complaint topics per product category, with their lift over the whole marketplace."""
    return rank_complaint_topics(_build_sentiment_mart(open_core(spark, data_dir)))


def summarize_fulfilment_errors(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize missing and wrong item complaints on completed, reviewed orders by basket size and multi-seller flag."""
    complaints = (
        label_reviews(reviews)
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col(TOPIC) == SHORTAGE.label).alias("shortage"),
            F.bool_or(F.col(TOPIC) == WRONG_ITEM.label).alias("wrong_item"),
        )
    )
    basket_size = band_from(F.col("item_count"), BASKET_BOUNDS).alias("min_items")
    return (
        facts.aggregate_baskets(items, orders.filter(IS_COMPLETED))
        .join(complaints, "order_id")
        .groupBy(basket_size, F.expr("seller_count > 1 AS multi_seller"))
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count_if(shortage) AS shortage_orders"),
            F.expr("count_if(wrong_item) AS wrong_item_orders"),
            percent_true(F.expr("shortage OR wrong_item")).alias("warehouse_error_pct"),
        )
    )


@job
def shortage_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how missing and wrong item complaints vary with basket size and for multi-seller orders."""
    core = open_core(spark, data_dir)
    return summarize_fulfilment_errors(
        core["order_items"], facts.order_facts(core), core["order_reviews"]
    )


def detect_weekly_spikes(
    reviews: DataFrame,
    orders: DataFrame,
    baseline_weeks: int = 8,
    min_complaints: int = 3,
    spike_factor: int = 2,
) -> DataFrame:
    """Count complaints per state, week and topic, and flag spikes.

    A spike has at least ``min_complaints`` complaints and a share of reviews more than ``spike_factor`` times the
    topic's share over the preceding ``baseline_weeks`` weeks.
    """
    order_states = orders.select("order_id", "customer_state")
    week = truncate_to_period("review_answer_timestamp", "week").alias("week_start")
    weekly_counts = (
        join_lookup(
            label_reviews(reviews.distinct()),
            order_states,
            "order_id",
            defaults={"customer_state": ""},
        )
        .groupBy("customer_state", week, TOPIC, "sentiment_category")
        .agg(F.count("*").alias("complaints"))
    )

    def sum_over_range(
        first_day_offset: int, last_day_offset: int, *partition_columns: str
    ) -> Column:
        window = Window.partitionBy("customer_state", *partition_columns).orderBy(
            F.unix_date("week_start")
        )
        return F.zeroifnull(
            F.sum("complaints").over(
                window.rangeBetween(first_day_offset, last_day_offset)
            )
        )

    with_baseline = weekly_counts.withColumns(
        {
            "reviews": sum_over_range(0, 0),
            "base_complaints": sum_over_range(-7 * baseline_weeks, -1, TOPIC),
            "base_reviews": sum_over_range(-7 * baseline_weeks, -1),
        }
    )
    # Cross-multiply to compare the two shares exactly. Use decimals because the products can overflow 64 bits.
    scaled_current = F.col("complaints").cast("decimal(19)") * F.col("base_reviews")
    scaled_baseline = F.col("base_complaints").cast("decimal(19)") * F.col("reviews")
    flagged = with_baseline.withColumn(
        "is_spike",
        (F.col("complaints") >= min_complaints)
        & (scaled_current > scaled_baseline * spike_factor),
    )
    return flagged.filter(IS_NEGATIVE).drop("sentiment_category")


@job
def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekly complaint spikes per state and topic against a trailing eight-week baseline."""
    core = open_core(spark, data_dir)
    return detect_weekly_spikes(core["order_reviews"], facts.order_facts(core))


def _parcel_status_at(timestamp_column: str) -> Column:
    """Return the delivery status as of ``timestamp_column``. Orders closed without delivery never count as waiting."""
    status = F.col("order_status")
    has_arrived = F.col("delivered_at") <= F.col(timestamp_column)
    rules = [
        (status.isin(*FINAL_STATUSES) & (status != "delivered"), "called_off"),
        ((status == "delivered") & F.isnull("delivered_at"), "delivery_time_unknown"),
        (has_arrived & (F.col("delivered_at") > F.col("promised_at")), "arrived_late"),
        (has_arrived, "arrived_on_time"),
        (F.col(timestamp_column) > F.col("promised_at"), "waiting_overdue"),
    ]
    return first_match(rules, "waiting_not_due")


def summarize_scores_by_answer_timing(
    reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize rated reviews of known orders by delivery status when the survey was sent and when it was answered."""
    is_low_score = F.col("review_score") <= LOW_SCORE
    not_received = contains_any(F.col("match_text"), NOT_RECEIVED_PHRASES)
    rated_reviews = with_match_text(get_rated_reviews(reviews)).withColumn(
        "not_received", not_received
    )
    status_when_sent = _parcel_status_at("review_creation_date")
    status_when_answered = _parcel_status_at("review_answer_timestamp")
    return (
        join_lookup(rated_reviews, orders.drop("review_score"), "order_id", "inner")
        .groupBy(
            status_when_sent.alias("when_asked"),
            status_when_answered.alias("when_answered"),
        )
        .agg(
            F.count("*").alias("review_count"),
            F.avg("review_score").alias("avg_score"),
            F.count_if(is_low_score).alias("low_scores"),
            percent_true(is_low_score).alias("low_score_pct"),
            F.count_if("not_received").alias("not_received_complaints"),
        )
    )


@job
def score_by_answer_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many low scores and "not received" complaints come from buyers surveyed before delivery."""
    core = open_core(spark, data_dir)
    return summarize_scores_by_answer_timing(
        core["order_reviews"], facts.order_facts(core)
    )
