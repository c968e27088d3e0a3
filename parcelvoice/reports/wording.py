"""Review text analysis: keyword accuracy, lexicon gaps and frequent complaint phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.lexicon import (
    HIGH_SCORE,
    LOW_SCORE,
    NEGATIVE,
    PORTUGUESE,
    POSITIVE,
    Lexicon,
)
from parcelvoice.functions.text import (
    composed_lower,
    contains_any,
    build_bigrams,
    words,
)
from parcelvoice.operators.columns import with_columns_evaluated_once
from parcelvoice.operators.reviews import (
    HAS_MESSAGE,
    IS_POLAR,
    label_reviews,
    with_match_text,
)
from parcelvoice.session import create_small_df
from parcelvoice.sources.tables import open_core


def count_term_matches(reviews: DataFrame, lexicon: Lexicon = PORTUGUESE) -> DataFrame:
    """Count the reviews matching each sentiment term.

    Also count those where it is the only matching term and those whose score contradicts its polarity.
    """
    terms = [(term, NEGATIVE) for term in lexicon.negative] + [
        (term, POSITIVE) for term in lexicon.positive
    ]
    matched_terms = F.filter(F.lit(list(dict(terms))), F.col("match_text").contains)
    term_stats = (
        with_columns_evaluated_once(
            with_match_text(reviews.filter(HAS_MESSAGE)), {"found": matched_terms}
        )
        .selectExpr(
            "review_score", "size(found) = 1 AS alone", "explode(found) AS term"
        )
        .groupBy("term")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count_if(alone) AS sole_hits"),
            F.expr(f"count_if(review_score <= {LOW_SCORE}) AS low"),
            F.expr(f"count_if(review_score >= {HIGH_SCORE}) AS high"),
            F.expr("avg(review_score) AS avg_score"),
        )
    )
    contradicted_sql = f"if(polarity = '{NEGATIVE}', high, low) AS contradicted"
    return (
        create_small_df(reviews.sparkSession, terms, "term string, polarity string")
        .join(term_stats, "term", "left")
        .selectExpr(
            "term", "polarity", "hits", "sole_hits", contradicted_sql, "avg_score"
        )
        .fillna(0, ["hits", "sole_hits", "contradicted"])
    )


@job
def lexicon_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each sentiment keyword matches and how often the review score contradicts it."""
    return count_term_matches(open_core(spark, data_dir)["order_reviews"])


def find_lexicon_candidates(
    reviews: DataFrame,
    lexicon: Lexicon = PORTUGUESE,
    top_n: int = 100,
    min_reviews: int = 3,
) -> DataFrame:
    """Return the ``top_n`` words ranked by their smoothed ratio of low-score to high-score reviews.

    Only words of three or more letters from reviews that match no negative term are considered.
    """
    polar_reviews = reviews.filter(HAS_MESSAGE).filter(IS_POLAR)
    unmatched_reviews = (
        with_match_text(polar_reviews)
        .filter(~contains_any(F.col("match_text"), lexicon.negative))
        .drop("match_text")
    )
    distinct_words = F.array_distinct(words(composed_lower("review_comment_message")))
    word_counts = (
        unmatched_reviews.distinct()
        .select("review_score", F.explode(distinct_words).alias("word"))
        .filter("length(word) >= 3")
        .groupBy("word")
        .agg(
            F.expr(f"count_if(review_score <= {LOW_SCORE}) AS low_reviews"),
            F.expr(f"count_if(review_score >= {HIGH_SCORE}) AS high_reviews"),
        )
        .filter(F.col("low_reviews") >= min_reviews)
        .withColumn("ratio", F.expr("(low_reviews + 1) / (high_reviews + 1)"))
    )
    sort_keys = [F.desc("ratio"), F.desc("low_reviews"), "word"]
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("word_rank")
    return (
        word_counts.orderBy(*sort_keys)
        .limit(top_n)
        .select("word", rank, "low_reviews", "high_reviews", "ratio")
    )


@job
def lexicon_gap_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words most typical of low-scoring reviews that match no negative keyword."""
    return find_lexicon_candidates(open_core(spark, data_dir)["order_reviews"])


def find_frequent_bigrams(reviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the frequent bigrams of each complaint topic, with approximate counts.

    The result includes every bigram making up at least ``min_share`` of a topic's bigrams, and none below half that.
    Each task emits one frequent-items sketch per topic, so shuffle size is independent of vocabulary size. The sketch
    is sized to keep the error below a quarter of ``min_share``.
    """
    share_threshold = min_share * 0.75
    top_k = int(1 / share_threshold) * 2
    max_items_tracked = int(40 / min_share)
    complaints = label_reviews(reviews.filter(HAS_MESSAGE)).filter(
        F.col("sentiment_category") == NEGATIVE
    )
    return (
        with_columns_evaluated_once(
            complaints, {"words": words(composed_lower("review_comment_message"))}
        )
        .select(
            "customer_feedback_topic",
            F.explode(build_bigrams(F.col("words"))).alias("phrase"),
        )
        .groupBy("customer_feedback_topic")
        .agg(
            F.expr("count(*) AS topic_phrases"),
            F.expr(f"approx_top_k(phrase, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr(
            "customer_feedback_topic",
            "inline(top) AS (phrase, approx_count)",
            "topic_phrases",
        )
        .filter(F.col("approx_count") >= F.col("topic_phrases") * share_threshold)
    )


@job
def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams for each complaint topic, with a bounded counting error."""
    return find_frequent_bigrams(open_core(spark, data_dir)["order_reviews"])
