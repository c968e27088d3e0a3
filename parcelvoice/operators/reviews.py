"""Review labelling, filters and aggregates shared by several marts and reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.functions.lexicon import (
    HIGH_SCORE,
    LOW_SCORE,
    PORTUGUESE,
    Lexicon,
    feedback_topic,
    sentiment,
)
from parcelvoice.functions.text import ascii_lower
from parcelvoice.operators.columns import with_columns_evaluated_once

IS_RATED = "review_score BETWEEN 1 AND 5"
IS_POLAR = (
    f"{IS_RATED} AND (review_score <= {LOW_SCORE} OR review_score >= {HIGH_SCORE})"
)
HAS_MESSAGE = "review_comment_message IS NOT NULL"


def with_match_text(reviews: DataFrame) -> DataFrame:
    """Add ``match_text``, the message normalized for keyword matching. The title is never searched."""
    return with_columns_evaluated_once(
        reviews, {"match_text": ascii_lower("review_comment_message")}
    )


@cache
def _build_label_columns(lexicon: Lexicon) -> tuple[Column, Column]:
    text = F.col("match_text")
    return sentiment(text, F.col("review_score"), lexicon), feedback_topic(
        text, F.col("sentiment_category"), lexicon
    )


def label_reviews(reviews: DataFrame, lexicon: Lexicon = PORTUGUESE) -> DataFrame:
    """Add ``sentiment_category`` and ``customer_feedback_topic`` to core reviews, batch or streaming."""
    polarity, topic = _build_label_columns(lexicon)
    labelled = with_columns_evaluated_once(
        with_match_text(reviews), {"sentiment_category": polarity}
    )
    return labelled.withColumn("customer_feedback_topic", topic).drop("match_text")


def get_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Return the distinct reviews with a score between 1 and 5."""
    return reviews.filter(IS_RATED).distinct()


def aggregate_scores_by_order(reviews: DataFrame) -> DataFrame:
    """Compute the review count (``reviews``) and ``score_sum`` for each ``order_id``."""
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("score_sum")
    )
