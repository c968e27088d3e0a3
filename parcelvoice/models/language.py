"""A sentiment classifier trained on review text, to catch what the keyword lists miss."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import utc
from parcelvoice.functions.lexicon import LOW_SCORE
from parcelvoice.functions.measures import clamp
from parcelvoice.functions.text import unaccented_lower, build_bigrams, words
from parcelvoice.models.regression import log_odds, fit_logistic, sigmoid
from parcelvoice.operators.columns import with_columns_evaluated_once
from parcelvoice.operators.joins import COPIES, count_copies
from parcelvoice.operators.reviews import HAS_MESSAGE, IS_POLAR, label_reviews
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

TRAIN_UNTIL = "2023-07-01"

# Cap on the log-odds evidence. Beyond it, a longer message does not make a low score any more certain.
MAX_EVIDENCE = 100.0


def _with_hashed_terms(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``: the message's words and word pairs. Pairs are what tells "não recomendo" from "recomendo"."""
    tokenized = with_columns_evaluated_once(
        df, {"words": words(unaccented_lower("review_comment_message"))}
    )
    terms = tokenized.withColumn(
        "terms", F.concat("words", build_bigrams(F.col("words")))
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(terms)


def _with_p_negative(
    df: DataFrame, train_df: DataFrame, num_features: int, smoothing: float
) -> DataFrame:
    """Add ``p_negative`` to ``df``, training on ``features`` and ``label`` in ``train_df``, weighted by ``COPIES``."""
    class_counts = dict(count_copies(train_df, "label").collect())
    if len(class_counts) < 2:
        return df.withColumn(
            "p_negative",
            sigmoid(
                F.lit(log_odds(class_counts.get(1.0, 0), sum(class_counts.values())))
            ),
        )

    model = NaiveBayes(
        weightCol=COPIES, smoothing=smoothing, probabilityCol="", predictionCol=""
    ).fit(train_df)
    log_likelihoods = vector_to_array(F.col("rawPrediction"))
    evidence = clamp(
        log_likelihoods[1] - log_likelihoods[0], -MAX_EVIDENCE, MAX_EVIDENCE
    )
    histogram = count_copies(
        model.transform(train_df), F.rint(evidence).alias("evidence"), "label"
    )
    calibration = fit_logistic(
        materialize(histogram.repartition(1), "sentiment-evidence"),
        ["evidence"],
        "label",
        COPIES,
    )
    scored = model.transform(_with_hashed_terms(df, num_features)).withColumn(
        "evidence", evidence
    )
    return scored.withColumn("p_negative", sigmoid(calibration.linear_score()))


def predict_sentiment(
    reviews: DataFrame,
    train_until: str = TRAIN_UNTIL,
    num_features: int = 2**17,
    smoothing: float = 0.1,
) -> DataFrame:
    """Predict the probability of a low score for each message from ``train_until`` on, training on earlier messages.

    Naive Bayes on hashed terms trains in one pass from exact counts, so it is deterministic and does not grow with
    the vocabulary. It is overconfident, so it is calibrated by a logistic regression on a histogram of its log-odds.
    """
    messages = reviews.filter(HAS_MESSAGE).distinct()
    before_cutoff = F.col("review_answer_timestamp") < utc(train_until)
    label = (F.col("review_score") <= LOW_SCORE).cast("double").alias("label")
    train_df = _with_hashed_terms(
        count_copies(
            messages.filter(before_cutoff).filter(IS_POLAR),
            "review_comment_message",
            label,
        ),
        num_features,
    )
    train_df = materialize(
        train_df.select("features", "label", COPIES), "sentiment-examples"
    )
    scored = _with_p_negative(
        label_reviews(messages.filter(~before_cutoff)),
        train_df,
        num_features,
        smoothing,
    )
    return scored.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        "sentiment_category",
        "p_negative",
    )


@job
def learned_review_sentiment(
    spark: SparkSession, data_dir: str, until: str = TRAIN_UNTIL
) -> DataFrame:
    """Learn sentiment from review text and scores, to catch the negations and spellings that keywords get wrong."""
    return predict_sentiment(open_core(spark, data_dir)["order_reviews"], until)
