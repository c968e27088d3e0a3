"""Extraction of recurring themes from complaints that match no known topic.

A word is salient if it has high lift in those complaints over positive reviews. A message often raises several
issues, so each clause is assigned to its most salient keyword. A keyword becomes a theme if it ranks first in enough
complaints to justify a rule; one that only co-occurs with a stronger keyword does not. A single word can be too broad
for a rule, so each theme also includes the most salient bigram that contains its keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.lexicon import HIGH_SCORE, NEGATIVE, OTHER_COMPLAINT
from parcelvoice.functions.measures import percent
from parcelvoice.functions.text import unaccented_lower, build_bigrams, words
from parcelvoice.operators.joins import COPIES, count_copies, join_lookup
from parcelvoice.operators.reviews import HAS_MESSAGE, label_reviews
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

# Clauses end at punctuation, a line break or a free-standing dash.
CLAUSE_END = r"[.,;:!?\r\n]| - "
# Shorter words are mostly stop words, so they need much higher salience to be chosen as a clause's keyword.
MIN_CONTENT_WORD_LENGTH = 4
# An example shows this many words on each side of its keyword.
CONTEXT_WORDS = 4


def _count_distinct_messages(reviews: DataFrame) -> DataFrame:
    """Count and normalize the distinct messages of uncategorized complaints (``is_complaint``) and positive reviews."""
    is_complaint = F.col("customer_feedback_topic") == OTHER_COMPLAINT.label
    is_positive = (F.col("sentiment_category") != NEGATIVE) & (
        F.col("review_score") >= HIGH_SCORE
    )
    message_col = "review_comment_message"
    return (
        label_reviews(reviews.filter(HAS_MESSAGE).distinct())
        .filter(is_complaint | is_positive)
        .groupBy(message_col, is_complaint.alias("is_complaint"))
        .agg(F.count("*").alias(COPIES), F.sum("review_score").alias("score_sum"))
        .withColumns(
            {
                "text": unaccented_lower(message_col),
                "message_id": F.unhex(F.sha2(message_col, 256)),
            }
        )
        .drop(message_col)
    )


def _compute_term_lifts(
    messages: DataFrame, complaint_count: int, positive_count: int
) -> DataFrame:
    """Compute the ``complaints`` count, ``lift`` over positive reviews and ``salience`` of each unigram and bigram."""
    clauses = F.transform(F.split("text", CLAUSE_END), words)
    terms = F.flatten(
        F.transform(clauses, lambda clause: F.concat(clause, build_bigrams(clause)))
    )
    lift = (F.col("complaints") / max(complaint_count, 1)) / (
        (F.col("content") + 1) / (positive_count + 2)
    )
    return (
        messages.select(
            "is_complaint", COPIES, F.explode(F.array_distinct(terms)).alias("word")
        )
        .groupBy("word")
        .agg(
            F.expr(f"sum(if(is_complaint, {COPIES}, 0)) AS complaints"),
            F.expr(f"sum(if(is_complaint, 0, {COPIES})) AS content"),
        )
        .select(
            "word",
            "complaints",
            lift.alias("lift"),
            (F.col("complaints") * F.log(lift)).alias("salience"),
        )
    )


def _extract_keyword_mentions(complaints: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each clause's top ``keyword``, deduplicated per message, with its ``wording`` and an ``is_main`` flag."""
    message_cols = ["message_id", COPIES, "score_sum"]
    context = F.slice(
        "words",
        F.greatest(F.col("pos") + 1 - CONTEXT_WORDS, F.lit(1)),
        2 * CONTEXT_WORDS + 1,
    )
    clause_words = (
        complaints.select(
            *message_cols,
            F.posexplode(F.split("text", CLAUSE_END)).alias("clause", "text"),
        )
        .withColumn("words", words(F.col("text")))
        .select(
            *message_cols, "clause", "words", F.posexplode("words").alias("pos", "word")
        )
        .select(
            *message_cols, "clause", "word", F.concat_ws(" ", context).alias("wording")
        )
    )
    salience_window = Window.partitionBy("message_id").orderBy(
        F.desc("salience"), "keyword"
    )
    return (
        join_lookup(clause_words, keywords, "word", "inner")
        .groupBy(*message_cols, "clause")
        .agg(
            F.max(
                F.struct("salience", F.length("word"), "word", "lift", "wording")
            ).alias("best")
        )
        .groupBy(
            *message_cols,
            F.col("best.word").alias("keyword"),
            "best.lift",
            "best.salience",
        )
        .agg(F.min("best.wording").alias("wording"))
        .withColumn("is_main", F.row_number().over(salience_window) == 1)
    )


def _select_best_phrases(bigrams: DataFrame) -> DataFrame:
    """Select the best bigram ``phrase`` per ``keyword``. Short added words are down-weighted as likely stop words."""
    candidates = bigrams.withColumn("keyword", F.explode(F.split("word", " ")))
    other_word_length = F.length("word") - F.length("keyword") - 1
    best = F.max(
        F.struct(
            F.col("salience")
            * F.least(other_word_length, F.lit(MIN_CONTENT_WORD_LENGTH)),
            "word",
        )
    )
    return candidates.groupBy("keyword").agg(best["word"].alias("phrase"))


def _get_top_wordings(wordings: DataFrame, limit: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("keyword").orderBy(F.desc("reviews"), "wording")
    )
    return (
        wordings.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .groupBy("keyword")
        .agg(F.expr("listagg(wording, ' | ') WITHIN GROUP (ORDER BY rank) AS examples"))
    )


def extract_complaint_themes(
    reviews: DataFrame,
    min_share: float = 0.01,
    min_reviews: int = 3,
    min_lift: float = 2.0,
    max_examples: int = 3,
) -> DataFrame:
    """Return the keywords that rank first in at least ``min_share`` of uncategorized complaints, with examples."""
    messages = materialize(_count_distinct_messages(reviews), "messages")
    class_counts = dict(count_copies(messages, "is_complaint").collect())
    complaint_count = class_counts.get(True, 0)
    positive_count = class_counts.get(False, 0)
    min_support = max(min_reviews, min_share * complaint_count)
    is_salient = (F.col("complaints") >= min_support) & (F.col("lift") >= min_lift)
    terms = materialize(
        _compute_term_lifts(messages, complaint_count, positive_count).filter(
            is_salient
        ),
        "telling-terms",
    )
    keywords = terms.filter("word NOT LIKE '% %'")
    bigrams = terms.filter("word LIKE '% %'")
    length_factor = F.least(F.length("word") / MIN_CONTENT_WORD_LENGTH, F.lit(1))
    keywords = keywords.withColumn("salience", F.col("salience") * length_factor**3)

    wordings = materialize(
        _extract_keyword_mentions(messages.filter("is_complaint"), keywords)
        .groupBy("keyword", "lift", "wording")
        .agg(
            F.sum(COPIES).alias("reviews"),
            F.sum(F.when(F.col("is_main"), F.col(COPIES))).alias("main_reviews"),
            F.sum("score_sum").alias("score_sum"),
        ),
        "wordings",
    )
    totals = (
        F.sum(name).alias(name) for name in ("reviews", "main_reviews", "score_sum")
    )
    themes = (
        wordings.groupBy("keyword", "lift")
        .agg(*totals)
        .filter(F.col("main_reviews") >= min_support)
    )
    enriched = themes.join(_get_top_wordings(wordings, max_examples), "keyword").join(
        _select_best_phrases(bigrams), "keyword", "left"
    )
    return enriched.select(
        "keyword",
        F.coalesce("phrase", "keyword").alias("phrase"),
        F.col("reviews").alias("review_count"),
        percent("reviews", F.lit(complaint_count)).alias("share_pct"),
        F.try_divide("score_sum", "reviews").alias("avg_score"),
        "lift",
        "examples",
    )


@job
def discover_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring themes in negative reviews that fit no named topic, as candidates for new rules."""
    return extract_complaint_themes(open_core(spark, data_dir)["order_reviews"])
