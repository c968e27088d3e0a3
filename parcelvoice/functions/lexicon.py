"""Keyword rules that classify reviews by sentiment and by root-cause or praise topic.

Terms match as plain substrings of the message after ``ascii_lower``, with no word boundaries, negation handling or
accent folding. Keyword matches take precedence over the review score. Pass a custom ``Lexicon`` to change the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from parcelvoice.functions.measures import first_match
from parcelvoice.functions.text import contains_any

NEGATIVE = "Negative"
POSITIVE = "Positive"
NEUTRAL = "Neutral"

# Scores at or below LOW_SCORE are negative; scores at or above HIGH_SCORE are positive.
LOW_SCORE, HIGH_SCORE = 2, 4


@dataclass(frozen=True)
class Topic:
    """A label for reviews of one sentiment. A topic with no terms is the fallback when no earlier topic matches."""

    sentiment: str
    label: str
    terms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms for each sentiment, and topics in order of precedence."""

    negative: tuple[str, ...]
    positive: tuple[str, ...]
    topics: tuple[Topic, ...]


# Portuguese keywords and topics. Dashboards filter on the topic labels.
NEGATIVE_TERMS = (
    "atraso",
    "demorou",
    "não recebi",
    "nao recebi",
    "não veio",
    "nao veio",
    "faltando",
    "faltou",
    "incompleto",
    "quantidade",
    "ruim",
    "pessimo",
    "quebrado",
    "estragado",
    "defeito",
    "falta",
    "errado",
)
POSITIVE_TERMS = (
    "excelente",
    "otimo",
    "perfeito",
    "lindo",
    "adorou",
    "parabens",
    "recomendo",
    "rápido",
    "bom",
    "100%",
)
SHORTAGE = Topic(
    NEGATIVE,
    "Warehouse (Missing Items / Quantity Shortage)",
    (
        "não recebi",
        "nao recebi",
        "não veio",
        "nao veio",
        "faltando",
        "faltou",
        "incompleto",
        "quantidade",
        "apenas um",
        "somente um",
        "menos do que",
        "menos que",
        "produto a menos",
    ),
)
DELAY = Topic(NEGATIVE, "Logistics (Delay)", ("atraso", "demorou", "prazo", "entreg"))
DEFECT = Topic(
    NEGATIVE,
    "Product Quality (Defect)",
    ("quebrado", "estragado", "defeito", "danificado", "pessima qualidade"),
)
WRONG_ITEM = Topic(
    NEGATIVE, "Warehouse (Wrong Delivery)", ("errado", "trocado", "falta", "incompleto")
)
OTHER_COMPLAINT = Topic(NEGATIVE, "Other Complaints (Rating-based)")
FAST_DELIVERY = Topic(
    POSITIVE,
    "Praise: Fast Delivery",
    ("rápido", "antes do prazo", "velocidade", "vapt"),
)
GOOD_PRODUCT = Topic(
    POSITIVE,
    "Praise: Product Quality",
    ("excelente", "otimo", "perfeito", "lindo", "maravilhoso", "qualidade"),
)
OTHER_PRAISE = Topic(POSITIVE, "General Appreciation")
NO_COMMENT = Topic(NEUTRAL, "Neutral / No Comment")

PORTUGUESE = Lexicon(
    NEGATIVE_TERMS,
    POSITIVE_TERMS,
    (
        SHORTAGE,
        DELAY,
        DEFECT,
        WRONG_ITEM,
        OTHER_COMPLAINT,
        FAST_DELIVERY,
        GOOD_PRODUCT,
        OTHER_PRAISE,
        NO_COMMENT,
    ),
)


def sentiment(text: Column, score: Column, lexicon: Lexicon = PORTUGUESE) -> Column:
    """Classify sentiment by negative terms, then positive terms, falling back to ``score`` if neither matches."""
    rules = [
        (contains_any(text, lexicon.negative), NEGATIVE),
        (contains_any(text, lexicon.positive), POSITIVE),
        (score <= LOW_SCORE, NEGATIVE),
        (score >= HIGH_SCORE, POSITIVE),
    ]
    return first_match(rules, NEUTRAL)


def feedback_topic(
    text: Column, polarity: Column, lexicon: Lexicon = PORTUGUESE
) -> Column:
    """Return the label of the first topic that has sentiment ``polarity`` and matches ``text``."""

    def matches_topic(topic: Topic) -> Column:
        same_sentiment = polarity == topic.sentiment
        return (
            same_sentiment & contains_any(text, topic.terms)
            if topic.terms
            else same_sentiment
        )

    return first_match((matches_topic(topic), topic.label) for topic in lexicon.topics)
