"""Text matching and word tokenization."""

from __future__ import annotations

import operator
import string
import unicodedata
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def byte_length(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes, for example 4 for "não"."""
    return F.octet_length(text).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so "NÃO" becomes "nÃo"."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether ``text`` contains any term as a literal substring. Returns false for null text."""
    return text.isNotNull() & reduce(
        operator.or_, map(text.contains, terms), F.lit(False)
    )


# Spark has no built-in Unicode normalization, so these two functions run as pandas UDFs on Arrow batches.
@F.pandas_udf(StringType())
def composed_lower(text: pd.Series) -> pd.Series:
    """Normalize text to NFC and lowercase it."""
    return text.map(
        lambda value: unicodedata.normalize("NFC", value).lower(), na_action="ignore"
    )


@F.pandas_udf(StringType())
def unaccented_lower(text: pd.Series) -> pd.Series:
    """Normalize text to NFD, strip combining marks and lowercase it."""
    decomposed = text.map(
        lambda value: unicodedata.normalize("NFD", value), na_action="ignore"
    )
    unique_chars = set("".join(decomposed.dropna()))
    combining_marks = {
        ord(char): None for char in unique_chars if unicodedata.category(char)[0] == "M"
    }
    return decomposed.map(
        lambda value: value.translate(combining_marks).lower(), na_action="ignore"
    )


def words(text: Column) -> Column:
    """Tokenize text into words (maximal sequences of Unicode letters), preserving order."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def build_bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    count = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, count),
        F.slice(tokens, 2, count),
        lambda left, right: F.concat_ws(" ", left, right),
    )
