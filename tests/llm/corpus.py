"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.session import create_small_df

SYLLABLES = "ba den él fo gri ha in jo ka lum mer no ör pi ras sel ti ul ven wo".split()
# Column names that the operators use internally, or that need quoting.
CLASHING_COLUMNS = (
    "key value node finding_key Finding_Value row_key stays document first shared mask text_hash host_hash line_hash "
    "boilerplate all_lines kept_lines table_slot table_shard piece start length vector found part place hash toxic a.b"
).split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_columns_passed_through(result_df: DataFrame) -> None:
    assert {
        tuple(row)
        for row in result_df.select(
            *(f"`{name}`" for name in CLASHING_COLUMNS)
        ).collect()
    } == {tuple(CLASHING_COLUMNS)}
