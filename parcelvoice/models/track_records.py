"""Smoothed leave-one-out target encoding, based on the historical orders of a seller, product or location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvoice.operators.joins import join_lookup

# Smoothing strength: each group is treated as having this many additional orders at the global mean.
PRIOR_ORDERS = 20


def with_target_encoding(
    df: DataFrame,
    output_col: str,
    history: DataFrame,
    keys: Sequence[str],
    target_col: str,
    global_mean: float,
) -> DataFrame:
    """Add ``output_col``: the group's smoothed mean of ``target_col`` in ``history``, minus ``global_mean``.

    Each order's own target is excluded to prevent leakage, so training and scoring rows are encoded consistently.
    """
    stats = history.groupBy(*keys).agg(
        F.sum(target_col).alias("_sum"), F.count(target_col).alias("_orders")
    )
    other_count = F.col("_orders") - F.isnotnull(target_col).cast("int")
    residual_sum = (
        F.zeroifnull("_sum") - F.zeroifnull(target_col) - other_count * global_mean
    )
    return (
        join_lookup(df, stats, keys)
        .withColumn(output_col, residual_sum / (other_count + PRIOR_ORDERS))
        .drop("_sum", "_orders")
    )
