"""Exact running totals and medians that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelvoice.functions.dates import truncate_to_period
from parcelvoice.functions.measures import clamp
from parcelvoice.operators.joins import join_lookup


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum ``value_cols`` by ``keys`` and ``order_col``, adding each exclusive running total as ``<name>_before``.

    ``bucket`` must split ``order_col`` into a bounded number of ranges and be non-decreasing in it. Buckets are summed
    independently, and only their totals are combined in a single task per key.
    """
    bucketed = df.withColumn("_block", bucket)
    bucket_keys = [*keys, "_block"]

    def sum_by(*group_cols: str) -> DataFrame:
        return bucketed.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    def sum_preceding(
        name: str, partition_cols: Sequence[str], sort_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(name).over(window))

    bucket_offsets = (
        sum_preceding(name, keys, "_block").alias(f"_{name}") for name in value_cols
    )
    running_totals = (
        (F.col(f"_{name}") + sum_preceding(name, bucket_keys, order_col)).alias(
            f"{name}_before"
        )
        for name in value_cols
    )
    sums_with_offsets = sum_by(*bucket_keys, order_col).join(
        sum_by(*bucket_keys).select(*bucket_keys, *bucket_offsets), bucket_keys
    )
    return sums_with_offsets.select(*keys, order_col, *value_cols, *running_totals)


def compute_totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum ``value_cols`` over strictly earlier ``events`` for each distinct key and ``time_col`` in ``probes``."""
    as_of_keys = [*keys, time_col]
    probe_markers = probes.select(*as_of_keys, F.lit(1).alias("_probes"))
    timeline = events.select(*as_of_keys, *value_cols).unionByName(
        probe_markers, allowMissingColumns=True
    )
    running_totals = compute_running_totals(
        timeline,
        keys,
        time_col,
        truncate_to_period(time_col, "month"),
        [*value_cols, "_probes"],
    )
    return running_totals.filter("_probes > 0").select(
        *as_of_keys, *(F.col(f"{name}_before").alias(name) for name in value_cols)
    )


def compute_exact_medians(
    df: DataFrame, key: str, value_cols: Sequence[str], accuracy: int = 50_000
) -> DataFrame:
    """Compute ``row_count`` and the exact median of each of ``value_cols`` per key.

    Spark's ``median`` holds all distinct values of a group in memory. For groups of over ``accuracy`` rows, a quantile
    sketch first finds a narrow range guaranteed to contain the median. Clamping values to that range preserves the
    median and leaves at most ``8 / accuracy`` of the group's values distinct.
    """
    margin = min(3 / accuracy, 0.5)
    large_keys = df.groupBy(key).count().filter(F.col("count") > accuracy)
    large_groups = join_lookup(df, large_keys, key, "semi").groupBy(key)
    bounds = large_groups.agg(
        *(
            F.percentile_approx(name, [0.5 - margin, 0.5 + margin], accuracy).alias(
                f"_{name}"
            )
            for name in value_cols
        )
    )
    medians = (
        F.median(clamp(F.col(name), F.col(f"_{name}")[0], F.col(f"_{name}")[1])).alias(
            name
        )
        for name in value_cols
    )
    return (
        join_lookup(df, bounds, key)
        .groupBy(key)
        .agg(F.count("*").alias("row_count"), *medians)
    )
