"""Helpers for joining computed results back to their source rows without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.session import configure_session, materialize

BROADCAST_BYTES = 32 << 20
FIXED_ROW_BYTES = 96


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_by_key(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    value_bytes: Column | int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key`` and add its ``value`` as ``output_col``, or null for unmatched rows.

    ``lookup_df`` must have at most one row per ``key``. It is materialized and its size estimated, with ``value_bytes``
    giving the size of a variable-width value. Up to ``broadcast_bytes`` it is broadcast, so ``df`` is not shuffled.
    Otherwise both sides feed directly into a shuffle join, the plan shape that lets adaptive query execution split
    skewed partitions.
    """
    configure_session(df.sparkSession)
    materialized_df = materialize(lookup_df.select("key", "value"), "findings")
    estimated_bytes = materialized_df.agg(
        F.zeroifnull(F.sum(F.lit(FIXED_ROW_BYTES) + value_bytes))
    ).first()[0]
    if estimated_bytes <= broadcast_bytes:
        materialized_df = F.broadcast(materialized_df)
    key_col = get_unused_column_name(df, "finding_key")
    value_col = get_unused_column_name(df, "finding_value")
    joined_df = df.join(
        materialized_df.toDF(key_col, value_col), join_key == F.col(key_col), "left"
    )
    return joined_df.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)
