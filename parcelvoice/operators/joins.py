"""Skew-tolerant joins.

The source exports do not enforce unique keys, so a plain join fans out on duplicates and sends a hot key to one task.
These helpers first reduce the lookup side to distinct rows with a count (``count_copies``), let adaptive query
execution (AQE) split the other side (``join_lookup``), and restore duplicates last (``expand_copies``), if at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.session import (
    MAX_PUSHDOWN_KEYS,
    get_shuffle_partitions,
    repartition_fixed,
    materialize,
)

COPIES = "copies"
COPIES_PER_CHUNK = 10_000
ROWS_PER_SLICE, MOST_SLICES = 256, 1024


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    defaults: Mapping[str, object] | None = None,
    colocate: bool = False,
) -> DataFrame:
    """Equi-join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise it splits skewed partitions of ``df``, but
    only when both sides come directly from a shuffle, which an aggregate on the join key does not. The condition
    therefore avoids the bare keys, forcing a separate shuffle of that side. ``defaults`` fills nulls by column name.

    With ``colocate``, the result stays partitioned by the join key, so grouping by it needs another shuffle only if a
    partition was split. Use it when ``lookup_df`` grows with ``df``: if it were broadcast after ``df`` had been
    shuffled, skewed partitions would not be split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    condition_template = (
        "{0} = greatest({1}, {1})"
        if colocate
        else "{0} = {1} AND hash({0}) = hash({1})"
    )
    condition = " AND ".join(
        condition_template.format(f"_rows.`{key}`", f"_other.`{key}`") for key in keys
    )
    joined = df.alias("_rows").join(lookup_df.alias("_other"), F.expr(condition), how)
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [f"_other.`{name}`" for name in lookup_df.columns if name not in keys]
    )
    joined = joined.selectExpr("_rows.*", *lookup_columns)
    return joined.fillna(dict(defaults)) if defaults else joined


def count_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group by ``columns`` and store each group's row count in ``copies``, summing existing counts if present."""
    row_count = F.sum(COPIES) if COPIES in df.columns else F.count("*")
    return df.groupBy(*columns).agg(row_count.alias(COPIES))


def join_counted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, colocate: bool = False
) -> DataFrame:
    """Left join to the output of ``count_copies``, multiplying ``copies`` instead of duplicating rows."""
    joined = join_lookup(
        df, lookup_df.withColumnRenamed(COPIES, "_matches"), on, colocate=colocate
    )
    left_copies = COPIES if COPIES in df.columns else "1"
    return joined.withColumn(
        COPIES, F.expr(f"{left_copies} * coalesce(_matches, 1)")
    ).drop("_matches")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a stored table to the rows that match one of the distinct ``keys``.

    If the first key column has few values, they are pushed down to the scan, which skips most of a table sorted by it.
    """
    first_key = keys.columns[0]
    values = [
        row[0]
        for row in keys.select(first_key)
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]
    if len(values) <= MAX_PUSHDOWN_KEYS:
        df = df.filter(F.col(first_key).isin(values))
        if len(keys.columns) == 1:
            return df
    return join_lookup(df, keys, keys.columns, "semi")


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Inner join two materialized, deduplicated tables in which a key may have many rows on both sides.

    The input for such a key can be too small for AQE to detect as skewed. Both sides are therefore salted into slices,
    and each pair of slices is partitioned independently.
    """

    def count_slices(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(on).agg(
            F.least(F.ceil(F.count("*") / rows_per_slice), F.lit(MOST_SLICES)).alias(
                name
            )
        )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        with_slice_counts = df.join(skewed_keys, on, "left").fillna(
            1, [salt_col, other_salt_col]
        )
        salted = with_slice_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        return repartition_fixed(
            salted.withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            ),
            *join_keys,
        )

    join_keys = [on, "_left", "_right"]
    skewed_keys = materialize(
        count_slices(left, "_left")
        .join(count_slices(right, "_right"), on)
        .filter("_left * _right > 1"),
        "crowded-keys",
    )
    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )


def _split_into_chunks(df: DataFrame, copies_per_chunk: int) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(sequence(0L, {COPIES} - 1, {copies_per_chunk}L)) AS _done"
    )


def _explode_chunks(chunks: DataFrame, copies_per_chunk: int) -> DataFrame:
    copy_numbers = (
        f"explode(sequence(1L, least({COPIES} - _done, {copies_per_chunk}L))) AS _copy"
    )
    return chunks.selectExpr("*", copy_numbers).drop(COPIES, "_done", "_copy")


def expand_copies(
    df: DataFrame, partition_key: str, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into chunks that are distributed across tasks."""
    chunks = repartition_fixed(
        _split_into_chunks(df, copies_per_chunk),
        partition_key,
        "_done",
        F.spark_partition_id(),
    )
    return _explode_chunks(chunks, copies_per_chunk)


def expand_copies_sorted(
    df: DataFrame, keys: Sequence[str], copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Like ``expand_copies``, but sorted by ``keys``. The single shuffle and the sort run before rows are expanded."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = _split_into_chunks(df, copies_per_chunk).repartitionByRange(
        num_partitions, *keys, "_done", F.spark_partition_id()
    )
    return _explode_chunks(chunks.sortWithinPartitions(*keys), copies_per_chunk)
