"""Stable sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their next free
slot in round-robin order. This balances shards to within one slot, and adding or removing a shard reassigns few slots
among the others. Assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.llm.rows import get_unused_column_name

DEFAULT_SLOTS = 65_537
# Limit the size of the lookup table because it is broadcast.
MAX_SLOTS = 2_000_000

Shards = int | Mapping[int, float]


def compute_slot_owners(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard that owns each slot. ``shards`` is a shard count or a mapping of shard id to weight.

    Shards claim slots in proportion to their weight. Use at least 100 slots per shard for an even distribution.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )
    if not max(len(weights), 2) <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"slots must be a prime from the number of shards to {MAX_SLOTS}"
        )
    owners: dict[int, int] = {}
    shard_heap = sorted(
        (0.0, shard, 0, *_get_offset_and_stride(shard, slots)) for shard in weights
    )
    while len(owners) < slots:
        _, shard, num_claimed, slot, stride = shard_heap[0]
        while slot in owners:
            slot = (slot + stride) % slots
        owners[slot] = shard
        heapq.heapreplace(
            shard_heap,
            ((num_claimed + 1) / weights[shard], shard, num_claimed + 1, slot, stride),
        )
    return [owners[slot] for slot in range(slots)]


def build_slot_table(
    spark: SparkSession, shards: Shards, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the ``slot`` to ``shard`` lookup table. Join two such tables to see which slots resharding would move."""
    # Encode the table as a single literal so that tasks do not need a Python worker.
    owners = F.split(
        F.lit(",".join(map(str, compute_slot_owners(shards, slots)))), ","
    ).cast("array<int>")
    return spark.range(0, 1, 1, 1).select(F.posexplode(owners).alias("slot", "shard"))


def assign_shards(
    df: DataFrame,
    shards: Shards,
    shard_key: Column | str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based on ``shard_key``, without a shuffle.

    Assignment depends only on the key's value and type, so duplicate rows and keys share a shard, as do all null keys.
    Other columns pass through, including nulls and empty or long texts. Existing ``slot`` and ``shard`` columns are
    replaced. Empty input produces empty output.
    """
    slot_col = get_unused_column_name(df, "table_slot")
    shard_col = get_unused_column_name(df, "table_shard")
    lookup_df = F.broadcast(
        build_slot_table(df.sparkSession, shards, slots).toDF(slot_col, shard_col)
    )
    joined_df = df.join(
        lookup_df, F.pmod(F.xxhash64(shard_key), F.lit(slots)) == F.col(slot_col)
    )
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Large shards, including those skewed by a hot key, are written by multiple tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _get_offset_and_stride(shard: int, slots: int) -> tuple[int, int]:
    """Return a shard's starting slot and probe stride. Because ``slots`` is prime, any stride visits every slot."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    return (
        int.from_bytes(digest[:8], "big") % slots,
        int.from_bytes(digest[8:16], "big") % (slots - 1) + 1,
    )
