"""Test that the shard lookup table is balanced and stable, and that rows are assigned without a shuffle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelvoice.llm.sharding import assign_shards, compute_slot_owners, write_shards
from tests.llm.corpus import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan


def test_slot_counts_are_balanced_and_proportional_to_weights():
    assert set(Counter(compute_slot_owners(100, 10_007)).values()) == {100, 101}
    assert Counter(compute_slot_owners({3: 1, 8: 3}, 1_009)) == {3: 253, 8: 756}


def test_removing_shard_reassigns_few_slots():
    before = compute_slot_owners(50)
    after = compute_slot_owners({shard: 1 for shard in range(50) if shard != 17})
    assert sum(
        old != new and old != 17 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (2, 9), (8, 7), (2, 2_147_483_647), ({1: 0}, 7)]
)
def test_rejects_invalid_shard_config(shards, slots):
    with pytest.raises(ValueError):
        compute_slot_owners(shards, slots)


def test_assigns_each_row_to_its_slot_owner(spark, tmp_path):
    records = [
        *((doc_id, "") for doc_id in range(500)),
        (None, "a"),
        (None, None),
        (1, ""),
        (2, generate_text(0, 100_000)),
    ]
    source_df = with_clashing_columns(documents(spark, records)).withColumn(
        "shard", F.lit("old")
    )
    assigned_df = assign_shards(source_df, 7, slots=101)
    slot_owners = compute_slot_owners(7, 101)
    hashed_rows = (
        documents(spark, records)
        .withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(101)))
        .collect()
    )
    assert_same_rows(
        assigned_df.select("doc_id", "text", "slot", "shard"),
        [(*row, slot_owners[row.slot]) for row in hashed_rows],
    )
    assert_columns_passed_through(assigned_df)
    plan = get_final_plan(assigned_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    write_shards(assigned_df.select("doc_id", "shard"), str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")),
        assigned_df.select("doc_id", "shard"),
    )
    assert assign_shards(documents(spark, []), 7).collect() == []
