"""Test that skewed keys are spread across tasks and that task retries do not change results."""

from pyspark.sql import functions as F

from parcelvoice.llm.packing import pack_documents
from parcelvoice.llm.rows import join_by_key
from parcelvoice.llm.simhash import find_near_duplicate_groups
from tests.llm.corpus import documents, generate_text
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    max_partition_share,
    make_first_attempt_failer,
    settings,
)


def test_join_avoids_skew_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS host", "sha2(string(id), 256) AS text"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS value")
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            max_partition_share(
                join_by_key(
                    skewed_df, F.col("host"), lookup_df, "found", broadcast_bytes=1_000
                )
            )
            < 0.05
        )


def test_near_duplicate_grouping_handles_large_duplicate_group(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'one text', md5(string(id))) AS text"
    )
    group_sizes_df = find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert_same_rows(
        group_sizes_df.groupBy("count").agg(F.count("*"), F.min("component_id")),
        [(20_000, 1, 0), (1, 40_000, 1)],
    )


def test_packing_is_deterministic_across_task_retries(spark, tokenizer_file, tmp_path):
    fail_first_attempt = make_first_attempt_failer(tmp_path / "deaths")

    def yield_then_fail(batches):
        for batch in batches:
            yield batch
            fail_first_attempt()

    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300)]
    )
    packed_df = pack_documents(docs_df, tokenizer_file, capacity=64, window=200)
    assert_same_rows(packed_df.mapInArrow(yield_then_fail, packed_df.schema), packed_df)
    assert any((tmp_path / "deaths").iterdir())
