"""Test that streaming results match batch results regardless of input order, batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from parcelvoice.schema import ORDER_REVIEWS, ORDERS
from parcelvoice.sources.warehouse import ANALYTICS, HISTORY, QUARANTINE
from parcelvoice.streaming import archives, feed, orders, reviews
from parcelvoice.streaming.runner import Pace, start, stream_table
from parcelvoice.streaming.state import deduplicate_stream
from tests.brute_force import Drops
from tests.made_up import (
    make_orders_export,
    generate_dirty_drops,
    generate_dirty_tables,
)
from tests.support import (
    add_raw_file,
    assert_same_rows,
    make_csv_export,
    run_named_sql,
    settings,
    write_drops,
    write_folders,
    write_raw,
    make_zip,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def stop_after_writing(spark, warehouse, monkeypatch):
    """Run a job and fail it in the worst case: after a micro-batch is written but before its checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def run(job, data_dir: str, fail_on_batch: int) -> None:
        def failing_foreach_batch(writer, write_batch):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == fail_on_batch:
                    raise InterruptedError("power cut")

            return original_foreach_batch(writer, write_then_fail)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(spark, data_dir, warehouse.root, ONE_FILE_PER_BATCH)

    return run


@pytest.mark.parametrize(
    "job, streamed",
    [
        (reviews.stream_sentiment_mart, [ORDER_REVIEWS]),
        (reviews.stream_daily_topics, [ORDER_REVIEWS]),
        (reviews.stream_seller_scorecard, [ORDER_REVIEWS]),
        (orders.stream_overdue_orders, [ORDERS]),
        (orders.stream_late_order_reviews, [ORDERS, ORDER_REVIEWS]),
    ],
)
def test_restarted_stream_processes_rows_exactly_once(
    spark, warehouse, tmp_path, stop_after_writing, job, streamed
):
    tables = generate_dirty_tables()
    raw_dir = tmp_path / "raw"
    data_dir = write_raw(
        raw_dir,
        **{**tables, **{table.name: tables[table.name][:150] for table in streamed}},
    )
    for table in streamed:
        add_raw_file(raw_dir, table, tables[table.name][150:300])
    stop_after_writing(job, data_dir, fail_on_batch=1)
    for table in streamed:
        add_raw_file(raw_dir, table, tables[table.name][300:] + tables[table.name][:60])
    assert_same_rows(
        job(spark, data_dir, warehouse.root, ONE_FILE_PER_BATCH),
        run_named_sql(data_dir, job.__name__),
    )


def test_restarted_archive_ingest_loads_each_batch_once(
    spark, warehouse, tmp_path, stop_after_writing
):
    uploads = list(generate_dirty_drops().items())
    data_dir = write_drops(tmp_path, dict(uploads[6:]))
    stop_after_writing(archives.stream_archive_ingest, data_dir, fail_on_batch=0)
    write_drops(tmp_path, dict(uploads[:6]))
    report_df = archives.stream_archive_ingest(
        spark, data_dir, warehouse.root, ONE_FILE_PER_BATCH
    )

    reference = Drops(data_dir)
    assert_same_rows(report_df, reference.stream_archive_ingest())
    loadable_batches = (batch for batch in reference.batches if batch.loadable)
    expected = [
        (*row, batch.path)
        for batch in loadable_batches
        for row in batch.tables.get("order_reviews", [])
    ]
    assert_same_rows(archives.read_history_table(warehouse, ORDER_REVIEWS), expected)


def test_archives_are_streamed_from_real_drop_folders(spark, warehouse, tmp_path):
    shop_dir = tmp_path / "uploads" / "shop"
    expected = []
    shop_dir.mkdir(parents=True)
    for name, content, outcome in [
        (
            "Funnel_1.zip",
            make_zip(make_orders_export(a="created", b="shipped")),
            ("loaded", 2, 2),
        ),
        ("Funnel_2.zip", b"made up, and no archive", ("refused", 0, 0)),
        ("Funnel_3.zip", b"", ("refused", 0, 0)),
    ]:
        (shop_dir / name).write_bytes(content)
        expected.append((f"shop/{name}", *outcome))
        assert_same_rows(
            archives.stream_archive_ingest(spark, str(shop_dir.parent), warehouse.root),
            expected,
        )


def test_running_ingest_discovers_new_folders(spark, warehouse, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 180
        while not Path(
            warehouse.path(
                "state", "archive_ingest", "checkpoint", "commits", str(batch_id)
            )
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    root = write_folders(tmp_path / "uploads", {"shop/Funnel_1.zip": b""})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            archives.stream_archive_ingest,
            spark,
            root,
            warehouse.root,
            Pace(every="2 seconds"),
        )
        try:
            wait_for_batch(0)
            write_folders(
                Path(root),
                {"_shop/Funnel_1.zip": make_zip(make_orders_export(a="created"))},
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                if "FileStreamSource" in str(query.lastProgress):
                    query.stop()
    assert_same_rows(
        future.result(),
        [
            ("shop/Funnel_1.zip", "refused", 0, 0),
            ("_shop/Funnel_1.zip", "loaded", 1, 1),
        ],
    )


def test_most_duplicates_are_dropped_before_the_state_store(spark, warehouse, tmp_path):
    duplicate_row = ["r", "o", "1", "", None, "2023-01-20", "2023-01-21"]
    data_dir = write_raw(
        tmp_path / "raw",
        order_reviews=[duplicate_row] * 30_000 + [["other", *duplicate_row[1:]]],
    )
    actual = []
    deduped_df = deduplicate_stream(stream_table(spark, data_dir, ORDER_REVIEWS))
    query = start(
        deduped_df.writeStream.foreachBatch(lambda df, _: actual.extend(df.collect())),
        warehouse,
        "copies",
    )
    query.awaitTermination()
    assert_same_rows(actual, [duplicate_row, ["other", *duplicate_row[1:]]])
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_rejected_reviews_are_quarantined(spark, warehouse, tmp_path):
    scores = {"good": "5", "bad": "five"}
    rows = [
        [review_id, "o", score, "", "", "2023-01-01", "2023-01-02"]
        for review_id, score in scores.items()
    ]
    mart_df = reviews.stream_sentiment_mart(
        spark, write_raw(tmp_path / "raw", order_reviews=rows), warehouse.root
    )
    assert mart_df.select("review_id").collect() == [("good",)]
    quarantine_df = warehouse.read_live(
        QUARANTINE, reviews.SENTIMENT_MART, "review_id string, review_score string"
    )
    assert quarantine_df.collect() == [("bad", "five")]


def test_overdue_orders_update_with_event_time_and_deliveries(
    spark, warehouse, tmp_path
):
    shipped_order = [
        "slow",
        "c",
        "shipped",
        "2023-01-01",
        "",
        "2023-01-02",
        "",
        "2023-01-10",
    ]
    steps = [
        ([shipped_order], []),
        (
            [["next", "c", "canceled", "2023-01-15", "", "", "", "2023-01-11"]],
            [("slow", 5, "carrier")],
        ),
        (
            [
                [
                    "slow",
                    "c",
                    "delivered",
                    "2023-01-01",
                    "",
                    "2023-01-02",
                    "2023-01-16",
                    "2023-01-10",
                ]
            ],
            [],
        ),
        (
            [
                shipped_order,
                ["found", "c", "created", "2023-01-02", "", "", "", "2023-01-14"],
            ],
            [("found", 1, "seller")],
        ),
    ]
    for new_rows, expected in steps:
        add_raw_file(tmp_path, ORDERS, new_rows)
        overdue_df = orders.stream_overdue_orders(spark, str(tmp_path), warehouse.root)
        assert (
            overdue_df.select("order_id", "days_overdue", "waiting_on").collect()
            == expected
        )


def test_running_stream_alerts_when_order_arrives_after_review(
    spark, warehouse, tmp_path
):
    data_dir = write_raw(
        tmp_path / "raw",
        order_reviews=[["r", "o", "1", "", "", "2023-01-20", "2023-01-21"]],
    )
    trigger = Pace(every="100 milliseconds")
    streams = (
        stream_table(spark, data_dir, table, trigger)
        for table in (ORDERS, ORDER_REVIEWS)
    )
    query = orders.start_late_delivery_alerts(warehouse, *streams, trigger)
    try:
        query.processAllAvailable()
        late_order = [
            "o",
            "c",
            "delivered",
            "2023-01-01",
            "",
            "",
            "2023-01-19",
            "2023-01-10",
        ]
        add_raw_file(Path(data_dir), ORDERS, [late_order])
        time.sleep(0.3)
        query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = warehouse.read_live(ANALYTICS, orders.ALERTS, orders.ALERTS_SCHEMA)
    assert alerts_df.select("order_id", "review_id", "days_delay").collect() == [
        ("o", "r", 9)
    ]


def make_reviews_batch(*answers: tuple[str, str]) -> bytes:
    """Build a zipped snapshot with one synthetic review per (review ID, answer timestamp) pair."""
    records = [
        [review_id, "o1", "5", "", "", "2023-01-01", answered_at]
        for review_id, answered_at in answers
    ]
    return make_zip({ORDER_REVIEWS.file_name: make_csv_export(ORDER_REVIEWS, records)})


def test_review_feed_evicts_expired_state_without_emitting_duplicates(
    spark, warehouse, tmp_path, stop_after_writing
):
    def get_state_dates(after_batch: int) -> list[str]:
        state_df = feed.get_dedup_state(warehouse).before(after_batch + 1)
        return sorted(
            str(row.review_answer_timestamp.date()) for row in state_df.collect()
        )

    first = [
        ("on_the_limit", "2023-03-01"),
        ("late", "2023-02-28 23:59:59"),
        ("ahead", "2023-09-01"),
        ("bad", "soon"),
    ]
    second = [
        *first,
        ("on_the_limit", "01/03/2023"),
        ("fresh", "2023-03-21"),
        ("also_late", "2023-03-02"),
    ]
    data_dir = write_drops(
        tmp_path, {"a/Funnel_9.zip": make_reviews_batch(*first, *first)}, ["2023-03-15"]
    )
    feed.stream_new_reviews(spark, data_dir, warehouse.root)
    assert get_state_dates(0) == ["2023-03-01", "2023-09-01"]

    write_drops(
        tmp_path, {"a/Funnel_8.zip": make_reviews_batch(*second)}, ["2023-03-22"]
    )
    stop_after_writing(feed.stream_new_reviews, data_dir, fail_on_batch=1)
    write_drops(
        tmp_path,
        dict.fromkeys(
            ["a/Funnel_7.zip", "b/Funnel_1.zip"], make_reviews_batch(*second)
        ),
        ["2023-06-01"],
    )
    write_drops(
        tmp_path, {"b/Funnel_2.zip": make_reviews_batch(*second)}, ["2023-03-23"]
    )
    result_df = feed.stream_new_reviews(
        spark, data_dir, warehouse.root, ONE_FILE_PER_BATCH
    )
    assert_same_rows(result_df, Drops(data_dir).stream_new_reviews())
    assert get_state_dates(2) == ["2023-03-21"] * 2 + ["2023-09-01"] * 2
    assert get_state_dates(3) == ["2023-09-01"] * 2
    live_df = (
        warehouse.read_live(HISTORY, feed.NAME, feed.STORED_SCHEMA)
        .filter("folder = 'a'")
        .select("review_id")
    )
    assert_same_rows(live_df, [["ahead"], ["fresh"], ["on_the_limit"]])
    assert_same_rows(
        warehouse.read_live(QUARANTINE, feed.NAME, "review_id string"), [["bad"]] * 6
    )


def test_review_feed_uses_file_mtime_as_arrival_time(spark, warehouse, tmp_path):
    root = tmp_path / "drops"
    uploaded_at = datetime(2023, 3, 15, 0, 0, 1)
    write_folders(
        root,
        {
            "_a/Funnel_1.zip": make_reviews_batch(
                ("r1", "2023-03-01"), ("r2", "2023-03-02")
            )
        },
    )
    os.utime(root / "_a/Funnel_1.zip", (0, uploaded_at.replace(tzinfo=UTC).timestamp()))
    result_df = feed.stream_new_reviews(spark, str(root), warehouse.root).select(
        "review_id", "arrived_at", "route"
    )
    assert_same_rows(
        result_df, [("r1", uploaded_at, "late"), ("r2", uploaded_at, "live")]
    )
