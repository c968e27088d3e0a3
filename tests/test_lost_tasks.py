"""Tests that tasks retried after a partial failure produce the same files and rows as a failure-free run."""

from pathlib import Path

from parcelvoice.operators.core import Layer
from parcelvoice.plans.analytics import DELIVERY
from parcelvoice.plans.ingest import extract_latest_archive
from parcelvoice.sources import lake
from parcelvoice.sources.tables import open_core
from parcelvoice.sources.tasks import write_file
from parcelvoice.sources.warehouse import LAKE
from tests.brute_force import Drops
from tests.support import (
    assert_same_rows,
    make_first_attempt_failer,
    run_named_sql,
    settings,
)


def test_extraction_recovers_from_task_failure_after_file_write(
    spark, warehouse, untidy_dir, tmp_path, monkeypatch
):
    fail_first_attempt = make_first_attempt_failer(tmp_path / "deaths")

    def write_then_fail(path, source):
        size = write_file(path, source)
        fail_first_attempt()
        return size

    monkeypatch.setattr(lake, "write_file", write_then_fail)
    report_df = extract_latest_archive(spark, untidy_dir, warehouse.root)
    assert any((tmp_path / "deaths").iterdir())
    assert_same_rows(report_df, Drops(untidy_dir).extract_latest_archive())
    sizes = [
        (path.stat().st_size,)
        for path in Path(warehouse.path(LAKE)).rglob("*")
        if path.is_file()
    ]
    assert_same_rows(sizes, report_df.select("size_bytes").dropna())


def test_mart_build_recovers_from_task_failure_after_partial_output(
    spark, warehouse, untidy_dir, tmp_path
):
    fail_first_attempt = make_first_attempt_failer(tmp_path / "deaths")
    core = open_core(spark, untidy_dir)

    def yield_then_fail(batches):
        for batch in batches:
            yield batch
            fail_first_attempt()

    flaky_core = Layer(
        lambda table: core[table.name].mapInArrow(yield_then_fail, table.core_schema)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mart_df = DELIVERY.store(warehouse, flaky_core)
    assert any((tmp_path / "deaths").iterdir())
    assert_same_rows(mart_df, run_named_sql(untidy_dir, DELIVERY.name))
