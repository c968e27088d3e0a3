"""Tests for full-refresh jobs: the tables they write and their behaviour on reruns and failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelvoice.__main__ import main
from parcelvoice.plans.analytics import (
    DELIVERY,
    MARTS,
    REGIONAL,
    SENTIMENT,
    MartBuildError,
    write_marts,
)
from parcelvoice.plans.core import strict_core_load
from parcelvoice.plans.refresh import (
    NoLoadableBatchError,
    Stage,
    daily_refresh,
    refresh,
    build_stages_from_tables,
)
from parcelvoice.reports.reviews import yearly_rating
from parcelvoice.schema import ORDER_ITEMS, TABLES
from parcelvoice.sources.metastore import publish_views
from parcelvoice.sources.tables import open_core, open_staging
from parcelvoice.sources.warehouse import (
    ANALYTICS,
    AUDIT,
    CORE,
    QUARANTINE,
    STAGING,
    MissingTableError,
    Warehouse,
)
from tests.brute_force import Drops
from tests.made_up import (
    make_orders_export,
    snapshot,
    generate_dirty_drops,
    generate_dirty_tables,
)
from tests.support import (
    add_raw_file,
    assert_same_rows,
    list_data_files,
    run_named_sql,
    read_stored_values,
    write_drops,
    write_raw,
    make_zip,
)

BROKEN_DELIVERY = replace(
    DELIVERY,
    build=lambda core: DELIVERY.build(core).withColumn(
        "x", F.raise_error("disk full").cast("int")
    ),
)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Run two daily refreshes; return the warehouse, the second report and the second snapshot's raw directory."""
    base_dir = tmp_path_factory.mktemp("daily")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    previous_zip = make_zip(snapshot(generate_dirty_tables(3, 20)))
    write_drops(
        base_dir,
        {
            f"drops/{shop}/Funnel_0.zip": previous_zip
            for shop in ("steady", "emptied", "statuses")
        },
    )
    daily_refresh(spark, str(base_dir), warehouse.root)
    report = daily_refresh(
        spark, write_drops(base_dir, generate_dirty_drops()), warehouse.root
    )
    return (
        warehouse,
        report,
        write_raw(base_dir / "expected", **Drops(base_dir).snapshot()),
    )


def test_daily_refresh_stores_only_latest_snapshot(spark, refreshed):
    warehouse, report, expected_dir = refreshed
    row_counts = []
    for table in TABLES:
        staged = open_staging(spark, expected_dir)[table.name]
        core = run_named_sql(expected_dir, f"core_{table.name}")
        assert_same_rows(warehouse.read(STAGING, table.name), staged)
        assert_same_rows(warehouse.read(CORE, table.name), core)
        row_counts += [
            (STAGING, table.name, staged.count()),
            (CORE, table.name, core.num_rows),
        ]
    for mart in MARTS:
        expected = run_named_sql(expected_dir, mart.name)
        assert_same_rows(warehouse.read(ANALYTICS, mart.name), expected)
        row_counts.append((ANALYTICS, mart.name, expected.num_rows))
    assert_same_rows(report, row_counts)


def test_daily_refresh_reports_rejected_folders_and_missing_files(refreshed):
    checks = refreshed[0].read(AUDIT, "batch_checks")
    rejected_folders = {
        row.folder.removeprefix("drops/")
        for row in checks.filter("NOT loadable").collect()
    }
    assert rejected_folders == {
        "emptied",
        "cut",
        "checksum",
        "text",
        "escaping",
        "absolute",
        "flawed",
    }
    export_checks = checks.filter("folder = 'drops/steady'").selectExpr(
        "inline(exports)"
    )
    assert export_checks.filter("status != 'ok'").select(
        "table_name", "status"
    ).collect() == [("mql", "missing")]


def test_quarantine_records_every_rejected_value(refreshed):
    warehouse, _, expected_dir = refreshed
    violations = [
        (table.name, *row)
        for table in TABLES
        if table.typed_fields
        for row in warehouse.read(QUARANTINE, table.name)
        .selectExpr("inline(offences)")
        .groupBy("column_name", "raw_value", "reason")
        .count()
        .collect()
    ]
    assert_same_rows(violations, run_named_sql(expected_dir, "conversion_rejects"))


def test_tables_are_stored_in_sort_key_order(refreshed):
    for layer, table in [
        *((CORE, table) for table in TABLES),
        *((ANALYTICS, mart) for mart in MARTS),
    ]:
        keys = read_stored_values(refreshed[0].path(layer, table.name), *table.sort_by)
        assert keys and keys == sorted(keys), table.name


def test_reports_read_from_stored_core_layer(spark, refreshed):
    warehouse, _, expected_dir = refreshed
    report = yearly_rating(spark, warehouse.root)
    assert all(f"/{CORE}/" in path for path in report.inputFiles())
    assert_same_rows(report, run_named_sql(expected_dir, "yearly_rating"))


def test_sql_command_queries_stored_tables(refreshed, tmp_path):
    warehouse, report, _ = refreshed
    query = " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {layer}.{name}"
        for layer, name, _ in report.collect()
    )
    assert (
        main(["sql", warehouse.root, query, "--output", str(tmp_path / "sizes")]) == 0
    )
    assert_same_rows(read_stored_values(tmp_path / "sizes", *report.columns), report)


def test_published_views_reflect_subsequent_writes(spark, warehouse):
    def write_batch(batch_id: int) -> None:
        warehouse.replace(CORE, "latest", spark.range(batch_id, batch_id + 1))
        warehouse.append_batch(
            ANALYTICS, "live", spark.range(batch_id, batch_id + 1), batch_id
        )

    write_batch(0)
    Path(warehouse.path(CORE, "unfinished")).mkdir()
    assert publish_views(warehouse) == ["core.latest", "analytics.live"]
    write_batch(1)
    assert_same_rows(spark.table("core.latest"), [(1,)])
    assert_same_rows(spark.table("analytics.live"), [(0, 0), (1, 1)])


def test_refresh_resumes_from_failed_stage(spark, warehouse, untidy_dir):
    raw = open_staging(spark, untidy_dir)
    with pytest.raises(MartBuildError, match=DELIVERY.name):
        refresh(
            warehouse,
            build_stages_from_tables(warehouse, raw, [BROKEN_DELIVERY]),
            "monday",
        )
    assert not list_data_files(warehouse.path(ANALYTICS))
    with pytest.raises(MissingTableError):
        warehouse.read(ANALYTICS, DELIVERY.name)

    files_before = list_data_files(warehouse.root)
    report = refresh(
        warehouse, build_stages_from_tables(warehouse, raw, [DELIVERY]), "monday"
    )
    assert files_before < list_data_files(warehouse.root)
    tables_per_attempt = [(STAGING, 1, 11), (CORE, 1, 11), (ANALYTICS, 2, 1)]
    assert_same_rows(report.groupBy("layer", "written_in").count(), tables_per_attempt)
    assert_same_rows(
        warehouse.read(ANALYTICS, DELIVERY.name),
        run_named_sql(untidy_dir, DELIVERY.name),
    )


def test_retry_rewrites_mart_without_recomputing_joins(
    spark, warehouse, untidy_dir, monkeypatch
):
    builds = []
    writes = []
    original_replace = Warehouse.replace

    def build_spy(core):
        builds.append(core)
        return DELIVERY.build(core)

    def replace_or_fail(self, layer, name, *args):
        writes.append(layer)
        if layer == ANALYTICS and writes.count(ANALYTICS) == 1:
            raise InterruptedError("this failure is made up for the test")
        return original_replace(self, layer, name, *args)

    monkeypatch.setattr(Warehouse, "replace", replace_or_fail)
    stages = build_stages_from_tables(
        warehouse, open_staging(spark, untidy_dir), [replace(DELIVERY, build=build_spy)]
    )
    refresh(warehouse, stages, retries=1)
    assert (len(builds), writes.count(ANALYTICS)) == (1, 2)
    assert_same_rows(
        warehouse.read(ANALYTICS, DELIVERY.name),
        run_named_sql(untidy_dir, DELIVERY.name),
    )

    warehouse.replace(CORE, "orders", open_core(spark, untidy_dir)["orders"].limit(0))
    assert stages[-1].run() == {DELIVERY.name: 0}


def test_marts_built_together_scan_customers_once(spark, warehouse, untidy_dir):
    core = open_core(spark, untidy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    customers = core["customers"].mapInArrow(count_rows, core["customers"].schema)
    write_marts(warehouse, core.replacing(customers=customers), [SENTIMENT, REGIONAL])
    assert rows_read.value == core["customers"].count()
    for mart in (SENTIMENT, REGIONAL):
        assert_same_rows(
            warehouse.read(ANALYTICS, mart.name), run_named_sql(untidy_dir, mart.name)
        )


def test_refresh_retries_only_failed_stage_until_retries_are_exhausted(warehouse):
    calls = []

    def make_stage(layer: str, num_failures: int) -> Stage:
        def run() -> dict[str, int]:
            calls.append(layer)
            if calls.count(layer) <= num_failures:
                raise ConnectionError(layer)
            return {"orders": 7}

        return Stage(layer, run)

    report = refresh(
        warehouse, [make_stage(STAGING, 0), make_stage(CORE, 1)], retries=1
    )
    assert report.collect() == [(STAGING, "orders", 1, 7), (CORE, "orders", 2, 7)]
    with pytest.raises(ConnectionError):
        refresh(warehouse, [make_stage(ANALYTICS, 2)], retries=1)
    assert calls == [STAGING, CORE, CORE, ANALYTICS, ANALYTICS]


def test_only_latest_run_can_be_resumed(warehouse):
    started_runs = []
    for run_id in ["monday", "monday", "tuesday", "monday", None, None]:
        refresh(
            warehouse,
            [Stage(STAGING, lambda run_id=run_id: started_runs.append(run_id) or {})],
            run_id,
        )
    assert started_runs == ["monday", "tuesday", "monday", None, None]


def test_failed_mart_does_not_block_other_marts(spark, warehouse, untidy_dir):
    failed, built = write_marts(
        warehouse, open_core(spark, untidy_dir), [BROKEN_DELIVERY, REGIONAL]
    )
    assert failed == (DELIVERY.name, "failed", None, None)
    assert (built.status, built.row_count) == (
        "built",
        warehouse.read(ANALYTICS, REGIONAL.name).count(),
    )


def test_strict_load_stops_at_first_invalid_table(spark, warehouse, tmp_path):
    valid_row = ["o1", "1", "p1", "s1", "2023-01-05", "10", "2"]
    data_dir = write_raw(
        tmp_path / "raw",
        order_items=[valid_row],
        customers=[["c1", "u1", "", "", ""]] * 2,
    )
    assert {
        row.status
        for row in strict_core_load(spark, data_dir, warehouse.root).collect()
    } == {"loaded"}
    files_before = {
        table.name: list_data_files(warehouse.path(CORE, table.name))
        for table in TABLES
    }

    add_raw_file(
        Path(data_dir),
        ORDER_ITEMS,
        [valid_row] + [["o2", "1", "p1", "s1", "2023-01-05", "12,50", "?"]] * 2,
    )
    report = strict_core_load(spark, data_dir, warehouse.root).collect()
    assert report[:4] == [
        ("customers", 1, "loaded", 2, None, None),
        ("orders", 2, "loaded", 0, None, None),
        ("order_items", 3, "failed", None, 2, "price: '12,50' is unreadable"),
        ("order_reviews", 4, "not_run", None, None, None),
    ]
    assert {row.status for row in report[3:]} == {"not_run"}
    rewritten = [
        name
        for name, files in files_before.items()
        if list_data_files(warehouse.path(CORE, name)) != files
    ]
    assert rewritten == ["customers", "orders"]
    assert (
        main(["run", "strict_core_load", data_dir, "--warehouse", warehouse.root]) == 1
    )


def test_refresh_without_loadable_batch_fails_and_preserves_tables(
    spark, warehouse, tmp_path
):
    data_dir = write_drops(tmp_path, {"shop/Funnel_1.zip": b""})
    assert main(["run", "daily_refresh", data_dir, "--warehouse", warehouse.root]) == 1
    warehouse.replace(CORE, "orders", spark.range(3))
    with pytest.raises(NoLoadableBatchError):
        daily_refresh(spark, data_dir, warehouse.root)
    assert warehouse.read(CORE, "orders").count() == 3 and not list_data_files(
        warehouse.path(STAGING)
    )


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "daily_refresh: Rebuild the whole warehouse" in capsys.readouterr().out
    data_dir = write_drops(
        tmp_path, {"shop/Funnel_1.zip": make_zip(make_orders_export(a="created"))}
    )
    assert (
        main(["run", "check_archives", data_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert read_stored_values(tmp_path / "result", "file_path", "status") == [
        ("shop/Funnel_1.zip", "ok")
    ]
    with pytest.raises(SystemExit):
        main(["run", "check_archives", data_dir, "--run-id", "monday"])
