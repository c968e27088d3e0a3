"""Tests for loading into existing staging tables: each folder stops at its first failure without losing data."""

from pathlib import Path

import pytest

from parcelvoice.__main__ import main
from parcelvoice.plans import history, intake
from parcelvoice.plans.history import get_replay_table
from parcelvoice.schema import CUSTOMERS, MQL, ORDERS, SELLERS, TABLES
from parcelvoice.sources.csv_files import read_exports
from parcelvoice.sources.lake import list_exports
from parcelvoice.sources.warehouse import AUDIT, LAKE, STAGING, LayoutMismatchError
from tests.support import (
    assert_same_rows,
    list_data_files,
    write_drops,
    write_folders,
    make_zip,
)

# These exports are synthetic, and MALFORMED_CSV is intentionally invalid.
MALFORMED_CSV = b'order_id\n"never closed'
FIRST_BATCH = {
    table.file_name: f"{table.columns[0]}\nold\nold\n".encode()
    for table in (CUSTOMERS, ORDERS, SELLERS, MQL)
}
SECOND_BATCH = {
    name: content.replace(b"old\nold", b"new") for name, content in FIRST_BATCH.items()
}


def read_stored_ids(warehouse, table):
    return (
        get_replay_table(warehouse, table)
        .read()
        .select("folder", table.columns[0])
        .distinct()
    )


def test_load_order_includes_all_tables():
    assert sorted(intake.LOAD_ORDER) == sorted(table.name for table in TABLES)


def test_folder_load_stops_at_first_failure_and_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    first = {
        "broken": {**FIRST_BATCH, "mql.csv": b"mql_id\n"},
        "partial": FIRST_BATCH,
        "haunted": {**FIRST_BATCH, "orders.csv": MALFORMED_CSV},
    }
    second = {
        "broken": {**SECOND_BATCH, "orders.csv": MALFORMED_CSV},
        "partial": {"orders.csv": b"order_id\n"},
        "haunted": {"sellers.csv": SECOND_BATCH["sellers.csv"]},
    }
    write_drops(
        tmp_path,
        {f"{name}/Funnel_1.zip": make_zip(files) for name, files in first.items()},
        ["2023-12-27"],
    )
    write_drops(
        tmp_path,
        {f"{name}/Funnel_2.zip": make_zip(files) for name, files in second.items()},
        ["2023-12-28"],
    )
    report_rows = (
        intake.ingest_to_staging(spark, str(tmp_path), warehouse.root)
        .filter("run = 2")
        .collect()
    )

    actual = {
        (row.folder, row.table_name): (row.status, row.row_count, row.source_file)
        for row in report_rows
    }
    expected = {
        ("broken", "customers"): ("loaded", 1, "Funnel_2.zip"),
        ("broken", "orders"): ("failed", 2, "Funnel_1.zip"),
        ("broken", "sellers"): ("not_run", 2, "Funnel_1.zip"),
        ("broken", "mql"): ("not_run", 0, "Funnel_1.zip"),
        ("partial", "orders"): ("loaded", 0, "Funnel_2.zip"),
        ("partial", "products"): ("skipped", 0, None),
        ("partial", "sellers"): ("loaded", 2, "Funnel_1.zip"),
        ("haunted", "orders"): ("failed", 0, None),
        ("haunted", "sellers"): ("not_run", 0, None),
    }
    assert {key: actual[key] for key in expected} == expected
    assert_same_rows(read_stored_ids(warehouse, ORDERS), [("broken", "old")])
    assert_same_rows(
        read_stored_ids(warehouse, SELLERS), [("broken", "old"), ("partial", "old")]
    )
    runs_df = warehouse.read_live(
        AUDIT, intake.RUNS, "run int, stopped_folders long, failed boolean"
    )
    assert_same_rows(runs_df, [(1, 1, True), (2, 2, True)])
    assert list(Path(warehouse.path(LAKE)).rglob("*.zip")) == []


def test_run_with_nothing_to_load_fails_and_leaves_staging_unchanged(
    spark, warehouse, tmp_path
):
    root = tmp_path / "drops"
    command = ["run", "ingest_to_staging", str(root), "--warehouse", warehouse.root]
    write_folders(root, {"a/Funnel_1.zip": make_zip(FIRST_BATCH)})
    assert main(command) == 0
    files_before = list_data_files(warehouse.path(STAGING))
    write_folders(root, {"a/Funnel_2.zip": b""})
    assert main(command) == 1
    assert_same_rows(
        warehouse.read_live(AUDIT, intake.RUNS, "run int, failed boolean"),
        [(1, False), (2, True)],
    )
    assert files_before and list_data_files(warehouse.path(STAGING)) == files_before
    assert sorted(path.name for path in root.rglob("*.zip")) == [
        "Funnel_1.zip",
        "Funnel_2.zip",
    ]


def test_staging_layout_mismatch_raises_before_writing_to_lake(
    spark, warehouse, tmp_path
):
    warehouse.replace(STAGING, ORDERS.name, spark.range(1))
    with pytest.raises(LayoutMismatchError):
        intake.ingest_to_staging(
            spark,
            write_drops(tmp_path, {"a/Funnel_1.zip": make_zip(FIRST_BATCH)}),
            warehouse.root,
        )
    assert not Path(warehouse.path(LAKE)).exists()


def test_label_columns_are_preserved_across_splits(spark, tmp_path):
    content = "\n".join(["order_id", *map(str, range(200))]).encode()
    exports = list_exports(
        spark, write_folders(tmp_path / "lake", {"orders.csv": content})
    )
    orders_df = read_exports(
        exports, ORDERS, split_bytes=100, labels=["table_name"]
    ).select("table_name", "order_id")
    assert_same_rows(orders_df, [("orders", str(number)) for number in range(200)])


@pytest.mark.parametrize("load", [intake.ingest_to_staging, history.replay_batches])
def test_staging_partition_count_depends_on_size_not_folder_count(
    spark, warehouse, tmp_path, monkeypatch, load
):
    monkeypatch.setattr(history, "GROUP_BYTES", 25_000)
    batch = make_zip(
        {"orders.csv": b"order_id\n" + b"o" * 1000, "sellers.csv": b"seller_id\ns"}
    )
    shops = [f"shop{number}" for number in range(64)]
    load(
        spark,
        write_drops(tmp_path, {f"{shop}/Funnel_1.zip": batch for shop in shops}),
        warehouse.root,
    )
    assert [
        len(get_replay_table(warehouse, table).partitions())
        for table in (SELLERS, ORDERS)
    ] == [1, 3]
    assert_same_rows(
        read_stored_ids(warehouse, SELLERS), [(shop, "s") for shop in shops]
    )
    assert_same_rows(
        get_replay_table(warehouse, ORDERS).read().select("folder"),
        [(shop,) for shop in shops],
    )
