"""Tests for tables that are merged by key instead of being fully rebuilt."""

import pytest
from pyspark.sql import functions as F

from parcelvoice.operators.joins import filter_by_keys
from parcelvoice.plans import incremental
from parcelvoice.plans.history import replay_batches, get_replay_table
from parcelvoice.schema import ORDERS
from parcelvoice.session import create_small_df
from parcelvoice.sources import files
from parcelvoice.sources.tables import open_core, read_stored_staging
from parcelvoice.sources.warehouse import (
    ANALYTICS,
    STAGING,
    KeyedTable,
    LayoutMismatchError,
)
from tests.made_up import make_orders_export, generate_dirty_tables
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_named_sql,
    settings,
    write_drops,
    write_raw,
    make_zip,
)

SCHEMA = "id string, shelf int"


@pytest.fixture
def shelves(spark, warehouse):
    table = warehouse.keyed(ANALYTICS, "shelves", SCHEMA, ["id"], F.col("shelf"))
    table.overwrite(
        create_small_df(spark, [("a", 1), ("b", 1), ("c", 2), ("d", 3)], SCHEMA)
    )
    return table


def replace_rows(table: KeyedTable, keys: str, rows: list[tuple]) -> None:
    table.replace_keys(
        create_small_df(table.spark, keys, "id string"),
        create_small_df(table.spark, rows, SCHEMA),
    )


def test_merge_rewrites_only_changed_partitions(shelves):
    untouched_files = list_data_files(f"{shelves.path}/part=3")
    replace_rows(shelves, "ace", [("a", 4), ("e", 1), ("e", 1)])
    assert_same_rows(shelves.read(), [("a", 4), ("b", 1), ("d", 3), ("e", 1), ("e", 1)])
    assert (
        untouched_files and list_data_files(f"{shelves.path}/part=3") == untouched_files
    )

    all_files = list_data_files(shelves.path)
    replace_rows(shelves, "z", [])
    assert list_data_files(shelves.path) == all_files
    replace_rows(shelves, "abde", [])
    assert shelves.read().isEmpty()


@pytest.mark.parametrize("last_step", ["_EMPTIED", "part=2/", "_PUBLISHED"])
def test_merge_interrupted_during_partition_swap_loses_no_data(
    shelves, monkeypatch, last_step
):
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if last_step in target:
            raise InterruptedError
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", rename_or_fail)
        replace_rows(shelves, "a", [("a", 2)])
    assert_same_rows(shelves.read(), [("a", 2), ("b", 1), ("c", 2), ("d", 3)])
    replace_rows(shelves, "d", [])
    assert_same_rows(
        shelves.spark.read.parquet(shelves.path).drop("part"),
        [("a", 2), ("b", 1), ("c", 2)],
    )


def test_changed_partition_is_written_once(shelves, monkeypatch):
    writes, original_write = [], KeyedTable._write

    def write_spy(table, rows, path):
        original_write(table, rows, path)
        writes.append({file.relative_to(path) for file in list_data_files(path)})

    monkeypatch.setattr(KeyedTable, "_write", write_spy)
    replace_rows(shelves, "a", [("a", 2)])
    assert len(writes) == 1 and writes[0] < {
        file.relative_to(shelves.path) for file in list_data_files(shelves.path)
    }


def test_filter_by_few_keys_skips_most_data_files(spark, warehouse):
    table = warehouse.keyed(ANALYTICS, "shelves", SCHEMA, ["id"], F.col("shelf"))
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 80}
    ):
        table.overwrite(
            spark.range(40_000).selectExpr(
                "md5(string(id)) AS id", "int(id % 2) AS shelf"
            )
        )
        matched_df = filter_by_keys(
            table.read(), spark.range(12).selectExpr("md5(string(id)) AS id")
        )
        assert len(matched_df.collect()) == 12
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 16_000


def test_upsert_orders_is_idempotent_and_independent_of_batch_order(
    spark, warehouse, untidy_dir, tmp_path
):
    records = generate_dirty_tables()["orders"]
    batches = {"a": records[:100], "b": records[100:350], "c": records[350:]}
    batches = {
        name: open_core(spark, write_raw(tmp_path / name, orders=batch))
        for name, batch in batches.items()
    }
    table = incremental.get_current_orders_table(warehouse)
    for name in "cabc":
        incremental.upsert_orders(table, batches[name]["orders"])
    assert_same_rows(table.read(), run_named_sql(untidy_dir, "current_orders"))


def test_late_arriving_review_replaces_zero_score_idempotently(
    spark, warehouse, tmp_path
):
    order_dates = {"old": "2023-01-01", "new": "2023-06-01"}
    orders = [
        [order_id, "c", "delivered", day, "", "", "", day]
        for order_id, day in order_dates.items()
    ]
    reviews = [["r", "new", "4", "", "", "2023-06-09", "2023-06-09"]] * 2
    table = incremental.write_delivery_mart(
        warehouse, open_core(spark, write_raw(tmp_path / "1", orders=orders))
    )
    january_files = list_data_files(f"{table.path}/part=2023-01-01")
    core = open_core(
        spark, write_raw(tmp_path / "2", orders=orders, order_reviews=reviews)
    )
    for _ in range(2):
        incremental.merge_delivery_mart(
            table, core, create_small_df(spark, [["new"]], "order_id string")
        )
        assert_same_rows(
            table.read().select("order_id", "review_score"),
            [("old", 0), ("new", 4), ("new", 4)],
        )
    assert (
        january_files
        and list_data_files(f"{table.path}/part=2023-01-01") == january_files
    )


@pytest.mark.parametrize(
    "newer, left",
    [({"a3": "created"}, [("a", "a3")]), ({}, [])],
    ids=["other rows", "no rows"],
)
def test_replaying_one_folder_preserves_other_folders(
    spark, warehouse, tmp_path, newer, left
):
    initial = {
        f"{shop}/Funnel_1.zip": make_zip(make_orders_export(**{f"{shop}1": "created"}))
        for shop in "abcdefghijkl"
    }
    replay_batches(spark, write_drops(tmp_path / "1", initial), warehouse.root)
    uploads = {
        "a/Funnel_2.zip": make_zip(make_orders_export(**newer)),
        "b/Funnel_1.zip": initial["b/Funnel_1.zip"],
    }
    uploads_dir = write_drops(tmp_path / "2", uploads)
    replay_batches(spark, uploads_dir, warehouse.root)
    expected = left + [(shop, f"{shop}1") for shop in "bcdefghijkl"]
    assert_same_rows(
        get_replay_table(warehouse, ORDERS).read().select("folder", "order_id"),
        expected,
    )
    assert read_stored_staging(warehouse)["orders"].count() == len(expected)


def test_replay_rejects_staging_written_by_refresh(spark, warehouse, tmp_path):
    warehouse.replace(
        STAGING, "sellers", create_small_df(spark, [["a1"], ["b1"]], "seller_id string")
    )
    files_before = list_data_files(warehouse.root)
    data_dir = write_drops(
        tmp_path, {"a/Funnel_2.zip": make_zip(make_orders_export(a2="created"))}
    )
    with pytest.raises(LayoutMismatchError):
        replay_batches(spark, data_dir, warehouse.root)
    assert list_data_files(warehouse.root) == files_before
