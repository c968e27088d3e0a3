"""Tests for the files written to the lake by archive fetching and extraction."""

import io
import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZipFile

import pytest

from parcelvoice import catalog
from parcelvoice.plans.ingest import (
    check_archives,
    extract_latest_archive,
    fetch_latest_archive,
    read_reviews_csv,
)
from parcelvoice.schema import SELLERS, TABLES
from parcelvoice.sources import csv_format, tasks
from parcelvoice.sources.archives import inspect_archive
from parcelvoice.sources.lake import lake_folder_path
from parcelvoice.sources.listing import list_files
from parcelvoice.sources.warehouse import AUDIT
from tests.brute_force import Drops
from tests.made_up import generate_dirty_drops
from tests.support import (
    assert_same_rows,
    make_csv_export,
    get_final_plan,
    write_drops,
    write_folders,
    make_zip,
)


def read_lake_files(warehouse) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(warehouse.path("lake")).rglob("*")
        if path.is_file()
    }


def test_fetch_writes_only_exact_archive_copies(spark, warehouse, untidy_dir):
    fetch_latest_archive(spark, untidy_dir, warehouse.root)
    fetched = (batch for batch in Drops(untidy_dir).latest if batch.content)
    lake = warehouse.path("lake")
    expected = {
        f"{lake_folder_path(lake, batch.folder)}/{batch.name}": batch.content
        for batch in fetched
    }
    assert read_lake_files(warehouse) == expected


def test_extraction_prevents_path_traversal(spark, warehouse, untidy_dir):
    report_df = extract_latest_archive(spark, untidy_dir, warehouse.root).filter(
        "member IS NOT NULL"
    )
    lake = Path(warehouse.path("lake"))
    written = [
        (
            str(lake / Path(path).relative_to(lake).parts[0]),
            len(content),
            zlib.crc32(content),
        )
        for path, content in read_lake_files(warehouse).items()
    ]
    assert_same_rows(
        written,
        [
            (lake_folder_path(lake, row.folder), row.size_bytes, row.crc32)
            for row in report_df.collect()
        ],
    )
    assert not list(lake.parents[1].rglob("stray.csv"))


def test_newer_batch_overwrites_older_files(spark, warehouse, tmp_path):
    for name, members in {
        "1": {"a.csv": b"long and old", "docs/b": b"kept"},
        "2": {"a.csv": b"new"},
    }.items():
        data_dir = write_drops(tmp_path, {f"shop/Funnel_{name}.zip": make_zip(members)})
        extract_latest_archive(spark, data_dir, warehouse.root)
    shop_dir = warehouse.path("lake", "folder=shop")
    assert read_lake_files(warehouse) == {
        f"{shop_dir}/a.csv": b"new",
        f"{shop_dir}/docs/b": b"kept",
    }


def test_failed_copy_preserves_existing_file_and_leaves_no_partial_file(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size):
            if self.tell():
                raise OSError("connection lost")
            return super().read(2)

    (tmp_path / "a").write_bytes(b"old")
    with pytest.raises(OSError, match="connection lost"):
        tasks.write_file(f"file:{tmp_path}/a", FailingStream(b"newer"))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a": b"old"
    }


def test_directory_source_reports_empty_latest_batch(spark, warehouse, tmp_path):
    root = tmp_path / "up loads"
    valid_zip = make_zip({"a": b"12"})
    for name, content in {
        "lója 1%/Funnel_1.zip": valid_zip,
        "lója 1%/Funnel_2.zip": b"",
        "b/Funnel_1.zip": valid_zip,
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    assert_same_rows(
        fetch_latest_archive(spark, str(root), warehouse.root),
        [
            ("lója 1%", 2, "Funnel_2.zip", 0, "empty"),
            ("b", 1, "Funnel_1.zip", len(valid_zip), "fetched"),
        ],
    )
    assert_same_rows(
        check_archives(spark, str(root)).select("status"),
        [("ok",), ("ok",), ("empty",)],
    )


def test_directory_source_matches_table_source(spark, tmp_path):
    uploads = {
        name: content
        for name, content in generate_dirty_drops().items()
        if ".." not in name
    }
    uploads |= {
        f"short/Funnel_{size}.zip": make_zip({"a": b"12"})[-size:]
        for size in (1, 21, 22, 60)
    }
    valid_zip = make_zip(
        {"sellers.csv": make_csv_export(SELLERS, [["s", "1", "x", "SP"]])}
    )
    uploads |= {
        "_shop/Funnel_1.zip": valid_zip,
        ".shop/Funnel_1.zip": valid_zip,
        "a/_b/Funnel_2.zip": b"",
    }
    expected = Drops(write_drops(tmp_path / "table", uploads))
    root = write_folders(tmp_path / "uploads", uploads)
    for batch in expected.batches:
        os.utime(
            f"{root}/{batch.path}",
            (0, batch.modified_at.replace(tzinfo=UTC).timestamp()),
        )
    jobs = {
        name: job for name, job in catalog.get_jobs().items() if hasattr(Drops, name)
    }
    with ThreadPoolExecutor(5) as pool:
        refresh_future = pool.submit(catalog.get_jobs()["daily_refresh"], spark, root)
        for name, result in zip(
            jobs, pool.map(lambda job: job(spark, root).toArrow(), jobs.values())
        ):
            assert_same_rows(result, getattr(expected, name)())
    staging_counts_df = (
        refresh_future.result().filter("layer = 'staging'").drop("layer")
    )
    assert len(jobs) == 11 and dict(staging_counts_df.collect()) == {
        name: len(rows) for name, rows in expected.snapshot().items()
    }


def test_recursive_listing_finds_all_files_across_multiple_passes(spark, tmp_path):
    uploads = {
        f"_{a}/.{b}/{c} %20*": b"x" * c
        for a in range(4)
        for b in range(3)
        for c in range(2)
    } | {"top": b""}
    root = write_folders(tmp_path / "root", uploads)
    for name in uploads:
        os.utime(f"{root}/{name}", (0, 86_400))
    expected = [
        (name, len(data), datetime(1970, 1, 2), f"file:{root}/{name}")
        for name, data in uploads.items()
    ]
    assert_same_rows(list_files(spark, root, folders_per_walk=2), expected)


def test_extraction_handles_long_names_and_path_collisions_across_batches(
    spark, warehouse, tmp_path
):
    first = {
        "notes": b"1",
        "docs/a": b"2",
        "n" * 300: b"3",
        "n" * 301: b"4",
        "d/" * 3_000 + "e": b"5",
    }
    second = {"notes/a.txt": b"6", "docs": b"7", "é" * 150: b"8"}
    for number, members in enumerate([first, second, second]):
        data_dir = write_drops(
            tmp_path, {f"{'shop' * 90}/Funnel_{number}.zip": make_zip(members)}
        )
        extract_latest_archive(spark, data_dir, warehouse.root)
        manifest = warehouse.read(AUDIT, "extracted_files").collect()
        assert {
            row.member: Path(row.path.removeprefix("file:")).read_bytes()
            for row in manifest
        } == members
    assert len(read_lake_files(warehouse)) == 8


def test_extracts_from_previously_fetched_archives(spark, warehouse, untidy_dir):
    fetch_latest_archive(spark, untidy_dir, warehouse.root)
    report_df = extract_latest_archive(spark, warehouse.root, warehouse.root)
    assert_same_rows(report_df, Drops(untidy_dir).extract_latest_archive())


def test_inspection_decompresses_each_member_once_without_python_row_parsing(
    monkeypatch,
):
    upload = io.BytesIO(
        make_zip(
            {
                "sellers.csv": make_csv_export(
                    SELLERS, [["s", "1", 'a\n"b"', "SP"]] * 300_000
                ),
                "x": b"1",
            }
        )
    )
    opened, original_open = [], ZipFile.open
    monkeypatch.setattr(
        ZipFile,
        "open",
        lambda archive, member: opened.append(member) or original_open(archive, member),
    )
    monkeypatch.delattr(csv_format, "bind")
    assert ("sellers", "ok", 300_000, 0) in inspect_archive(
        upload, TABLES
    ).exports and len(opened) == 2


def test_archive_bytes_are_not_shuffled(spark, untidy_dir):
    assert "Exchange" not in get_final_plan(read_reviews_csv(spark, untidy_dir))


def test_storage_error_is_not_reported_as_corrupt_archive(monkeypatch):
    def raise_timeout(*_):
        raise TimeoutError("no answer")

    stub_file = SimpleNamespace(
        size=lambda: 1000, read_at=raise_timeout, close=lambda: None
    )
    monkeypatch.setattr(
        tasks,
        "file_system",
        lambda path: (SimpleNamespace(open_input_file=lambda _: stub_file), path),
    )
    with pytest.raises(tasks.StorageError, match="no answer"):
        inspect_archive(io.BufferedReader(tasks.StoredFile("Funnel_1.zip")))
