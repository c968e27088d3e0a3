"""Naive single-machine reference implementations of the archive jobs, independent of the library's versions."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from parcelvoice import plain_sql
from parcelvoice.schema import TABLES
from tests.support import make_text_table

FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*)"(?!")|(?!"))((?:[^,\r\n]|\r(?!\n))*)(,|\r?\n|\Z)'
)


def parse_csv(
    content: bytes, columns: tuple[str, ...]
) -> tuple[list[str], list[tuple]] | None:
    """Return the header and rows, or None if the file is malformed."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    records, record, offset = [], [], 0
    while offset < len(text) or record:
        match = FIELD_PATTERN.match(text, offset)
        if match is None:
            return None
        quoted, unquoted, delimiter = match.groups()
        record.append((quoted or "").replace('""', '"') + unquoted)
        offset = match.end()
        if delimiter != ",":
            if record != [""] or quoted is not None:
                records.append(record)
            record = []
    header = records[0] if records else None
    if (
        not header
        or len(set(header) & set(columns)) < len(header)
        or max(map(len, records)) > len(header)
    ):
        return None
    return header, [
        tuple(dict(zip(header, record)).get(name, "") for name in columns)
        for record in records[1:]
    ]


class Batch:
    def __init__(self, path: str, content: bytes, modified_at: datetime | None = None):
        self.path = path
        self.content = content
        self.modified_at = modified_at
        self.folder, _, self.name = path.rpartition("/")
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            entries = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
            self.status = (
                "unsafe"
                if any(re.search(r"^/|(^|/)\.\.(/|$)", name) for name, _ in entries)
                else "ok"
            )
        except (zipfile.BadZipFile, zlib.error):
            entries, self.status = [], "corrupt" if content else "empty"
        self.members = (
            [(name, data) for name, data in entries if not name.endswith("/")]
            if self.status == "ok"
            else []
        )
        files = dict(self.members)
        self.exports = {
            t.name: parse_csv(files[t.file_name], t.columns)
            for t in TABLES
            if t.file_name in files
        }
        self.tables = {
            name: parsed[1] for name, parsed in self.exports.items() if parsed
        }
        self.loadable = self.status == "ok" and all(self.exports.values())


class Drops:
    """Each method produces the expected rows for the job of the same name."""

    def __init__(self, data_dir: str):
        files = pq.read_table(Path(data_dir) / "drop_files.parquet").to_pylist()
        self.folders: dict[str, list[Batch]] = defaultdict(list)
        for file in sorted(files, key=lambda file: file["file_path"]):
            folder, _, name = file["file_path"].rpartition("/")
            is_batch = name.lower().startswith("funnel_") and name.lower().endswith(
                ".zip"
            )
            self.folders[folder] += (
                [Batch(file["file_path"], file["content"], file["modified_at"])]
                if is_batch
                else []
            )
        self.batches = [batch for batches in self.folders.values() for batch in batches]
        self.latest = [batches[-1] for batches in self.folders.values() if batches]
        self.loadable = {
            folder: [b for b in batches if b.loadable]
            for folder, batches in self.folders.items()
        }

    def snapshot(self) -> dict[str, list[tuple]]:
        loadable_batches = [batch for batch in self.latest if batch.loadable]
        tables = {
            table.name: [
                row
                for batch in loadable_batches
                for row in batch.tables.get(table.name, [])
            ]
            for table in TABLES
        }
        return {
            **tables,
            "category_translation": sorted(set(tables["category_translation"])),
        }

    def check_archives(self):
        for batch in self.batches:
            member_stats = (
                len(batch.members),
                sum(len(data) for _, data in batch.members),
            )
            yield batch.path, len(batch.content), batch.status, *(
                member_stats if batch.status == "ok" else (None, None)
            )

    def check_csv_files(self):
        for batch in (batch for batch in self.batches if batch.status == "ok"):
            for table in TABLES:
                if table.name in batch.tables:
                    header, records = batch.exports[table.name]
                    result = "ok", len(records), len(table.columns) - len(header)
                else:
                    result = (
                        "bad" if table.name in batch.exports else "missing",
                        None,
                        None,
                    )
                yield batch.path, table.name, *result, batch.loadable

    def read_reviews_csv(self):
        return [
            (batch.path, *row)
            for batch in self.batches
            for row in batch.tables.get("order_reviews", [])
        ]

    def fetch_latest_archive(self):
        for folder, batches in self.folders.items():
            if batches:
                size = len(batches[-1].content)
                yield folder, len(batches), batches[-1].name, size, (
                    "fetched" if size else "empty"
                )
            else:
                yield folder, 0, None, None, "no_batch"

    def extract_latest_archive(self):
        for batch in self.latest:
            if batch.status != "ok":
                yield batch.folder, batch.name, batch.status, None, None, None
            for name, data in dict(batch.members).items():
                yield batch.folder, batch.name, "ok", name, len(data), zlib.crc32(data)

    def replay_batches(self):
        for folder, batches in self.loadable.items():
            for table in TABLES if batches else ():
                source_batch, row_count = None, 0
                for batch in batches:
                    if table.name in batch.tables:
                        source_batch = batch.name
                        row_count = len(batch.tables[table.name])
                yield folder, table.name, source_batch, row_count, source_batch != batches[
                    -1
                ].name

    def snapshot_changes(self):
        for batches in self.loadable.values():
            for previous, current in pairwise(batches):
                for name in previous.tables.keys() & current.tables.keys():
                    old = Counter(previous.tables[name])
                    new = Counter(current.tables[name])
                    yield current.path, name, previous.path, (new - old).total(), (
                        old - new
                    ).total(), (old & new).total()

    def order_status_history(self):
        for folder, batches in self.loadable.items():
            snapshots = [
                (batch.name, batch.tables["orders"])
                for batch in batches
                if "orders" in batch.tables
            ]
            for order_id in {row[0] for _, records in snapshots for row in records}:
                history = [
                    (
                        name,
                        min(
                            (row[2] for row in records if row[0] == order_id),
                            default=None,
                        ),
                    )
                    for name, records in snapshots
                ]
                transitions = [
                    next(group)
                    for _, group in groupby(history, key=lambda entry: entry[1])
                ]
                for (valid_from, status), (valid_to, next_status) in pairwise(
                    [*transitions, (None, None)]
                ):
                    if status is not None:
                        ended_by = valid_to and (
                            "removed" if next_status is None else "changed"
                        )
                        yield folder, order_id, valid_from, valid_to, status, ended_by

    def ingest_to_staging(self):
        load_order = """category_translation customers orders order_items order_payments order_reviews products sellers
            geolocation mql closed_deals""".split()
        for folder, batches in self.folders.items():
            extracted, staged = {}, {}
            for run, cutoff in enumerate([datetime(2023, 12, 28), datetime.max], 1):
                available = [batch for batch in batches if batch.modified_at < cutoff]
                archive_status = available[-1].status if available else "no_batch"
                aborted = archive_status != "ok"
                extracted |= (
                    {}
                    if aborted
                    else dict.fromkeys(available[-1].exports, available[-1])
                )
                for name in load_order:
                    if aborted or name not in extracted:
                        status = "not_run" if aborted else "skipped"
                    elif name in extracted[name].tables:
                        status, staged[name] = "loaded", (
                            len(extracted[name].tables[name]),
                            extracted[name].name,
                        )
                    else:
                        status, aborted = "failed", True
                    yield run, folder, name, archive_status, status, *staged.get(
                        name, (0, None)
                    )

    def stream_new_reviews(self):
        arrival_times = defaultdict(list)
        with duckdb.connect() as connection:
            for batch in (batch for batch in self.batches if batch.loadable):
                for table in TABLES:
                    connection.register(
                        f"raw_{table.name}",
                        make_text_table(table, batch.tables.get(table.name, [])),
                    )
                for review in connection.sql(
                    plain_sql.build_statement("core_order_reviews")
                ).fetchall():
                    arrival_times[batch.folder, *review].append(batch.modified_at)
        for review, times in arrival_times.items():
            yield *review, min(times), (
                "late" if min(times) - review[-1] > timedelta(days=14) else "live"
            )

    def stream_archive_ingest(self):
        for batch in self.batches:
            tables = batch.tables if batch.loadable else {}
            outcome = "loaded" if batch.loadable else "refused"
            yield batch.path, outcome, sum(map(len, tables.values())), len(
                tables.get("orders", [])
            )
