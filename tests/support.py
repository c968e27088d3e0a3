"""Helpers for writing test input and comparing results."""

from __future__ import annotations

import csv
import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from itertools import cycle, islice
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice import plain_sql
from parcelvoice.schema import TABLES, Table

# These settings make Spark plan queries on small tables as it would on large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


def make_text_table(table: Table, records: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema([(name, pa.string()) for name in table.columns])
    return pa.Table.from_pylist(
        [dict(zip(table.columns, record, strict=True)) for record in records], schema
    )


def _add_file(table_dir: Path, arrow_table: pa.Table) -> None:
    """Atomically add a Parquet file to a table so that a running stream never reads a partial file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def add_raw_file(folder: Path, table: Table, records: Iterable[Sequence]) -> None:
    _add_file(folder / f"raw_{table.name}.parquet", make_text_table(table, records))


def write_raw(folder: Path, **records_by_table: Iterable[Sequence]) -> str:
    """Write all eleven raw tables, leaving unspecified ones empty."""
    for table in TABLES:
        add_raw_file(folder, table, records_by_table.get(table.name, []))
    return str(folder)


def write_drops(
    folder: Path,
    files: Mapping[str, bytes],
    upload_times: Iterable[str] = ("2023-12-20", "2023-12-28"),
) -> str:
    """Append files to the uploads table in ``folder``, cycling through ``upload_times`` for ``modified_at``."""
    columns = {
        "file_path": pa.array(list(files), pa.string()),
        "content": pa.array(list(files.values()), pa.binary()),
    }
    columns["modified_at"] = pa.array(
        islice(cycle(upload_times), len(files)), pa.string()
    ).cast(pa.timestamp("us"))
    _add_file(folder / "drop_files.parquet", pa.table(columns))
    return str(folder)


def write_folders(root: Path, files: Mapping[str, bytes]) -> str:
    """Write each file atomically to its drop folder on disk."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root.parent / "upload.draft").write_bytes(content)
        (root.parent / "upload.draft").rename(root / name)
    return str(root)


def make_csv_export(table: Table, records: Iterable[Sequence], **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([table.columns, *records])
    return buffer.getvalue().encode()


def make_zip(
    members: Mapping[str, bytes] | Iterable[tuple[str, bytes]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.register(
                f"raw_{table.name}",
                pq.read_table(Path(data_dir) / f"raw_{table.name}.parquet"),
            )
        return connection.sql(statement).to_arrow_table()


def run_named_sql(data_dir: str, name: str) -> pa.Table:
    """Run the plain SQL implementation of the named query in DuckDB."""
    return run_sql(data_dir, plain_sql.build_statement(name))


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that ignores small floating-point differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else (value,)) for value in row
        ]
        return non_float_key, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = rows(actual), rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if len(pair[0]) != len(pair[1]) or not all(map(values_match, *pair))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def haversine_km(a: Sequence[float], b: Sequence[float]) -> float:
    lat1, lng1, lat2, lng2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def read_stored_values(path: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table, preserving file and row order."""
    parts = (
        pq.read_table(part, columns=list(columns))
        for part in sorted(Path(path).glob("part-*.parquet"))
    )
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def list_data_files(path: str) -> set[Path]:
    """Return the Parquet part files under ``path``. File names change on every rewrite."""
    return set(Path(path).rglob("part-*.parquet"))


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def make_first_attempt_failer(marker_dir: Path):
    """Return a function that fails a task's first attempt and records the failure as a file in ``marker_dir``."""
    marker_dir.mkdir()

    def fail_first_attempt() -> None:
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("this failure is made up for the test")

    return fail_first_attempt


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
