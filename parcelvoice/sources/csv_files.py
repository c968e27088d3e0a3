"""Read CSV exports from the lake, splitting large files across tasks.

Quoted line breaks make record boundaries ambiguous at an arbitrary offset. Tasks therefore first scan each block for
both possible initial states: inside and outside a quoted field. Chaining these state transitions from the start of
the file gives the actual parser state at each block, which determines the block's first record boundary.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelvoice.schema import Table
from parcelvoice.session import repartition_fixed
from parcelvoice.sources import csv_format
from parcelvoice.sources.csv_format import MalformedCsvError
from parcelvoice.sources.tasks import (
    BUFFER_BYTES,
    file_system,
    flat_map,
    flat_map_batches,
    prepend_labels,
)

SPLIT_BYTES = 32 << 20
# Tracking quote state takes over 10x the input size in memory, so blocks are scanned in chunks of this size.
SCAN_BYTES = 512 << 10


def _skip_quotes(file: pa.NativeFile, offset: int) -> int:
    """Advance ``offset`` past any run of quotes, since a quote's meaning depends on the preceding bytes."""
    while 0 < offset < file.size() and (
        lookahead := file.read_at(64, offset)
    ).startswith(b'"'):
        offset += len(lookahead) - len(lookahead.lstrip(b'"'))
    return min(offset, file.size())


def _pieces(
    path: str, start: int, length: int, piece_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a block's chunks as (offset, bytes). Block and chunk boundaries never split quotes from the preceding byte."""
    arrow_fs, fs_path = file_system(path)
    with arrow_fs.open_input_file(fs_path) as file:
        offset, stop = _skip_quotes(file, start), _skip_quotes(file, start + length)
        while offset < stop:
            end = _skip_quotes(file, min(offset + piece_bytes, stop))
            yield offset, file.read_at(end - offset, offset)
            offset = end


def _scan_block(
    path: str, size: int, start: int, length: int, piece_bytes: int = SCAN_BYTES
) -> Iterator[tuple]:
    """Yield the block's final quote state and first record boundary for both initial states (unquoted, quoted)."""
    states, boundaries = [False, True], [None, None]
    for offset, chunk in _pieces(path, start, length, piece_bytes):
        results = {
            state: csv_format.find_record_ends(chunk, state, at_file_start=offset == 0)
            for state in set(states)
        }
        for initial_state in range(2):
            record_ends, states[initial_state] = results[states[initial_state]]
            if boundaries[initial_state] is None and len(record_ends):
                boundaries[initial_state] = offset + int(record_ends[0])
    yield path, size, start, [int(in_quotes) for in_quotes in states], boundaries


def compute_record_ranges(exports_df: DataFrame, split_bytes: int) -> DataFrame:
    """Split each file into byte ranges from ``start`` to ``stop``, at the first record boundary in each block."""
    blocks_df = exports_df.where(F.col("size_bytes") > split_bytes).selectExpr(
        "path",
        "size_bytes",
        f"explode(sequence(0L, size_bytes - 1, {split_bytes}L)) AS start",
        f"{split_bytes}L",
    )
    schema = "path string, size_bytes long, start long, ends_inside array<int>, cuts array<long>"
    scanned_df = flat_map(
        repartition_fixed(blocks_df, "path", "start"), _scan_block, schema
    )
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A block preserves, flips or resets the quote state (same result from both states). Count flips from the last reset.
    scanned_df = scanned_df.withColumn(
        "flips", F.zeroifnull(F.sum(F.col("ends_inside")[0]).over(preceding_window))
    )
    flips_at_reset = F.zeroifnull(
        F.max(F.expr("if(ends_inside[0] = ends_inside[1], flips, null)")).over(
            preceding_window
        )
    )
    boundary = F.get("cuts", ((F.col("flips") - flips_at_reset) % 2).cast("int"))
    splits_df = scanned_df.withColumn("cut", boundary).where(
        "start > 0 AND cut < size_bytes"
    )
    starts_df = exports_df.selectExpr("path", "size_bytes", "0L AS start").union(
        splits_df.select("path", "size_bytes", "cut")
    )
    return starts_df.withColumn(
        "stop", F.coalesce(F.lead("start").over(file_window), "size_bytes")
    )


def _read_range(
    columns: tuple[str, ...], path: str, size: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    arrow_fs, fs_path = file_system(path)
    with arrow_fs.open_input_file(fs_path) as file, io.BufferedReader(
        file
    ) as header_stream:
        try:
            header = csv_format.read_header(
                csv_format.parse_records(header_stream), columns
            )
            start = min(max(start, header_stream.tell()), stop)
            body_stream = io.BufferedReader(
                file.get_stream(start, stop - start), BUFFER_BYTES
            )
            yield from csv_format.read_body(body_stream, header, columns)
        except MalformedCsvError as error:
            raise MalformedCsvError(f"{path}: {error}") from None


def read_exports(
    exports_df: DataFrame,
    table: Table,
    split_bytes: int | None = SPLIT_BYTES,
    num_partitions: int | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Read the files listed in ``exports_df`` (fully qualified ``path``, ``size_bytes``) as string columns.

    A malformed file fails the job. If ``split_bytes`` is None, each file is read by one task. Splits are distributed
    over ``num_partitions`` partitions, by default one per core. Each file's ``labels`` columns are prepended to its rows.
    """
    schema = StructType(
        [*exports_df.select(*labels).schema, *table.staging_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    columns = table.columns

    def read_split(
        path: str, size: int, start: int, stop: int, *label_values
    ) -> Iterator[pa.RecordBatch]:
        return prepend_labels(
            _read_range(columns, path, size, start, stop), label_values, arrow_schema
        )

    if split_bytes is None:
        ranges_df = exports_df.selectExpr("*", "0L AS start", "size_bytes AS stop")
    else:
        ranges_df = compute_record_ranges(exports_df, split_bytes)
        if labels:
            ranges_df = ranges_df.join(exports_df.select("path", *labels), "path")
    ranges_df = ranges_df.select("path", "size_bytes", "start", "stop", *labels)
    repartitioned_df = ranges_df.repartition(
        num_partitions or exports_df.sparkSession.sparkContext.defaultParallelism
    )
    return flat_map_batches(repartitioned_df, read_split, schema)
