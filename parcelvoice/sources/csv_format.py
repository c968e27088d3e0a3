"""Parse the exports' CSV dialect, using Arrow as a fast path and the standard library parser as a fallback.

Spark's CSV reader is unsuitable: it silently converts quoted CRLF to LF, applies a single header to all files,
replaces invalid UTF-8 and accepts unclosed quotes.

Exports are comma-separated UTF-8 with a header row and an optional byte-order mark. Records end in LF or CRLF, and
empty lines are skipped. Quoted fields preserve commas and line breaks, quotes are escaped by doubling, and backslashes
are literal. Columns are matched by name; missing columns and missing trailing fields are filled with ''.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

from parcelvoice.sources.tasks import ROWS_PER_BATCH, to_batches

# Parse files in chunks of this size, so an irregular record only forces its own chunk onto the slow path.
PART_BYTES = 2 << 20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LONE_CR = re.compile(r"\r(?!\n)")
# The parser treats a lone CR as a record terminator, so substitute a surrogate, which never occurs in valid UTF-8.
_CR_PLACEHOLDER = "\ud800"


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be loaded without data loss or ambiguity."""


def parse_records(
    lines: Iterable[bytes], at_file_start: bool = True
) -> Iterator[list[str]]:
    """Parse LF-terminated ``lines`` and yield each record as a list of fields."""
    reached_eof = has_lone_cr = False

    def decode_lines() -> Iterator[str]:
        nonlocal reached_eof, has_lone_cr
        is_first_line = at_file_start
        for line in map(bytes.decode, lines):
            if is_first_line:
                line, is_first_line = line.removeprefix(_BYTE_ORDER_MARK), False
            if "\r" in line and _LONE_CR.search(line):
                line, has_lone_cr = _LONE_CR.sub(_CR_PLACEHOLDER, line), True
            yield line
        reached_eof = True

    csv.field_size_limit(2**31 - 1)
    try:
        for record in csv.reader(decode_lines()):
            if reached_eof:
                raise MalformedCsvError("a quote is never closed")
            if has_lone_cr:
                record, has_lone_cr = [
                    field.replace(_CR_PLACEHOLDER, "\r") for field in record
                ], False
            if record:
                yield record
    except (UnicodeDecodeError, csv.Error) as error:
        raise MalformedCsvError(str(error)) from error


def read_header(records: Iterator[list[str]], columns: Sequence[str]) -> list[str]:
    """Consume the header record and validate that it is a subset of ``columns`` with no duplicates."""
    header = next(records, None)
    if header is None:
        raise MalformedCsvError("there is no header")
    if unknown_columns := [name for name in header if name not in columns]:
        raise MalformedCsvError(f"unknown column {unknown_columns[0]!r}")
    if len(set(header)) < len(header):
        raise MalformedCsvError("a column is repeated")
    return header


def bind(
    records: Iterable[list[str]], header: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple[str, ...]]:
    """Yield each record's values in ``columns`` order, filling missing values with ''."""
    header_width = len(header)
    padding = [""] * (header_width + 1)
    select_columns = itemgetter(
        *(header.index(name) if name in header else header_width for name in columns)
    )
    for record in records:
        if len(record) > header_width:
            raise MalformedCsvError(
                f"a record has {len(record)} fields but the header has {header_width}"
            )
        yield select_columns(record + padding)


def parse_with_arrow(
    chunk: bytes, header: Sequence[str], columns: Sequence[str]
) -> pa.Table | None:
    """Parse a ``chunk`` of complete data records with Arrow, which is much faster than ``parse_records`` and ``bind``.

    Returns None for input that Arrow rejects or would parse differently: records with too few or too many fields,
    lone CRs, NULs, invalid UTF-8 and unclosed quotes.
    """
    if b"\0" in chunk or chunk.count(b"\r") != chunk.count(b"\r\n"):
        return None
    # A leading sentinel record replaces the header. A trailing one detects an unclosed quote, which would consume it.
    sentinel = b",".join([b"end"] * len(header))
    content = b"\n".join([sentinel, chunk, sentinel])
    try:
        content.decode()
        parsed = arrow_csv.read_csv(
            pa.py_buffer(content),
            arrow_csv.ReadOptions(
                column_names=header, block_size=len(content) + 1, use_threads=False
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(header, pa.string()), check_utf8=False
            ),
        )
    except (UnicodeDecodeError, pa.ArrowInvalid):
        return None
    if parsed[header[-1]][-1].as_py() != "end":
        return None
    rows = parsed[1:-1]
    return pa.table(
        {
            name: rows[name] if name in header else pa.repeat("", len(rows))
            for name in columns
        }
    )


def find_record_ends(
    block: bytes, in_quotes: bool = False, at_file_start: bool = False
) -> tuple[np.ndarray, bool]:
    """Return the offset just past each record terminator, and whether ``block`` ends inside a quoted field.

    Mirrors the parser's quoting rules. An even-length run of quotes leaves the state unchanged. An odd-length run
    closes an open quoted field; otherwise it opens one at the start of a field and is literal elsewhere (``5" nail``).
    """
    data = np.frombuffer(block, np.uint8)
    quote_offsets = np.flatnonzero(data == ord('"'))
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    first_field_offset = (
        len(codecs.BOM_UTF8)
        if at_file_start and block.startswith(codecs.BOM_UTF8)
        else 0
    )
    at_field_start = (odd_run_offsets == first_field_offset) | np.isin(
        data[odd_run_offsets - 1], list(b",\n")
    )
    # An odd run at the start of a field flips the quote state; any other odd run resets it to unquoted.
    flips = np.cumsum(np.append(in_quotes, at_field_start))
    is_quoted = (
        flips - np.maximum.accumulate(flips * np.append(False, ~at_field_start))
    ) % 2 == 1
    newline_offsets = np.flatnonzero(data == ord("\n"))
    return newline_offsets[
        ~is_quoted[np.searchsorted(odd_run_offsets, newline_offsets)]
    ] + 1, bool(is_quoted[-1])


def _iter_parts(stream: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Yield the rest of ``stream`` in chunks of complete records. It must be positioned at a record boundary."""
    buffer = stream.read(chunk_bytes)
    while next_chunk := stream.read(max(chunk_bytes, len(buffer) // 2)):
        record_ends, _ = find_record_ends(buffer)
        boundary = int(record_ends[-1]) if len(record_ends) else 0
        yield buffer[:boundary]
        buffer = buffer[boundary:] + next_chunk
    yield buffer


def read_body(
    stream: BinaryIO,
    header: Sequence[str],
    columns: Sequence[str],
    chunk_bytes: int = PART_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield the data rows as record batches, falling back to the Python parser only for chunks Arrow cannot handle."""
    for chunk in filter(None, _iter_parts(stream, chunk_bytes)):
        arrow_table = parse_with_arrow(chunk, header, columns)
        if arrow_table is None:
            rows = bind(
                parse_records(io.BytesIO(chunk), at_file_start=False), header, columns
            )
            yield from to_batches(rows, pa.schema(dict.fromkeys(columns, pa.string())))
        else:
            yield from arrow_table.to_batches(ROWS_PER_BATCH)


def read_file(
    stream: BinaryIO, columns: Sequence[str]
) -> tuple[list[str], Iterator[pa.RecordBatch]]:
    """Return a CSV file's header and a lazy iterator over its record batches."""
    header = read_header(parse_records(stream), columns)
    return header, read_body(stream, header, columns)
