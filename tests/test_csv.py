"""Tests that CSV exports round-trip exactly, with or without file splitting. Malformed inputs are synthetic."""

import codecs
import csv
import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelvoice.plans.staging import lake_to_staging, load_exports, load_lake
from parcelvoice.schema import MQL, SELLERS
from parcelvoice.sources.csv_files import (
    SPLIT_BYTES,
    _scan_block,
    read_exports,
    compute_record_ranges,
)
from parcelvoice.sources.csv_format import (
    MalformedCsvError,
    parse_with_arrow,
    read_body,
    read_file,
)
from parcelvoice.sources.lake import list_exports
from parcelvoice.sources.warehouse import STAGING
from tests.brute_force import parse_csv
from tests.support import assert_same_rows, make_csv_export

EDGE_CASE_VALUES = [
    "01001",
    "NA",
    "null",
    "",
    " x ",
    "a,b",
    'say "hi"',
    '"',
    "end\\",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\n\n",
    "\ufeff",
    "🙂",
    "\0",
]
CSV_FRAGMENTS = [
    b"x",
    b"end",
    b",",
    b'"',
    b'""',
    b"\n",
    b"\r\n",
    b"\r",
    b"\0",
    b"\xc3",
    b"\xa9",
    b"NA",
    codecs.BOM_UTF8,
]
RECORDS = [
    (first, second, "x" * 300 if first == "NA" else "", "z")
    for first in EDGE_CASE_VALUES
    for second in EDGE_CASE_VALUES
]


def batches_to_tuples(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def read(content: bytes, columns=("a", "b")):
    return batches_to_tuples(read_file(io.BytesIO(content), columns)[1])


@pytest.mark.parametrize(
    "content, expected",
    [
        (b"a,b", []),
        (b'\xef\xbb\xbf"b",a\r\n1,2\r\n', [("2", "1")]),
        (b"b\n1\n", [("", "1")]),
        (b'a,b\n\n1\r\n\r\n""\n \n', [("1", ""), ("", ""), (" ", "")]),
        (b'a,b\n5" nail,x\ry', [('5" nail', "x\ry")]),
        (b"a\n" + b"x" * 200_000, [("x" * 200_000, "")]),
    ],
    ids=[
        "header alone",
        "marked and reordered",
        "absent column",
        "short and empty",
        "stray characters",
        "long field",
    ],
)
def test_parses_valid_csv(content, expected):
    assert read(content) == expected


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\n",
        b"a,c\n",
        b"A\n",
        b"a,a\n",
        b"a\n1,\n",
        b'a\n"1\n',
        b'a\n"1""',
        b"a\ns\xe3o",
    ],
)
def test_rejects_malformed_csv(content):
    with pytest.raises(MalformedCsvError):
        read(content)


@settings(deadline=None)
@given(st.text('x,"\r\né', max_size=14))
def test_reader_matches_reference_parser(body):
    content = f"b,a\n{body}".encode()
    expected = parse_csv(content, ("a", "b"))
    if expected is None:
        with pytest.raises(MalformedCsvError):
            read(content)
    else:
        assert read(content) == expected[1]


@settings(max_examples=3000, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=12),
    st.sampled_from([["b", "a"], ["b"]]),
)
def test_arrow_parser_matches_reference_or_returns_none(fragments, header):
    header_line = ",".join(header).encode() + b"\n"
    body = b"".join(fragments)
    parsed = parse_with_arrow(body, header, ("a", "b"))
    if parsed is not None:
        assert (
            header,
            [(row["a"], row["b"]) for row in parsed.to_pylist()],
        ) == parse_csv(header_line + body, ("a", "b"))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"x", b",", b'"', b"\n", b"\r", codecs.BOM_UTF8]), max_size=20
    ),
    st.integers(1, 6),
)
def test_chunked_read_respects_record_boundaries(fragments, chunk_bytes):
    body = b"".join(fragments)
    columns = tuple("abcde")
    expected = parse_csv(b"a,b,c,d,e\n" + body, columns)
    try:
        assert (
            batches_to_tuples(
                read_body(io.BytesIO(body), columns, columns, chunk_bytes)
            )
            == expected[1]
        )
    except MalformedCsvError:
        assert expected is None


def test_arrow_parser_accepts_typical_exports():
    records = [record for record in RECORDS if not {"a\r", "\0"} & set(record)]
    parsed = parse_with_arrow(
        make_csv_export(SELLERS, records).partition(b"\n")[2],
        SELLERS.columns,
        SELLERS.columns,
    )
    assert_same_rows(parsed, records)


@pytest.fixture
def lake(tmp_path):
    (tmp_path / "the lake %20").mkdir()
    return tmp_path / "the lake %20"


@pytest.mark.parametrize("split_bytes", [None, 7, 64, 1000])
def test_round_trip_across_split_sizes(spark, lake, split_bytes):
    (lake / "sellers").mkdir()
    (lake / "sellers" / "1.csv").write_bytes(
        b"\xef\xbb\xbf" + make_csv_export(SELLERS, RECORDS)
    )
    (lake / "sellers" / "2.csv").write_bytes(
        make_csv_export(SELLERS, RECORDS, quoting=csv.QUOTE_ALL, lineterminator="\n")
    )
    (lake / "sellers" / "3.csv").write_bytes(b"seller_state,seller_id\nSP,s1")
    sellers_df = read_exports(list_exports(spark, str(lake)), SELLERS, split_bytes)
    assert_same_rows(sellers_df, [*RECORDS, *RECORDS, ("s1", "", "", "SP")])


def test_large_file_is_split_across_partitions(spark, lake):
    (lake / "sellers.csv").write_bytes(make_csv_export(SELLERS, RECORDS * 4))
    sellers_df = read_exports(list_exports(spark, str(lake)), SELLERS, split_bytes=200)
    partition_counts = (
        sellers_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < len(RECORDS)


@pytest.mark.parametrize("split_bytes", [5, 50])
def test_splitting_handles_unescaped_quotes(spark, warehouse, lake, split_bytes):
    body = b'5" tela,x\n' + b"plain,row\n" * 30 + b'a,"b\nc"\n"d"e"f,""""""""\n' * 20
    (lake / "sellers.csv").write_bytes(
        codecs.BOM_UTF8 + b'"seller_id",seller_city\n' + body
    )
    exports = list_exports(spark, str(lake))
    assert (
        compute_record_ranges(exports, split_bytes)
        .selectExpr("max(stop - start)")
        .first()[0]
        < split_bytes + 30
    )
    load_exports(warehouse, exports, split_bytes=split_bytes)
    staged_df = warehouse.read(STAGING, "sellers").select("seller_id", "seller_city")
    assert_same_rows(
        staged_df,
        [('5" tela', "x")]
        + [("plain", "row")] * 30
        + [("a", "b\nc"), ('de"f', '"""')] * 20,
    )


def test_scanning_quote_heavy_block_uses_less_memory_than_block_size(lake):
    record = b'"s1","01001","sao paulo","SP"\n'
    path = lake / "sellers.csv"
    size = path.write_bytes(record * (SPLIT_BYTES // len(record)))
    tracemalloc.start()
    try:
        [(*_, ends_in_quotes, split_offsets)] = _scan_block(
            f"file:{path}", size, 0, SPLIT_BYTES
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (ends_in_quotes[0], split_offsets[0]) == (0, len(record))
    assert peak < size / 2


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30),
    st.integers(0, 9),
    st.integers(3, 40),
    st.integers(3, 6),
)
def test_block_scan_is_independent_of_chunk_size(
    tmp_path_factory, fragments, start, length, chunk_bytes
):
    path = tmp_path_factory.getbasetemp() / "block.csv"
    block = f"file:{path}", path.write_bytes(b"".join(fragments)), start, length
    assert list(_scan_block(*block, chunk_bytes)) == list(_scan_block(*block))


def test_load_overwrites_exported_tables_and_skips_missing_exports(
    spark, warehouse, lake, tmp_path
):
    (lake / "sellers.csv").write_bytes(make_csv_export(SELLERS, RECORDS))
    (lake / "mql.csv").write_bytes(make_csv_export(MQL, RECORDS[:2]))
    assert load_lake(warehouse, str(lake)) == load_lake(warehouse, str(lake))
    assert_same_rows(warehouse.read(STAGING, "sellers"), RECORDS)

    next_lake = tmp_path / "next"
    (next_lake / "old").mkdir(parents=True)
    (next_lake / "old" / "mql.csv").write_bytes(make_csv_export(MQL, []))
    (next_lake / "sellers.csv").write_bytes(make_csv_export(SELLERS, []))
    report_df = lake_to_staging(spark, str(next_lake), warehouse.root)
    expected = [("sellers", "loaded", 0), ("mql", "skipped", None)]
    assert_same_rows(report_df.filter("table_name IN ('sellers', 'mql')"), expected)
    assert_same_rows(warehouse.read(STAGING, "mql"), RECORDS[:2])


@pytest.mark.parametrize(
    "content, reason", [(b"", "no header"), (b'mql_id\nm1\n"m2', "never closed")]
)
def test_malformed_export_fails_load(warehouse, lake, content, reason):
    (lake / "mql.csv").write_bytes(content)
    with pytest.raises(Exception, match=f"mql.csv: .*{reason}"):
        load_lake(warehouse, str(lake))
    assert not warehouse.has(STAGING, "mql")


def test_malformed_export_leaves_existing_tables_unchanged(warehouse, lake):
    for table in (MQL, SELLERS):
        (lake / table.file_name).write_bytes(make_csv_export(table, RECORDS[:2]))
    load_lake(warehouse, str(lake))
    (lake / "sellers.csv").write_bytes(make_csv_export(SELLERS, RECORDS))
    (lake / "mql.csv").write_bytes(b'mql_id\n"m2')
    with pytest.raises(Exception, match="never closed"):
        load_lake(warehouse, str(lake))
    for table in (MQL, SELLERS):
        assert_same_rows(warehouse.read(STAGING, table.name), RECORDS[:2])
