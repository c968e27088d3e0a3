"""Tests for boilerplate removal, using a reference SQL query and hand-written pages."""

import duckdb
import pyarrow.parquet as pq
import pytest

from parcelvoice.llm.line_dedup import drop_boilerplate_lines, url_host
from parcelvoice.llm.queries import (
    DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
    documents_without_boilerplate,
)
from parcelvoice.session import create_small_df
from tests.llm.corpus import assert_columns_passed_through, with_clashing_columns
from tests.support import assert_same_rows, get_final_plan, settings

PAGES_SCHEMA = "url string, text string"


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(DOCUMENTS_WITHOUT_BOILERPLATE_SQL).to_arrow_table()
    result_df = documents_without_boilerplate(spark, sample_dir)
    assert (
        result_df.columns == expected.column_names
        and sum(expected["lines_dropped"].to_pylist()) > 0
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "broadcast_bytes, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_detects_boilerplate_per_host(spark, broadcast_bytes, join):
    cases = [
        ("https://www.a.example/1", "menu\none\nhalf\n\nmenu", "one\nhalf\n", 2),
        ("http://me@A.example:80/2", " menu\r\ntwo\nhalf\n", "two\nhalf\n", 1),
        ("http://a.example?3", "menu\n", "", 1),
        ("http://a.example/4", None, None, 0),
        ("http://b.example/", "menu\nmenu\nmenu", "menu\nmenu\nmenu", 0),
        ("http://b.example/", "", "", 0),
        (None, "lost\nthree", "three", 1),
        *[("no address", "lost", "", 1)] * 2,
    ]
    pages_df = with_clashing_columns(create_small_df(spark, cases, PAGES_SCHEMA))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = drop_boilerplate_lines(
            pages_df, url_host("url"), 0.5, 2, broadcast_bytes=broadcast_bytes
        )
        assert join in get_final_plan(result_df) and "Python" not in get_final_plan(
            result_df
        )
        assert_same_rows(
            result_df.select("url", "text", "lines_dropped"),
            [(url, *expected) for url, _, *expected in cases],
        )
    assert result_df.columns == [*pages_df.columns, "lines_dropped"]
    assert_columns_passed_through(result_df)


def test_spare_whole_pages_preserves_long_duplicate_pages(spark):
    long_text = "\n".join(map(str, range(50_000)))
    pages_df = create_small_df(
        spark, [("a", long_text)] * 5 + [("a", f"{long_text}\nown")], PAGES_SCHEMA
    )
    result_df = drop_boilerplate_lines(pages_df, "url", spare_whole_pages=True).select(
        "text", "lines_dropped"
    )
    assert_same_rows(result_df, [(long_text, 0)] * 5 + [("own", 50_000)])


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_boilerplate_lines(
            create_small_df(spark, [], PAGES_SCHEMA), "url"
        ).collect()
        == []
    )
