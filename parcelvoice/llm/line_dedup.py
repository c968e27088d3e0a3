"""Remove boilerplate lines that appear on a large fraction of a site's pages.

Line frequency is computed per host, so a small site's footer is removed even though it is rare in the corpus, while a
sentence quoted once by many sites is kept. Only line hashes are shuffled, and everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.llm.rows import BROADCAST_BYTES, join_by_key, get_unused_column_name
from parcelvoice.operators.joins import join_lookup

# Each host's boilerplate hashes are split into this many buckets, so a lookup scans only a few hashes.
BUCKETS = 256


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info, port or a leading ``www.``; null if it has no host."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def find_boilerplate_lines(
    pages: DataFrame, host: Column | str, ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Find lines of ``text`` that appear on more than ``ratio`` of a host's pages and on at least ``min_pages`` pages.

    Returns ``host_hash``, ``line_hash``, ``pages`` and ``host_pages``. The number of results per host is bounded by its
    mean lines per page divided by ``ratio``, regardless of its page count.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    host_hash = F.xxhash64(host).alias("host_hash")
    line_hashes = F.array_distinct(F.transform(_split_lines(), _line_hash))
    lines_df = pages.select(host_hash, F.explode(line_hashes).alias("line_hash"))
    grouped_lines = lines_df.filter(
        F.col("line_hash") != F.xxhash64(F.lit(""))
    ).groupBy("host_hash", "line_hash")
    frequent_lines_df = grouped_lines.agg(F.count("*").alias("pages")).filter(
        F.col("pages") >= min_pages
    )
    host_totals_df = pages.groupBy(host_hash).agg(F.count("*").alias("host_pages"))
    return join_lookup(frequent_lines_df, host_totals_df, "host_hash", "inner").filter(
        F.col("pages") / F.col("host_pages") > ratio
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    ratio: float = 0.02,
    min_pages: int = 5,
    spare_whole_pages: bool = False,
    count_as: str | None = "lines_dropped",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from ``text`` and count them in column ``count_as``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are kept,
    as are lines on exactly ``ratio`` of the pages. Every line of a heavily duplicated page counts as boilerplate;
    ``spare_whole_pages`` leaves such pages unchanged so that document deduplication can keep one copy.

    Every row counts as a page, including duplicates. Null and empty texts are preserved. Pages with a null host are
    treated as one site. Other columns pass through, but an existing column named by ``count_as`` is replaced. Empty
    input produces empty output.
    """
    boilerplate_df = find_boilerplate_lines(pages, host, ratio, min_pages)
    by_bucket = boilerplate_df.groupBy(
        "host_hash", _bucket(F.col("line_hash")).alias("bucket")
    )
    by_host = by_bucket.agg(F.collect_list("line_hash").alias("hashes")).groupBy(
        F.col("host_hash").alias("key")
    )
    lookup_df = by_host.agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "hashes"))).alias("value")
    )
    value_bytes = 32 * F.size("value") + 8 * F.size(
        F.flatten(F.map_values("value"))
    ).cast("long")
    boilerplate_col, lines_col, kept_lines_col = (
        get_unused_column_name(pages, name)
        for name in ("boilerplate", "all_lines", "kept_lines")
    )

    def is_content(line: Column) -> Column:
        line_hash = _line_hash(line)
        return ~F.coalesce(
            F.array_contains(
                F.try_element_at(boilerplate_col, _bucket(line_hash)), line_hash
            ),
            F.lit(False),
        )

    joined_df = join_by_key(
        pages,
        F.xxhash64(host),
        lookup_df,
        boilerplate_col,
        value_bytes,
        broadcast_bytes,
    )
    joined_df = joined_df.withColumn(lines_col, _split_lines()).withColumn(
        kept_lines_col, F.filter(lines_col, is_content)
    )
    if spare_whole_pages:
        has_content = F.exists(kept_lines_col, lambda line: _trim_line(line) != "")
        joined_df = joined_df.withColumn(
            kept_lines_col,
            F.when(has_content, F.col(kept_lines_col)).otherwise(F.col(lines_col)),
        )
    if count_as:
        joined_df = joined_df.withColumn(
            count_as,
            F.zeroifnull(F.array_size(lines_col) - F.array_size(kept_lines_col)).cast(
                "long"
            ),
        )
    return joined_df.withColumn("text", F.array_join(kept_lines_col, "\n")).drop(
        boilerplate_col, lines_col, kept_lines_col
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))


def _bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(BUCKETS))
