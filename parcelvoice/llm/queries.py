"""Queries that apply the operators, with production settings, to the full tables in a data directory.

Each query takes either ``spark`` and ``data_dir`` or the input DataFrames. The directory holds ``<table>.parquet`` for:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``toxic``
- ``benchmark``: ``item_id``, ``text``
- ``embeddings``: ``vec_id``, ``embedding``
- ``pages``: ``page_id``, ``url``, ``html``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.llm import chat
from parcelvoice.llm.decontamination import mark_contamination
from parcelvoice.llm.embedding_dedup import find_near_duplicate_vectors
from parcelvoice.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from parcelvoice.llm.line_dedup import drop_boilerplate_lines
from parcelvoice.llm.packing import pack_documents
from parcelvoice.llm.rows import join_by_key
from parcelvoice.llm.sharding import assign_shards
from parcelvoice.llm.simhash import find_near_duplicate_groups
from parcelvoice.llm.tokens import default_tokenizer_file
from parcelvoice.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from parcelvoice.session import configure_session
from parcelvoice.sources import files

# DuckDB reference implementation of ``documents_without_boilerplate``. Not designed to scale.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH pages AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS host_pages,
           string_split(text, chr(10)) AS all_lines
    FROM documents
), lines AS (
    SELECT page, source, host_pages, place, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT page, source, host_pages, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS place
          FROM pages)
), boilerplate AS (
    SELECT source, bare FROM lines WHERE bare <> '' GROUP BY source, bare, host_pages
    HAVING count(DISTINCT page) >= 5 AND count(DISTINCT page) / host_pages > 0.02
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text,
           count(b.bare) AS lines_dropped
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY page
)
SELECT doc_id, c.text, lang, source, length(c.text) AS n_chars, coalesce(lines_dropped, 0) AS lines_dropped
FROM pages LEFT JOIN cleaned c USING (page)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        files.join(data_dir, f"{table_name}.parquet")
    )


def with_n_chars(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def _round_trip_turns(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, then parse back each segment's ``transcript`` and loss-span text (``learned``)."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    return chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("text"))
    ).select(
        "conv_id",
        "segment",
        F.size(chat.parse_turns("formatted")).cast("long").alias("n_turns"),
        F.array_join(
            F.transform(chat.parse_turns("formatted"), serialize_turn), ""
        ).alias("transcript"),
        F.array_join(chat.extract_spans("formatted", "loss_spans"), "").alias(
            "learned"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and hash the turns and loss-span text parsed back from the result.

    Digests cannot be combined across segments, so the few multi-segment conversations are concatenated before hashing.
    """

    def concat_segments(col_name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", col_name)))[col_name], ""
        ).alias(col_name)

    multi_segment_keys_df = conversations.filter(
        chat.get_segment_index() > 0
    ).selectExpr("struct(conv_id) AS key", "true AS value")
    turns_df = join_by_key(
        conversations, F.struct("conv_id"), multi_segment_keys_df.distinct(), "is_long"
    )
    grouped_segments = _round_trip_turns(turns_df.filter("is_long")).groupBy("conv_id")
    sum_exprs = (
        F.sum(col_name).alias(col_name) for col_name in ("n_turns", "formatted_chars")
    )
    single_segment_df = _round_trip_turns(turns_df.filter("is_long IS NULL")).drop(
        "segment"
    )
    return single_segment_df.unionByName(
        grouped_segments.agg(
            concat_segments("transcript"), concat_segments("learned"), *sum_exprs
        )
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def held_out() -> Column:
    """Return a predicate selecting the 20% of documents whose labels are held out for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels that are not held out."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 256
) -> DataFrame:
    """Assign a slot and shard to each document."""
    return assign_shards(read_table(spark, data_dir, "documents"), num_shards)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using ``source`` as the host."""
    return with_n_chars(
        drop_boilerplate_lines(read_table(spark, data_dir, "documents"), host="source")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and overlap locations."""
    flagged_df = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids", "overlaps")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at a cosine similarity threshold of 0.9, its group, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def main_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Extract each page's main text with a model trained on ``labelled_pages`` plus weak labels from ``pages``."""
    model = train_extractor(
        label_by_markup(pages).unionByName(labelled_pages.select("html", "main_text"))
    )
    return with_n_chars(
        extract_main_text(pages, model).select("page_id", "url", "text")
    )
