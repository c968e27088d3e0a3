"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All stages
except the last return the ``documents`` schema. ``sf_dir`` is the data directory, which also contains the ``labels``
and ``benchmark`` tables.

Every stage treats null text as empty, reads text without truncation, and returns an empty result for empty input.
Nulls in other columns, and columns outside the ``documents`` schema, pass through until packing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from parcelvoice.llm.decontamination import drop_contaminated
from parcelvoice.llm.line_dedup import drop_boilerplate_lines
from parcelvoice.llm.packing import pack_documents
from parcelvoice.llm.queries import read_table, toxicity_model, with_n_chars
from parcelvoice.llm.simhash import drop_near_duplicates
from parcelvoice.llm.tokens import default_tokenizer_file
from parcelvoice.llm.toxicity import drop_toxic
from parcelvoice.session import get_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Duplicate rows are all kept or all dropped."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute ``n_chars``. No rows are dropped.

    A document that would lose every line is left unchanged: it is a duplicate, and the next stage keeps one copy.
    """
    return with_n_chars(
        drop_boilerplate_lines(
            docs, host="source", spare_whole_pages=True, count_as=None
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the smallest ``doc_id``."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk with its token IDs and sequence position."""
    return pack_documents(docs, default_tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
