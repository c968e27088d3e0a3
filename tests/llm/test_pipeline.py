"""Test the pipeline stages on a corpus seeded with known cases. All texts, including toxic ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelvoice.session import create_small_df, materialize
from tests.llm.corpus import (
    assert_columns_passed_through,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nAll rights reserved."
QUESTION = generate_text("question", 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 80) + FOOTER * (doc_id % 2), "en", "site")
    for doc_id in range(300)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 40)} nitwit", "en", "site")
    for doc_id in range(300, 340)
]
EDGE_CASE_DOCS = [
    (400, None, None, None),
    (None, generate_text("no id", 30), "en", None),
    (401, generate_text("book", 50_000), "en", "site"),
]
DUPLICATE_TEXT_DOCS = [
    (doc_id, generate_text("copied", 60), "en", "site") for doc_id in range(500, 530)
]
REPEATED_DOCS = [
    CLEAN_DOCS[0],
    (402, "", "en", "site"),
    (403, f"{EDGE_CASE_DOCS[2][1]} end", "en", "site"),
]
CONTAMINATED_DOCS = [(600, f"{generate_text(600, 50)} {QUESTION}", "en", "site")]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, tokenizer_file):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_small_df(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + EDGE_CASE_DOCS
            + DUPLICATE_TEXT_DOCS
            + REPEATED_DOCS
            + CONTAMINATED_DOCS,
            DOCUMENTS_SCHEMA,
        ),
        "labels": create_small_df(
            spark,
            [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 330)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_small_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    source_df = docs_df = with_clashing_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    final_records = CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_TEXT_DOCS[:1]
    expected = [
        final_records + CONTAMINATED_DOCS + REPEATED_DOCS + DUPLICATE_TEXT_DOCS[1:]
    ] * 2 + [final_records + CONTAMINATED_DOCS, final_records]
    for (name, stage), records in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.columns == source_df.columns
        assert_same_rows(docs_df.select("doc_id"), [record[:1] for record in records])
    assert_columns_passed_through(docs_df)
    assert docs_df.filter(
        F.col("text").contains(FOOTER) | ~F.col("n_chars").eqNullSafe(F.length("text"))
    ).isEmpty()
    assert docs_df.filter("doc_id = 500").first().text == DUPLICATE_TEXT_DOCS[0][1]
    assert corpus_pipeline.pack(spark, docs_df, corpus_dir).filter(
        "piece = 0"
    ).count() == len(final_records)


def test_empty_corpus_produces_no_sequences(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
