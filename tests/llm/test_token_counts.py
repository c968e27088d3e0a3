"""Test that incremental totals match a full recount, even when a batch is delivered more than once."""

from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from parcelvoice.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from parcelvoice.llm.tokens import tokenizer_version
from parcelvoice.session import create_small_df
from parcelvoice.sources import files
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows, rows

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def test_incremental_totals_match_full_recount(spark, rollup, tokenizer_file):
    def build_counts_df(records):
        docs_df = create_small_df(
            spark, records, "doc_id long, text string, source string, lang string"
        )
        return count_tokens(with_clashing_columns(docs_df), tokenizer_file)

    def compute_expected_totals(records):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        texts_by_group = defaultdict(list)
        for _, text, *group_key in records:
            texts_by_group[*group_key, tokenizer_version(tokenizer_file)].append(
                text or ""
            )
        return [
            (
                *group_key,
                len(texts),
                sum(map(len, tokenizer.encode_batch(texts))),
                len("".join(texts).encode()),
            )
            for group_key, texts in texts_by_group.items()
        ]

    unchanged = [
        (1, None, "a", None),
        (None, "", None, "en"),
        (2, generate_text(0, 50_000), "a", "en"),
    ]
    unchanged += [(3, "twice é", "a", "en")] * 2
    deleted = [(4, "withdrawn", "b", "fr")]
    old = [(5, "a draft", "a", "en")]
    new = [(5, "the final text", "c", "de")]
    assert rollup.commit(
        build_insert_deltas(build_counts_df(unchanged + deleted + old)), 0
    )
    assert rollup.commit(
        build_delete_deltas(build_counts_df(deleted)).union(
            build_update_deltas(build_counts_df(old), build_counts_df(new))
        ),
        "day 2/a",
    )
    assert rollup.commit(build_insert_deltas(build_counts_df([])), "nothing")
    assert not rollup.commit(
        build_insert_deltas(build_counts_df(unchanged)), 0
    ) and not rollup.commit(build_delete_deltas(build_counts_df(deleted)), "day 2/a")
    assert rollup.batches() == ["0", "day 2/a", "nothing"]
    assert_same_rows(rollup.totals(), compute_expected_totals(unchanged + new))
    assert_same_rows(
        rollup.totals(as_of=0), compute_expected_totals(unchanged + deleted + old)
    )


def test_failure_before_commit_marker_leaves_totals_unchanged(
    spark, rollup, monkeypatch
):
    def fail_rename(*_):
        raise ConnectionError("this failure is made up for the test")

    deltas_df = build_insert_deltas(
        create_small_df(
            spark,
            [("a", "en", "v1", 5, 20), ("a", "en", "v2", None, None)],
            COUNTS_SCHEMA,
        )
    )
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(files, "rename", fail_rename)
        rollup.commit(deltas_df, 1)
    assert rollup.totals().collect() == []
    assert rollup.commit(deltas_df, 1)
    assert rows(rollup.totals()) == [
        ("a", "en", "v1", 1, 5, 20),
        ("a", "en", "v2", 1, 0, 0),
    ]


def test_rejects_delete_without_prior_insert(spark, rollup):
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(
            build_delete_deltas(
                create_small_df(spark, [("a", "en", "v1", 5, 20)], COUNTS_SCHEMA)
            ),
            1,
        )
    assert rollup.batches() == []
