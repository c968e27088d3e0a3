"""Tests that spaced-seed matching finds the same overlaps as a brute-force comparison of every alignment."""

import random
import re

import pytest

from parcelvoice.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    mark_contamination,
)
from parcelvoice.session import create_small_df
from tests.llm.corpus import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def overlaps(text, item):
    """Yield (start offset, end offset, first item word index, word count, substitution count) for each overlap."""
    words = list(re.finditer(r"\w+", text))
    item_words = item.split()
    for shift in range(1 - len(item_words), len(words)) if len(item_words) >= 8 else []:
        match_indices = [
            n
            for n, word in enumerate(item_words)
            if 0 <= n + shift < len(words) and words[n + shift][0] == word
        ]
        windows = (
            [n for n in match_indices if window_start <= n < window_start + 15]
            for window_start in match_indices
        )
        if overlap_indices := [
            n
            for window in windows
            if 5 * len(window) >= 4 * min(len(item_words), 15)
            for n in window
        ]:
            span = range(min(overlap_indices), max(overlap_indices) + 1)
            start = words[span[0] + shift].start()
            end = words[span[-1] + shift].end()
            yield start, end, span[0], len(span), len({*span} - {*match_indices})


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(5)

    def random_words(count):
        return rng.choices("abcdefg", k=count)

    def perturb(item):
        substitution_rate = rng.random() / 2
        words = [
            rng.choice("abcx") if rng.random() < substitution_rate else word
            for word in item.split()
        ]
        return (
            random_words(rng.choice([0, 9]))
            + words[rng.choice([0, 0, 3]) :]
            + random_words(rng.choice([0, 9]))
        )

    items = list(
        enumerate(
            " ".join(random_words(length))
            for length in (5, 7, 8, 9, 10, 12, 14, 15, 16, 30, 60)
        )
    )
    items.append((99, "a " * 20))
    texts = [(doc_id, " ".join(perturb(rng.choice(items)[1]))) for doc_id in range(300)]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in texts
        for item_id, item in items
        for overlap in overlaps(text, item)
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts),
        create_small_df(spark, items, ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sum(row[-1] >= 3 for row in expected) > 10
    assert_same_rows(overlaps_df.drop("text_hash"), expected)


def test_handles_edge_case_rows(spark):
    question = generate_text("question", 20)
    cjk_text = "这是一个为测试而编写的问题"
    long_text = generate_text("book", 200_000)
    items_df = create_small_df(
        spark,
        [(1, question), (1, question), (None, cjk_text), (2, None), (3, "")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, long_text),
        (4, "fine"),
        (4, "fine"),
    ]
    reformatted_question = question.upper().replace(" ", ",\n “")
    contaminated_rows = [
        (3, f"{long_text} {question}", [1]),
        (None, reformatted_question, [1]),
        *[(5, f"请回答{cjk_text}谢谢", [None])] * 2,
    ]
    source_df = with_clashing_columns(documents(spark, clean_rows + contaminated_rows))
    marked_df = mark_contamination(source_df, items_df)
    expected = [(*row, [], False) for row in clean_rows] + [
        (*row, True) for row in contaminated_rows
    ]
    assert_same_rows(
        marked_df.select("doc_id", "text", "item_ids", "contaminated"), expected
    )
    assert_columns_passed_through(marked_df)
    assert_same_rows(
        drop_contaminated(source_df, items_df),
        with_clashing_columns(documents(spark, clean_rows)),
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_handles_empty_input(spark, texts, items):
    assert_same_rows(
        drop_contaminated(
            documents(spark, texts), create_small_df(spark, items, ITEMS_SCHEMA)
        ),
        texts,
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="can miss"):
        OverlapRule(masks=("11111",))
