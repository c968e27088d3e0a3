"""Test bin completion against exhaustive search, token IDs against the tokenizer, and the packing round trip."""

import os
import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelvoice.llm.bin_completion import best_fit, lower_bound, pack
from parcelvoice.llm.packing import assemble_sequences, pack_documents
from parcelvoice.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import rows


def compute_min_bins(sizes, capacity):
    @cache
    def solve_subset(mask):
        """Return the minimum bin count and the last bin's load for the items in the bitmask."""
        candidates = [(1, 0)] * (mask == 0)
        for i, size in enumerate(sizes):
            if mask >> i & 1:
                num_bins, load = solve_subset(mask ^ 1 << i)
                candidates.append(
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
        return min(candidates)

    return solve_subset(2 ** len(sizes) - 1)[0]


def test_search_finds_optimum_when_best_fit_is_suboptimal():
    rng, improved_count = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([12, 30, 100])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 6, capacity // 2),
                (capacity // 5, 3 * capacity // 5),
            ]
        )
        sizes = [rng.randint(low, high) for _ in range(rng.randint(6, 10))]
        bins = pack(sizes, capacity, 100_000)
        assert (
            sorted(size for items in bins for size in items) == sorted(sizes)
            and max(map(sum, bins)) <= capacity
        )
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == compute_min_bins(sizes, capacity)
        )
        improved_count += len(bins) < len(best_fit(sizes, capacity))
    assert improved_count >= 5


@pytest.mark.parametrize("steps", [0, 50, 5_000, 200_000])
def test_step_limited_search_is_no_worse_than_best_fit(steps):
    sizes = random.Random(2).choices(range(300, 900), k=3_000)
    bins = pack(sizes, 2048, steps)
    assert (
        sorted(size for items in bins for size in items) == sorted(sizes)
        and max(map(sum, bins)) <= 2048
    )
    assert len(bins) <= len(best_fit(sizes, 2048))
    assert steps <= 5_000 or len(bins) <= 1.01 * lower_bound(sizes, 2048) < len(
        best_fit(sizes, 2048)
    )


def test_per_word_encoding_matches_full_text_encoding(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = Encoder(Path(tokenizer_file).read_text(), memo_bytes=3_000)
    whitespace = " \n\t\r\x0b\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
    fragments = [*whitespace, *"\0.7é–の🙂 ", "\n\n", "'s", "word", "<|endoftext|>"]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(["cut off", *texts])[1:]).to_pylist() == expected

    assert_token_ids_match()


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    path = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    texts = ["Some  Words\nhere", ""]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert Encoder(Path(path).read_text())(pa.array(texts)).to_pylist() == expected


def test_documents_round_trip_through_densely_packed_sequences(spark, tokenizer_file):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, "no id"),
        (902, " a" * 63),
        (903, " a" * 64),
        (904, generate_text("long", 30_000)),
    ]
    records = [
        (doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(600)
    ] + edge_cases
    source_df = with_clashing_columns(documents(spark, records))
    packed_df = pack_documents(
        source_df, tokenizer_file, capacity=64, window=200
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rebuilt = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(rebuilt[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        rebuilt[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert rebuilt == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in records
    }
    total_tokens = sum(map(len, rebuilt.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= total_tokens / 64 + 8
    assert rows(
        pack_documents(source_df, tokenizer_file, capacity=64, window=200)
    ) == rows(packed_df)
    packed_df.unpersist()


@pytest.mark.parametrize("copies", [0, 100])
def test_packing_preserves_duplicates_and_handles_empty_input(
    spark, tokenizer_file, copies
):
    pieces = pack_documents(
        documents(spark, [(1, "one two three")] * copies), tokenizer_file
    ).collect()
    assert sorted((piece.sequence_id, piece.offset) for piece in pieces) == [
        (0, 4 * n) for n in range(copies)
    ]
