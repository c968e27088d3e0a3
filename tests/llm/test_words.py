"""Test that word and stem hashes match if and only if the terms match, regardless of chunk boundaries."""

import re
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelvoice.llm import words
from parcelvoice.llm.words import WordSplitter


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abAéÉ1_ .“\n", max_size=25), max_size=4),
    st.sampled_from([1, 7, 1_000]),
)
def test_words_and_stems_match_regex_reference(texts, piece_chars):
    with patch.object(words, "PIECE_CHARS", piece_chars):
        result = WordSplitter([2])(texts)
    expected = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(r"[^\W_]+", text)
    ]
    text_indices = result.text_of(range(len(result.starts)))
    spans = zip(
        text_indices,
        result.starts - result.origins[text_indices],
        result.ends - result.origins[text_indices],
    )
    assert list(spans) == [(i, *match.span()) for i, match in expected]
    terms = [match[0].lower() for _, match in expected]
    assert sorted(result.stem_words) == [
        i for i, term in enumerate(terms) if len(term) >= 2
    ]
    terms += [f"{terms[i][:2]}-" for i in result.stem_words]
    hashes = [*result.hashes, *result.stems]
    assert len(set(terms)) == len(set(hashes)) == len(set(zip(terms, hashes)))


def test_each_ideograph_is_a_word():
    hashes = WordSplitter()(["a问题b", "A 问 题 B"]).hashes.tolist()
    assert len(hashes) == 8 and hashes[:4] == hashes[4:]
