"""Vectorized word splitting and 64-bit hashing for batches of texts, without allocating a Python object per word.

A word is a sequence of letters, digits and combining marks, compared case-insensitively. In Chinese and Japanese, which
are written without spaces, each character counts as a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15
# Code point range covering kana and the CJK unified ideographs.
CJK_CODEPOINT_RANGE = (0x3040, 0x9FFF)
# Hashing uses about 50 bytes per character, so very long texts are processed in chunks split at word boundaries.
PIECE_CHARS = 1 << 19
_PIECE_END = re.compile(r"[\s.,/\N{IDEOGRAPHIC FULL STOP}]")


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mix so that the hashes are no longer linear in the character values."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(MULTIPLIER)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. The slice ``bounds[i]:bounds[i + 1]`` selects the words of text ``i``.

    ``starts`` and ``ends`` are character offsets into the concatenated texts, where text ``i`` begins at
    ``origins[i]``. ``stems`` are prefix hashes of the words indexed by ``stem_words``, distinct from whole-word hashes.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    stem_words: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, "right") - 1


class WordSplitter:
    """Splits texts into ``Words``, with stems of ``stem_lengths``. Reuse instances, as they cache lookup tables."""

    def __init__(self, stem_lengths: Sequence[int] = ()):
        self._stem_lengths = np.array(stem_lengths, np.int64)
        self._folded = np.zeros(0, np.uint32)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> Words:
        joined_text = " ".join(["", *texts, ""])
        chunks = []
        offset = 0
        word_count = 0
        while not chunks or offset < len(joined_text) - 1:
            delimiter = _PIECE_END.search(
                joined_text, min(offset + PIECE_CHARS, len(joined_text) - 1)
            )
            starts, ends, hashes, stem_words, stems = self._split(
                joined_text[offset : delimiter.end()]
            )
            chunks.append(
                (starts + offset, ends + offset, hashes, stem_words + word_count, stems)
            )
            offset = delimiter.start()
            word_count = word_count + len(starts)
        starts, *other_fields = map(np.concatenate, zip(*chunks))
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return Words(
            starts, *other_fields, np.searchsorted(starts, text_offsets), text_offsets
        )

    def _split(self, piece: str) -> tuple[np.ndarray, ...]:
        """Compute the first five ``Words`` fields for a chunk that starts and ends with a non-word character."""
        codepoints = np.frombuffer(piece.encode("utf-32-le"), np.int32)
        max_codepoint = int(codepoints.max())
        self._grow_tables(max_codepoint + 1, len(codepoints))
        casefolded = self._folded.take(codepoints)
        is_word_char = casefolded != 0
        same_word = is_word_char[1:] & is_word_char[:-1]
        if max_codepoint >= CJK_CODEPOINT_RANGE[0]:
            is_non_cjk = (casefolded < CJK_CODEPOINT_RANGE[0]) | (
                casefolded > CJK_CODEPOINT_RANGE[1]
            )
            same_word &= is_non_cjk[1:] & is_non_cjk[:-1]
        starts = np.flatnonzero(is_word_char[1:] ^ same_word) + 1
        ends = np.flatnonzero(is_word_char[:-1] ^ same_word) + 1
        # A word's polynomial hash is the difference of two prefix sums, times the inverse power at its start offset.
        prefix_sums = np.zeros(len(codepoints) + 1, np.uint64)
        np.cumsum(casefolded * self._powers[: len(codepoints)], out=prefix_sums[1:])
        start_sums = prefix_sums[starts]
        scales = self._inverse_powers[starts - 1]
        length_indices, stem_words = np.nonzero(
            ends - starts >= self._stem_lengths[:, None]
        )
        stems = (
            prefix_sums[starts[stem_words] + self._stem_lengths[length_indices]]
            - start_sums[stem_words]
        ) * scales[stem_words]
        return (
            starts,
            ends,
            _mix_hashes((prefix_sums[ends] - start_sums) * scales),
            stem_words,
            ~_mix_hashes(stems),
        )

    def _grow_tables(self, n_codepoints: int, length: int) -> None:
        if n_codepoints > len(self._folded):
            new_entries = [
                _folded(chr(codepoint))
                for codepoint in range(len(self._folded), n_codepoints)
            ]
            self._folded = np.append(self._folded, np.array(new_entries, np.uint32))
        if length > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(
                    np.full(
                        length * 5 // 4, pow(MULTIPLIER, exponent, 1 << 64), np.uint64
                    )
                )
                for exponent in (1, -1)
            )


def _folded(character: str) -> int:
    return (
        ord(character.upper().lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )
