"""Encode text to token ids on executors using a ``tokenizers`` file.

Encoding dominates the cost of counting and packing, and most words in a corpus are repeats. Byte-level BPE never merges
across word boundaries, so each distinct word is encoded once and cached, and a text's ids are assembled from the cache.
The result is identical to encoding the full text. Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Bytes of text per call, large enough to amortize the fixed cost of the word cache lookup.
ENCODE_BATCH_BYTES = 4 << 20
CACHE_BYTES = 48 << 20
WORDS_PER_STRING = 64


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_version(tokenizer_file: str) -> str:
    """Build a version string from the file's name and content hash, so editing the tokenizer changes its version."""
    path = Path(tokenizer_file)
    return f"{path.stem}@{hashlib.sha256(path.read_bytes()).hexdigest()[:12]}"


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get an ``Encoder``.

    Executors do not need a copy of the file. Python workers reuse broadcast values across tasks, so the encoder and
    its word cache are reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Encodes an array of texts into an array of token id lists, without adding special tokens."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._memo_bytes = memo_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        if self._token_bytes is None:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()],
                pa.large_list(pa.uint32()),
            )
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up token ids for distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > self._memo_bytes:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode multiple words per tokenizer call, then split the ids by word using token byte lengths."""
        data, offsets = _get_bytes_and_offsets(words)
        is_chunk_boundary = ~_find_word_ends(data)[offsets]
        is_chunk_boundary[::WORDS_PER_STRING] = True
        raw = data.tobytes()
        chunks = (
            raw[start:stop].decode()
            for start, stop in pairwise(offsets[is_chunk_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag offsets in UTF-8 ``data`` where a space or line feed follows a character known not to be whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # All non-ASCII whitespace has a leading byte of C2, E1, E2 or E3.
    is_word_end[2:-1] &= data[:-2] != 0xC2
    is_word_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_end


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
