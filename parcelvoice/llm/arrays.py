"""NumPy and Arrow helpers for Spark tasks, where memory usage must stay bounded regardless of batch contents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.session import DEFAULTS, configure_session

# Small enough that the arrays built from one batch of text fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 18
# Limit the Arrow batch size: sending a batch to Python keeps several copies of it outside the executor heap.
TEXT_DEFAULTS = {**DEFAULTS, "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def apply_text_defaults(df: DataFrame) -> DataFrame:
    """Apply ``TEXT_DEFAULTS`` to the session without overriding user settings, and return ``df`` unchanged."""
    configure_session(df.sparkSession, TEXT_DEFAULTS)
    return df


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose ``sizes``, excluding each slice's last, sum to less than ``limit``."""
    offsets = np.cumsum(sizes) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range into ``counts[i]`` consecutive integers from ``starts[i]``. Return (range indices, values)."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - np.cumsum(counts))[range_ids],
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Iterate over slices of about ``target_bytes`` bytes without splitting individual texts."""
    return runs(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], target_bytes)
        )
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    target_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Map each full text to one value with an Arrow UDF.

    Each task calls ``mapper_factory`` once and applies the returned function to batches of texts.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    mapper(texts[row_slice])
                    for row_slice in iter_text_slices(texts, target_bytes)
                ]
            )
            _release_memory()

    return F.arrow_udf(map_batches, result_type)(sanitize_text(text))


class HashIndex:
    """An index of sorted 64-bit hashes, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        prefix_bits = min(len(keys).bit_length() + 6, 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each matching hash, return its index in ``hashes``, its first index in ``keys`` and its match count."""
        candidate_indices = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        key_starts = np.searchsorted(self.keys, hashes[candidate_indices])
        counts = (
            np.searchsorted(self.keys, hashes[candidate_indices], "right") - key_starts
        )
        is_match = counts > 0
        return candidate_indices[is_match], key_starts[is_match], counts[is_match]
