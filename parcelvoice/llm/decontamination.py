"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

A seed is the hash of the words selected by a fixed mask, so a substitution at an ignored position does not change it
(Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark seeds, and each hit is verified by
comparing the surrounding words.

The join is a map-side hash join against the broadcast benchmark seeds. A corpus has several seeds per word and very
few of them match, so this avoids shuffling them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from parcelvoice.llm.arrays import (
    HashIndex,
    apply_text_defaults,
    expand_ranges,
    runs,
    split_batches,
    iter_text_slices,
    sanitize_text,
)
from parcelvoice.llm.rows import join_by_key, document_key, get_unused_column_name
from parcelvoice.llm.words import MULTIPLIER, Words, WordSplitter

BLOCK_BYTES = 16 << 20
BENCHMARK_BUCKETS = 1 << 14
HITS_PER_BATCH = 1 << 15
OVERLAP_SPAN_SCHEMA = (
    "start long, end long, item_word long, words long, substitutions long"
)


@dataclass(frozen=True)
class OverlapRule:
    """The criteria for a document to overlap a benchmark item.

    The document must match, position by position, at least an ``identity`` fraction of ``window`` consecutive words of
    the item. Shorter items are compared in full, and items under ``min_words`` are ignored as too generic.

    In ``masks``, 1 selects a word and 0 ignores it. The masks are validated to leave at least one seed intact for every
    placement of the allowed substitutions, so seeding has no false negatives.
    """

    window: int = 15
    identity: float = 0.8
    min_words: int = 8
    masks: tuple[str, ...] = ("11111", "111011", "11010011")

    def __post_init__(self):
        if not 0 < self.identity <= 1 or not 0 < self.min_words <= self.window:
            raise ValueError(
                "identity must be above 0 and at most 1, and min_words from 1 to window"
            )
        for length in range(self.min_words, self.window + 1):
            seeds = [
                int(mask, 2) << shift
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            substitutions = combinations(
                [1 << pos for pos in range(length)],
                length - self.matches_needed(length),
            )
            if any(
                all(seed & mismatch_bits for seed in seeds)
                for mismatch_bits in map(sum, substitutions)
            ):
                raise ValueError(
                    f"The masks {self.masks} can miss an overlap of {length} words"
                )

    def matches_needed(self, item_length: int) -> int:
        if item_length < self.min_words:
            return self.window + 1
        return math.ceil(round(self.identity * min(item_length, self.window), 9))


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each span of a document's ``text`` that overlaps the ``text`` of a benchmark item.

    Returns ``doc_id``, ``text_hash``, ``item_id``, the span's ``start`` and ``end`` character offsets, its starting
    word offset in the item (``item_word``), and its counts of ``words`` and ``substitutions``. Case, punctuation and
    whitespace are ignored.

    The benchmark is measured and indexed in blocks of about ``block_bytes`` of text to limit the size of each
    broadcast. The documents are scanned once per block.
    """
    items = (
        apply_text_defaults(benchmark)
        .select("item_id", sanitize_text("text").alias("text"))
        .distinct()
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(BENCHMARK_BUCKETS))
    bucket_stats = sorted(
        items.groupBy(bucket).agg(F.sum(F.octet_length("text") + 16)).collect()
    ) or [(0, 0)]
    buckets, sizes = zip(*bucket_stats)
    texts = documents.select(
        document_key().alias("key"), sanitize_text("text").alias("text")
    ).select("key.*", "text")
    blocks = (
        bucket.between(buckets[chunk][0], buckets[chunk][-1])
        for chunk in runs(np.array(sizes), block_bytes)
    )
    return reduce(
        DataFrame.union,
        (_scan_for_overlaps(texts, items.filter(block), rule) for block in blocks),
    )


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return all ``documents`` with a ``contaminated`` flag, the matched ``item_ids`` and the sorted ``overlaps``.

    Null, empty or very short documents and items never match. Each row is evaluated on its own text, even if rows are
    duplicated or ``doc_id`` is null or not unique. Duplicate items count once, and a null ``item_id`` is listed as
    null. Existing columns are preserved unless they share a name with one of the three new columns. An empty benchmark
    marks all documents as clean, and empty ``documents`` produce an empty result.
    """
    overlap = F.struct("start", "end", "item_id", "item_word", "words", "substitutions")
    grouped = find_overlaps(documents, benchmark, rule).groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    spans = grouped.agg(F.array_sort(F.collect_set(overlap)).alias("value"))
    joined = join_by_key(
        documents,
        document_key(),
        spans,
        "overlaps",
        value_bytes=64 * F.size("value").cast("long"),
    )
    overlaps = F.coalesce("overlaps", F.array())
    item_ids = F.array_sort(F.array_distinct(overlaps["item_id"]))
    return joined.withColumns(
        {
            "contaminated": F.isnotnull("overlaps"),
            "item_ids": item_ids,
            "overlaps": overlaps,
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving all columns unchanged."""
    matches = find_overlaps(documents, benchmark, rule).selectExpr(
        "struct(doc_id, text_hash) AS key", "true AS value"
    )
    flag_col = get_unused_column_name(documents, "contaminated")
    return (
        join_by_key(documents, document_key(), matches.distinct(), flag_col)
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )


def _compute_seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed starting at each word. Each offset has its own multiplier, so masks do not share seeds."""
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += hashes[offset : offset + len(seeds)] * np.uint64(
                pow(MULTIPLIER, offset + 1, 1 << 64)
            )
    return seeds


def _index(texts: pa.Array, rule: OverlapRule) -> dict[str, np.ndarray]:
    """Build the seed index for a block of benchmark items.

    Returns the word ``hashes``, the item boundaries (``bounds``), the matches required per item (``needs``), and the
    sorted ``seeds`` with their word positions (``places``).
    """
    tokenize = WordSplitter()
    hashes, lengths = [np.zeros(0, np.uint64)], []
    for chunk in iter_text_slices(texts):
        words = tokenize(texts[chunk].to_pylist())
        hashes.append(words.hashes)
        lengths += np.diff(words.bounds).tolist()
    hashes, bounds = np.concatenate(hashes), np.cumsum([0, *lengths])
    remaining_words = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    positions = [np.flatnonzero(remaining_words >= len(mask)) for mask in rule.masks]
    seeds = np.concatenate(
        [
            _compute_seed_hashes(hashes, mask)[starts]
            for mask, starts in zip(rule.masks, positions)
        ]
    )
    order = np.argsort(seeds)
    return {
        "hashes": hashes,
        "bounds": bounds,
        "needs": np.array([rule.matches_needed(length) for length in lengths]),
        "seeds": seeds[order],
        "places": np.concatenate(positions)[order].astype(np.int32),
    }


def _scan_for_overlaps(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_table = items.toArrow()
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (
            item_table["item_id"].combine_chunks(),
            _index(item_table["text"].combine_chunks(), rule),
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        tokenize = WordSplitter()
        seeds = HashIndex(index["seeds"])
        for batch in split_batches(batches):
            for doc_idx, item_idx, spans in _iter_overlap_spans(
                tokenize(batch["text"].to_pylist()), index, seeds, rule
            ):
                keys = {
                    name: batch[name].take(doc_idx) for name in ("doc_id", "text_hash")
                }
                yield pa.record_batch(
                    {**keys, "item_id": item_ids.take(item_idx), **spans}
                )

    key_fields = (
        texts.schema["doc_id"],
        texts.schema["text_hash"],
        items.schema["item_id"],
    )
    fields = [
        *(StructField(key.name, key.dataType) for key in key_fields),
        *StructType.fromDDL(OVERLAP_SPAN_SCHEMA),
    ]
    return texts.mapInArrow(scan_partition, StructType(fields))


def _iter_seed_hits(
    hashes: np.ndarray, index: dict, seeds: HashIndex, rule: OverlapRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document and item word positions of matching seeds, in batches of at most ``HITS_PER_BATCH``."""
    for mask in rule.masks:
        doc_pos, entry_starts, counts = seeds.find(_compute_seed_hashes(hashes, mask))
        for chunk in runs(counts, HITS_PER_BATCH):
            seed_idx, entries = expand_ranges(entry_starts[chunk], counts[chunk])
            for start in range(0, len(seed_idx), HITS_PER_BATCH):
                batch = slice(start, start + HITS_PER_BATCH)
                yield doc_pos[chunk][seed_idx[batch]], index["places"][
                    entries[batch]
                ].astype(np.int64)


def _verify_hits(words: Words, index: dict, hits: tuple, window: int) -> np.ndarray:
    """Keep the seed hits that fall within a window with enough matching words.

    Returns rows of (document index, item index, alignment shift, first matching word, last matching word).
    """
    doc_pos, item_pos = hits
    doc_idx = words.text_of(doc_pos)
    item_idx = np.searchsorted(index["bounds"], item_pos, "right") - 1
    offsets = np.arange(1 - window, window)
    doc_context = doc_pos[:, None] + offsets
    item_context = item_pos[:, None] + offsets
    matches = words.hashes.take(doc_context, mode="clip") == index["hashes"].take(
        item_context, mode="clip"
    )
    for positions, bounds, text_idx in (
        (doc_context, words.bounds, doc_idx),
        (item_context, index["bounds"], item_idx),
    ):
        matches &= (bounds[text_idx, None] <= positions) & (
            positions < bounds[text_idx + 1, None]
        )
    prefix_sums = np.pad(matches, ((0, 0), (1, 0))).cumsum(axis=1)
    valid_windows = (
        prefix_sums[:, window:] - prefix_sums[:, :window]
        >= index["needs"][item_idx, None]
    )
    first_window = valid_windows.argmax(axis=1)
    last_window = window - 1 - valid_windows[:, ::-1].argmax(axis=1)
    matches &= (offsets > first_window[:, None] - window) & (
        offsets <= last_window[:, None]
    )
    first = doc_pos + offsets[matches.argmax(axis=1)]
    last = doc_pos - offsets[matches[:, ::-1].argmax(axis=1)]
    return np.column_stack([doc_idx, item_idx, item_pos - doc_pos, first, last])[
        valid_windows.any(axis=1)
    ]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge spans with the same document, item and shift into one, from the first matching word to the last."""
    spans = spans[np.lexsort(spans.T[::-1])]
    group_starts = np.flatnonzero(np.diff(spans[:, :3], axis=0, prepend=-1).any(axis=1))
    return np.column_stack(
        [spans[group_starts, :4], np.maximum.reduceat(spans[:, 4], group_starts)]
    )


def _iter_overlap_spans(
    words: Words, index: dict, seeds: HashIndex, rule: OverlapRule
) -> Iterator[tuple]:
    """Yield batches of document indices, item indices and ``OVERLAP_SPAN_SCHEMA`` columns for any overlaps."""
    verified = (
        _verify_hits(words, index, hits, rule.window)
        for hits in _iter_seed_hits(words.hashes, index, seeds, rule)
    )
    spans = [_merge_spans(rows) for rows in verified if len(rows)]
    spans = _merge_spans(np.concatenate(spans)) if spans else np.zeros((0, 5), np.int64)
    for chunk in runs(spans[:, 4] + 1 - spans[:, 3], rule.window * HITS_PER_BATCH):
        doc_idx, item_idx, shift, first, last = spans[chunk].T
        span_idx, positions = expand_ranges(first, last + 1 - first)
        mismatches = (
            words.hashes[positions] != index["hashes"][positions + shift[span_idx]]
        )
        span_columns = {
            "start": words.starts[first] - words.origins[doc_idx],
            "end": words.ends[last] - words.origins[doc_idx],
            "item_word": first + shift - index["bounds"][item_idx],
            "words": last + 1 - first,
            "substitutions": np.bincount(span_idx[mismatches], minlength=len(first)),
        }
        yield doc_idx, item_idx, span_columns
