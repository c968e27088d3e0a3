"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 byte positions. The index maps each
(position, byte) to a posting list of fingerprints. Pairs that co-occur in at least ``8 - d`` posting lists become
candidates, which are then verified by exact Hamming distance.

In a single global index, each posting list would hold about 1/256 of the corpus. Fingerprints are therefore bucketed
by their bytes at a few fixed positions, chosen so that every pair that can reach the threshold shares a bucket.
Spark shuffles by bucket, and posting lists for the remaining positions are built within each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelvoice.llm.arrays import map_texts, apply_text_defaults, expand_ranges, runs
from parcelvoice.llm.components import merge, assign_component_ids
from parcelvoice.llm.rows import join_by_key, document_key, get_unused_column_name
from parcelvoice.session import repartition_fixed, materialize

SEED = 42
POSITIONS = 8
SHINGLES_PER_BATCH = 1 << 16
PAIRS_PER_BATCH = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words, including
    duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it
    is set in more than half of the hashes, so ties resolve to 0. Text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _compute_simhash_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(text, lambda: compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of ``text``, and ``component_id`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, where edges link fingerprints within
    Hamming distance ``max_distance``. Fingerprints are deduplicated before the search.

    Texts that are null or have no words are grouped like any others. Duplicate rows and rows sharing a ``doc_id`` each
    produce an output row based on their own text. Null ids sort last, so ``component_id`` is null only if every
    ``doc_id`` in the group is null. Other columns are ignored, and empty input produces empty output.
    """
    return _group_documents(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id", "node AS fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by text hash, and identical rows are deduplicated.
    """
    duplicates_df = _group_documents(documents, shingle_words, max_distance).filter(
        "shared"
    )
    join_key = F.struct("document.doc_id", "document.text_hash").alias("key")
    is_canonical = (F.col("document") == F.col("first")).alias("value")
    # Most rows need no flag: only rows to drop and canonical rows that occur more than once.
    keep_flags_df = materialize(
        duplicates_df.groupBy(join_key, is_canonical)
        .count()
        .filter("NOT value OR count > 1"),
        "verdicts",
    )
    keep_col = get_unused_column_name(documents, "stays")
    row_key_col = get_unused_column_name(documents, "row_key")
    flagged_df = join_by_key(documents, document_key(), keep_flags_df, keep_col)
    deduplicated_df = flagged_df.filter(F.col(keep_col).isNull())
    if not keep_flags_df.filter("value").isEmpty():
        canonical_copies_df = flagged_df.filter(F.col(keep_col)).withColumn(
            row_key_col, document_key()
        )
        deduplicated_df = deduplicated_df.union(
            canonical_copies_df.dropDuplicates([row_key_col]).drop(row_key_col)
        )
    return deduplicated_df.drop(keep_col)


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 2, bucket_split_threshold: int = 2048
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting all distinct fingerprints (``node``) within ``max_distance`` bits.

    Each task reduces its verified pairs to a spanning forest. A bucket with more than ``bucket_split_threshold``
    fingerprints is split on one more position without losing any pairs. At distance 2 this leaves three free bytes, so
    a bucket holds at most 2^24 fingerprints, and every pair counted in a split bucket is a true candidate.
    """
    if not 0 <= max_distance <= POSITIONS - 2:
        raise ValueError(f"max_distance must be from 0 to {POSITIONS - 2}")
    position_sets = _fixed_positions(max_distance)
    bucket_key = F.struct(
        "mask", F.col("node").bitwiseAND(F.col("mask")).alias("bytes")
    )
    bucketed_df = nodes.select(
        "node", F.explode(_build_masks(position_sets)).alias("mask")
    )
    skewed_buckets_df = (
        bucketed_df.groupBy(bucket_key.alias("key"))
        .agg(F.count("*").alias("value"))
        .filter(F.col("value") > bucket_split_threshold)
    )
    split_masks = F.map_from_arrays(
        _build_masks(position_sets),
        F.array(
            *(
                _build_masks(_extend_fixed_positions(fixed, max_distance))
                for fixed in position_sets
            )
        ),
    )
    masks = F.when(F.col("crowd").isNull(), F.array("mask")).otherwise(
        split_masks[F.col("mask")]
    )
    bucketed_df = join_by_key(
        bucketed_df, bucket_key, skewed_buckets_df, "crowd"
    ).select("node", F.explode(masks).alias("mask"))
    bucketed_df = bucketed_df.withColumn("bytes", bucket_key["bytes"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints, bucket_masks, bucket_ids in _iter_complete_buckets(batches):
            distinct, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(distinct))
            for left, right in _iter_candidate_pairs(
                fingerprints, bucket_masks, bucket_ids, POSITIONS - max_distance
            ):
                is_match = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                roots = merge(
                    roots, node_indices[left[is_match]], node_indices[right[is_match]]
                )
            is_child = roots != np.arange(len(distinct))
            yield pa.record_batch(
                {"left": distinct[roots[is_child]], "right": distinct[is_child]}
            )

    partitioned_df = repartition_fixed(
        bucketed_df, "bytes", "mask"
    ).sortWithinPartitions("bytes", "mask")
    return materialize(
        partitioned_df.mapInArrow(find_edges, "left long, right long"), "links"
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return 2 * bit_counts > len(hashes)


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its fingerprint (``node``) and its group's canonical document (``first``).

    ``shared`` is true if the group has more than one row.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        document_key()["text_hash"].alias("text_hash"),
    )
    fingerprints_df = apply_text_defaults(documents).select(
        sort_key.alias("document"), fingerprint("text", shingle_words).alias("node")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    nodes_df = fingerprints_df.groupBy("node").agg(
        F.min("document").alias("first_id"), F.count("*").alias("copies")
    )
    nodes_df = materialize(nodes_df, "distinct-fingerprints")
    components_df = assign_component_ids(
        nodes_df, link_fingerprints(nodes_df, max_distance)
    )
    duplicates_df = nodes_df.join(components_df, "node", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    canonical_df = duplicates_df.selectExpr(
        "node AS key", "coalesce(component_id, first_id) AS value"
    )
    return join_by_key(
        fingerprints_df, F.col("node"), canonical_df, "first"
    ).selectExpr(
        "document",
        "node",
        "coalesce(first, document) AS first",
        "first IS NOT NULL AS shared",
    )


def _fixed_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions such that any ``max_distance`` differing bytes leave at least one set unchanged.

    With ``max_distance + 2`` blocks of positions, at least two blocks always match. Two of the required matches are
    left unfixed: one for count filtering and one for splitting skewed buckets.
    """
    blocks = [
        block.tolist()
        for block in np.array_split(np.arange(POSITIONS), max_distance + 2)
    ]
    return sorted(
        {
            (*first, *second)[: POSITIONS - max_distance - 2]
            for first, second in combinations(blocks, 2)
        }
    )


def _extend_fixed_positions(
    fixed: tuple[int, ...], max_distance: int
) -> list[tuple[int, ...]]:
    """Return ``max_distance + 1`` one-position extensions of ``fixed``; near-duplicates match on at least one."""
    return [
        (*fixed, position) for position in range(POSITIONS) if position not in fixed
    ][: max_distance + 1]


def _build_masks(position_sets: Iterable[Sequence[int]]) -> Column:
    masks = (
        bytes(255 * (position in fixed) for position in range(POSITIONS))
        for fixed in position_sets
    )
    return F.array(
        *(
            F.lit(int.from_bytes(mask, "little", signed=True)).cast("long")
            for mask in masks
        )
    )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (fingerprints, masks, bucket ids) from sorted batches, buffering rows so that no bucket is split.

    Single-row buckets are skipped, except for the final bucket, which is always yielded.
    """
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch[name].to_numpy() for name in ("node", "mask", "bytes")]]
        )
        bucket_ids = np.cumsum(
            np.append(False, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0))
        )
        should_emit = (bucket_ids < bucket_ids[-1]) & (
            np.bincount(bucket_ids)[bucket_ids] > 1
        )
        pending = rows[:, bucket_ids == bucket_ids[-1]]
        yield rows[0, should_emit], rows[1, should_emit], bucket_ids[should_emit]
    yield pending[0], pending[1], np.zeros(pending.shape[1], np.int64)


def _iter_candidate_pairs(
    fingerprints: np.ndarray,
    masks: np.ndarray,
    bucket_ids: np.ndarray,
    min_matches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows that share a bucket and match in at least ``min_matches`` byte positions."""
    shifts = 8 * np.arange(POSITIONS)
    is_free = (masks[:, None] >> shifts) & 255 == 0
    fixed_matches = POSITIONS - is_free.sum(axis=1)
    # Build the inverted index: one posting per row and free position, keyed by (bucket, position, byte value).
    rows, positions = np.nonzero(is_free)
    index_keys = (bucket_ids[rows] * POSITIONS + positions) * 256 + (
        (fingerprints[rows] >> shifts[positions]) & 255
    )
    order = np.argsort(index_keys, kind="stable")
    postings = rows[order]
    next_offsets = np.argsort(order) + 1
    remaining_counts = (
        np.searchsorted(index_keys[order], index_keys, "right") - next_offsets
    )
    for chunk in runs(
        np.bincount(rows, remaining_counts, len(fingerprints)), PAIRS_PER_BATCH
    ):
        entries = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
        entry_indices, posting_indices = expand_ranges(
            next_offsets[entries], remaining_counts[entries]
        )
        pairs, match_counts = np.unique(
            rows[entries][entry_indices] * len(fingerprints)
            + postings[posting_indices],
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = fixed_matches[left] + match_counts >= min_matches
        yield left[is_candidate], right[is_candidate]
