"""Exact near-duplicate search over embeddings, comparing tiles of vectors along their principal axes.

After rotation onto the principal axes, unit vectors vary most in their leading coordinates. The dot product of those
coordinates, plus the product of the suffix norms, is an upper bound on the cosine similarity. The bound tightens as
coordinates are added, and a comparison is pruned as soon as it falls below the threshold.

Vectors are range-partitioned into tiles along the first axis, and each is compared only with tiles within its search
radius on that axis. There are no false negatives, but the cost is quadratic in the number of vectors when they are
spread evenly in all directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelvoice.llm.arrays import apply_text_defaults
from parcelvoice.llm.components import merge, assign_component_ids
from parcelvoice.llm.rows import join_by_key
from parcelvoice.session import create_small_df, repartition_fixed, materialize

# Histogram bins per unit length along the first axis.
AXIS_BINS = 4096
# Vectors per block, chosen so that the product of two blocks fits in the CPU cache.
BLOCK_ROWS = 384
# Fractions of the dimensions after which the upper bound is checked.
PRUNING_CHECKPOINTS = (1 / 8, 1 / 2, 3 / 4)
# Bounds are computed in single precision. This per-dimension tolerance is well above the possible rounding error.
BOUND_TOLERANCE = 4e-6
# A task needs about 60 bytes of memory per vector element in a tile.
TILE_VALUES = 1 << 21


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, tile_rows: int | None = None
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``, in double precision.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` in its connected component) and ``kept`` (whether ``component_id`` equals ``vec_id``).

    Identical vectors are deduplicated before comparison. A task holds two tiles of about ``tile_rows`` vectors and
    returns link counts and a spanning forest, so dense clusters are never materialized as pairs. A vector is replicated
    in the shuffle for every tile it is compared with, so by default tiles are as large as memory allows while still
    providing a tile pair for every core.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Duplicate rows, and rows that share a ``vec_id``, each count as a vector. A null ``vec_id``
    is never the smallest; it is kept only if its component has no other ID. Other columns are ignored, and empty input
    produces an empty result.
    """
    if not -1 <= threshold <= 1 or (tile_rows is not None and tile_rows < 1):
        raise ValueError("threshold must be from -1 to 1 and tile_rows at least 1")
    vectors = apply_text_defaults(embeddings).select(
        "vec_id", F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    distinct = vectors.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    valid = distinct.filter(is_finite & F.exists("vector", lambda value: value != 0))
    nodes = materialize(
        valid.withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        ),
        "vectors",
    )
    axes = compute_principal_axes(nodes.select("vector"))

    def compare_tile_pair(key: tuple, tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, key[1].as_py(), key[2].as_py(), axes, threshold)

    group_keys = ("width", "low_tile", "high_tile")
    tiled = repartition_fixed(
        _assign_tile_pairs(nodes, axes, threshold, tile_rows), *group_keys
    ).groupBy(*group_keys)
    matches = materialize(
        tiled.applyInArrow(compare_tile_pair, "node long, root long, links long"),
        "links",
    )
    components = assign_component_ids(
        nodes,
        matches.filter("node != root").selectExpr("root AS left", "node AS right"),
    )
    link_counts = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    duplicates = nodes.join(link_counts, "node", "left").filter(
        "copies > 1 OR links > 0"
    )
    duplicate_lookup = duplicates.selectExpr(
        "vector AS key",
        "struct(zeroifnull(links) + copies - 1 AS links, nvl(component_id, first_id) AS id) AS value",
    )
    component_id = F.coalesce("found.id", "vec_id")
    return join_by_key(
        vectors,
        F.col("vector"),
        duplicate_lookup,
        "found",
        value_bytes=8 * F.size("key"),
    ).select(
        "vec_id",
        F.zeroifnull("found.links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized ``vector`` values as columns, ordered by decreasing variance.

    Only vectors of the most common dimension are used. Variance is measured around the mean, because most embedding
    models give all texts a common direction that does not distinguish them. The vectors themselves are only rotated
    onto these axes and never centered, which preserves cosine similarity.
    """
    dim_counts = vectors.groupBy(F.size("vector").alias("width")).count()
    dim = dim_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 1
    tril_size = (dim + 1) * (dim + 2) // 2

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            # Append a column of ones so that the last row accumulates the sum and count of the unit vectors.
            augmented = np.column_stack(
                [_l2_normalize(_to_scaled_matrix(batch["vector"])), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch(
            {"place": np.arange(tril_size), "moment": gram[np.tril_indices_from(gram)]}
        )

    partial_moments = vectors.filter(F.size("vector") == dim).mapInArrow(
        compute_moments, "place long, moment double"
    )
    totals = (
        partial_moments.groupBy("place").agg(F.sum("moment").alias("moment")).toArrow()
    )
    lower = np.zeros((dim + 1, dim + 1))
    lower[np.tril_indices_from(lower)] = np.bincount(
        totals["place"].to_numpy(), totals["moment"].to_numpy(), tril_size
    )
    sums = lower[-1, :-1]
    count = max(lower[-1, -1], 1)
    return np.linalg.eigh(lower[:-1, :-1] - np.outer(sums, sums) / count)[1][
        :, ::-1
    ].copy()


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension as rows, scaling each exactly by a power of two so squaring cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the rows and project them onto ``axes``.

    Vectors of a different dimension are only normalized. The bounds also hold in their original basis.
    """
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _bin_on_first_axis(axes: np.ndarray) -> Column:
    first_axis = axes[:, :1].copy()

    def compute_bins(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        coords = np.zeros(len(vectors))
        for dim in np.unique(dims):
            coords[dims == dim] = _project_onto_axes(
                _to_scaled_matrix(vectors.filter(dims == dim)), first_axis
            )[:, 0]
        return pa.array(np.floor(coords * AXIS_BINS).astype(np.int64))

    return F.arrow_udf(compute_bins, "long")("vector")


def _assign_tile_pairs(
    nodes: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int | None
) -> DataFrame:
    """Replicate each vector for every tile that may contain a neighbor, adding its own ``tile`` and the tile pair.

    Vectors are ranked using a histogram of their first coordinate. Ranks within a bin are assigned by hash, so tiles
    stay balanced even when all vectors have the same coordinate.
    """
    binned = nodes.withColumn("step", _bin_on_first_axis(axes))
    bins, counts = (
        np.array(sorted(binned.groupBy("step").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    offsets = np.append(0, np.cumsum(counts))
    min_tiles = math.ceil(
        math.sqrt(2 * nodes.sparkSession.sparkContext.defaultParallelism)
    )
    tile_rows = tile_rows or min(TILE_VALUES // len(axes), offsets[-1] // min_tiles) + 1
    radius = math.ceil(math.sqrt(2 - 2 * threshold) * AXIS_BINS) + 1
    first_tiles = offsets[np.searchsorted(bins, bins - radius)] // tile_rows
    last_tiles = (
        offsets[np.searchsorted(bins, bins + radius, "right")] - 1
    ) // tile_rows
    histogram = create_small_df(
        nodes.sparkSession,
        np.column_stack([bins, offsets[:-1], counts, first_tiles, last_tiles]).tolist(),
        "step long, before long, count long, first_tile long, last_tile long",
    )
    # The histogram is safe to broadcast: it has at most 2 * AXIS_BINS + 2 rows.
    replicated = binned.join(F.broadcast(histogram), "step", "left").selectExpr(
        "*",
        f"(before + pmod(xxhash64(node), count)) DIV {tile_rows} AS tile",
        "explode(sequence(first_tile, last_tile)) AS other",
    )
    pair_exprs = (
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
    )
    return replicated.selectExpr(
        "node", "vector", "copies", "width", "tile", *pair_exprs
    )


def _compute_bound_terms(projected: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return left and right factors per checkpoint. The running sum of their products bounds the cosine similarity.

    Each product adds the next coordinates and the new suffix norm term, and subtracts the previous suffix norm term.
    """
    dim, terms = projected.shape[1], []
    prev_suffix_norms = np.zeros((len(projected), 0))
    for start, stop in pairwise(
        sorted({0, *(math.ceil(fraction * dim) for fraction in PRUNING_CHECKPOINTS)})
    ):
        suffix_norms = np.linalg.norm(projected[:, stop:], axis=1, keepdims=True)
        new_terms = (projected[:, start:stop], suffix_norms)
        terms.append(
            tuple(
                np.hstack([*new_terms, sign * prev_suffix_norms], dtype=np.float32)
                for sign in (1, -1)
            )
        )
        prev_suffix_norms = suffix_norms
    return terms


def _prune_candidates(
    terms: list[tuple[np.ndarray, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of both blocks that remain candidates after upper-bound pruning at ``threshold``."""
    bound = None
    for left_terms, right_terms in terms:
        delta = left_terms[left] @ right_terms[right].T
        bound = delta if bound is None else np.add(bound, delta, out=delta)
        is_candidate = bound >= threshold
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        # Copying the bounds is only worthwhile when it prunes most of the block.
        if row_mask.mean() * column_mask.mean() < 0.5:
            left = left[row_mask]
            right = right[column_mask]
            bound = bound[np.ix_(row_mask, column_mask)]
        if not len(left):
            break
    return left, right


def _compare_tiles(
    tiles: pa.Table, low_tile: int, high_tile: int, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Compare the vectors across two tiles, or within a single tile.

    Returns each linked ``node`` with its link count (``links``) and component ``root``, both local to this tile pair.
    """
    nodes, copies, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = _to_scaled_matrix(tiles["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    terms = _compute_bound_terms(_project_onto_axes(vectors, axes))
    sides = (np.flatnonzero(tile_ids == tile_id) for tile_id in (low_tile, high_tile))
    blocks = (
        [side[start : start + BLOCK_ROWS] for start in range(0, len(side), BLOCK_ROWS)]
        for side in sides
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in product(*blocks):
        if low_tile == high_tile and left[0] > right[0]:
            continue
        left, right = _prune_candidates(
            terms, left, right, threshold - BOUND_TOLERANCE * vectors.shape[1]
        )
        if not len(left):
            continue
        is_similar = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        if low_tile == high_tile:
            is_similar &= left[:, None] < right
        link_counts[left] += is_similar @ copies[right]
        link_counts[right] += copies[left] @ is_similar
        rows, columns = np.nonzero(is_similar & (roots[left, None] != roots[right]))
        roots = merge(roots, left[rows], right[columns])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
