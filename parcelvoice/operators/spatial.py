"""Exact nearest-neighbour search and distance-based clustering, using grids to avoid all-pairs comparisons.

The grids are 3D and cover the Earth's bounding cube, so the poles and the date line need no special handling.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelvoice.functions.geo import (
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    great_circle_km,
    to_cartesian_km,
)
from parcelvoice.operators.joins import join_lookup
from parcelvoice.session import materialize

AXES = ("x", "y", "z")
GLOBE_CUBE_SIDE_KM = 2 * EARTH_RADIUS_KM + 1
MIN_CELL_KM = 1e-6
CELL_SPLIT_FACTOR = 4
CELLS_PER_TILE = 32
# Added to pruning bounds so that rounding error never discards a valid candidate.
TOLERANCE = 1e-6


def _add_cartesian_coords(points: DataFrame, lat: str, lng: str) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, measured from a corner of the bounding cube so that all are non-negative."""
    return points.withColumns(
        {
            axis: km + GLOBE_CUBE_SIDE_KM / 2
            for axis, km in zip(AXES, to_cartesian_km(lat, lng))
        }
    )


def _grid_cell(side_km: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / side_km).alias(axis) for axis in AXES))


def _find_dense_cells(
    points: DataFrame, sites: DataFrame, key: str, split_threshold: int
) -> DataFrame:
    """Return the key and cell pairs whose point count and site count both exceed ``split_threshold``."""
    combined = points.selectExpr(key, "cell", "true AS is_place").union(
        sites.selectExpr(key, "cell", "false")
    )
    sizes = combined.groupBy(key, "cell").agg(
        F.expr("least(count_if(is_place), count_if(NOT is_place)) AS size")
    )
    return sizes.where(F.col("size") > split_threshold).select(key, "cell")


def _propagate_candidate_sites(
    sites: DataFrame, child_cells: DataFrame, key: str, side_km: float
) -> DataFrame:
    """Assign each child cell the sites of its parent that could be nearest to some point in it.

    A site is pruned when the whole cell lies beyond the bisecting plane between it and the site nearest the cell's
    centre, as in the filtering algorithm of Kanungo et al. (2002).
    """
    sq_distance_to_centre = sum(
        (F.col(axis) - (F.col("child")[axis] + 0.5) * side_km) ** 2 for axis in AXES
    )
    candidates = join_lookup(sites, child_cells, [key, "cell"], "inner").withColumn(
        "from_centre", sq_distance_to_centre
    )
    nearest_to_centre = candidates.groupBy(key, "child").agg(
        F.min(F.struct("from_centre", *AXES)).alias("best")
    )
    sq_distance_gap = F.col("from_centre") - F.col("best.from_centre")
    pruning_bound = side_km * sum(
        F.abs(F.col(axis) - F.col("best")[axis]) for axis in AXES
    )
    viable_candidates = join_lookup(
        candidates, nearest_to_centre, [key, "child"], "inner"
    ).where(sq_distance_gap <= pruning_bound + TOLERANCE)
    return viable_candidates.withColumn("cell", F.col("child")).select(*sites.columns)


def add_nearest_site_distance(
    points: DataFrame, sites: DataFrame, key: str, split_threshold: int = 64
) -> DataFrame:
    """Add ``nearest_km``, the distance from each of the distinct ``points`` to the nearest site with the same key.

    Both inputs need ``lat`` and ``lng``. Points and sites are compared pairwise only in cells with at most
    ``split_threshold`` of either. Denser cells are subdivided until that holds, pruning sites that cannot be the
    nearest. Points with no matching site are dropped.
    """
    side_km = GLOBE_CUBE_SIDE_KM
    join_keys = [key, "cell"]
    point_columns = points.columns

    def compute_min_distance(points: DataFrame, candidates: DataFrame) -> DataFrame:
        pairs = join_lookup(points, candidates.drop(*AXES), join_keys, "inner")
        distance = great_circle_km("site_lat", "site_lng", "lat", "lng")
        return pairs.groupBy(*point_columns).agg(F.min(distance).alias("nearest_km"))

    points = _add_cartesian_coords(points, "lat", "lng").withColumn(
        "cell", _grid_cell(side_km)
    )
    sites = sites.withColumnsRenamed({"lat": "site_lat", "lng": "site_lng"})
    sites = _add_cartesian_coords(sites, "site_lat", "site_lng").withColumn(
        "cell", _grid_cell(side_km)
    )
    partial_results = []
    while side_km > MIN_CELL_KM:
        dense_cells = materialize(
            _find_dense_cells(points, sites, key, split_threshold), "crowded-cells"
        )
        if dense_cells.isEmpty():
            break
        partial_results.append(
            compute_min_distance(
                join_lookup(points, dense_cells, join_keys, "anti"), sites
            )
        )
        side_km /= CELL_SPLIT_FACTOR
        points = materialize(
            join_lookup(points, dense_cells, join_keys, "semi"), "open-places"
        )
        child_cells = points.select(
            *join_keys, _grid_cell(side_km).alias("child")
        ).distinct()
        sites = materialize(
            _propagate_candidate_sites(sites, child_cells, key, side_km),
            "candidate-sites",
        )
        points = points.withColumn("cell", _grid_cell(side_km))
    return reduce(DataFrame.union, partial_results, compute_min_distance(points, sites))


class _LinkGrid:
    """Grid with a cell diagonal of ``link_km``: points in one cell are linked, and links span at most two cells."""

    REACH = 2

    def __init__(self, link_km: float):
        self.side_km = arc_to_chord_km(link_km) / math.sqrt(3) * (1 - 1e-9)
        # Pad both ends of each axis so that neighbour cell IDs do not wrap around.
        self.width = math.ceil(GLOBE_CUBE_SIDE_KM / self.side_km) + 2 * self.REACH
        if self.width**3 >= 2**63:
            raise ValueError(f"link_km is too small: {link_km}")
        self._strides = dict(zip(AXES, (self.width**2, self.width, 1)))

    def number(self, offset: Column | None = None) -> Column:
        """Return the ID of a point's cell, or of the cell at ``offset`` from it."""
        cell = _grid_cell(self.side_km)
        indices = {
            axis: cell[axis] if offset is None else cell[axis] + offset[axis]
            for axis in AXES
        }
        return sum(
            (indices[axis] + self.REACH) * stride
            for axis, stride in self._strides.items()
        )

    def forward_steps(self) -> Column:
        """Return the offsets to half of the neighbouring cells. The other half is covered by symmetry."""
        offsets = (
            offset
            for offset in product(range(-self.REACH, self.REACH + 1), repeat=3)
            if offset > (0, 0, 0)
        )
        return F.expr(
            "array("
            + ", ".join(f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in offsets)
            + ")"
        )

    def can_reach(self, offset: Column) -> Column:
        """Return whether a point lies within one cell diagonal of the cell at ``offset``."""
        axis_distances = (
            F.abs(F.col(axis) / self.side_km % 1 - offset[axis] - 0.5) for axis in AXES
        )
        return (
            sum(
                F.greatest(distance - 0.5, F.lit(0.0)) ** 2
                for distance in axis_distances
            )
            <= len(AXES) + TOLERANCE
        )

    def tile(self, cell_col: str, cells_per_side: int) -> dict[str, Column]:
        """Return the coordinates of the tile containing the cell whose ID is in ``cell_col``."""
        return {
            axis: F.expr(
                f"{cell_col} DIV {stride}L % {self.width} DIV {cells_per_side}"
            )
            for axis, stride in self._strides.items()
        }


def _find_linked_cells(points: DataFrame, grid: _LinkGrid, link_km: float) -> DataFrame:
    """Return the (``cell``, ``other``) pairs with points within ``link_km``. The semi join stops at the first match."""
    offset = F.col("step")
    probes = (
        points.withColumn("step", F.explode(grid.forward_steps()))
        .where(grid.can_reach(offset))
        .select("lat", "lng", "cell", grid.number(offset).alias("other"))
    )
    targets = points.selectExpr(
        "cell AS target", "lat AS target_lat", "lng AS target_lng"
    )
    is_near = great_circle_km("lat", "lng", "target_lat", "target_lng") <= link_km
    return (
        probes.join(targets, F.expr("other = target") & is_near, "semi")
        .select("cell", "other")
        .distinct()
    )


def _find_connected_components(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find over one tile's links, mapping each cell to the smallest cell ID in its component."""
    parent: dict[int, int] = {}

    def find_root(cell: int) -> int:
        while parent.setdefault(cell, cell) != cell:
            parent[cell] = parent[parent[cell]]
            cell = parent[cell]
        return cell

    for edge in zip(links["cell"], links["other"]):
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return pd.DataFrame(
        {"cell": list(parent), "root": [find_root(cell) for cell in parent]}
    )


def cluster_by_distance(points: DataFrame, link_km: float) -> DataFrame:
    """Add a ``cluster`` ID to points (``lat``, ``lng``) using single-linkage clustering with threshold ``link_km``.

    Grid cells are small enough that all points in a cell are linked, so only cells need connecting, and one pair within
    range is enough. Components are found per tile and then merged across progressively larger tiles, so task size
    depends on the grid rather than the point count, and the number of iterations is independent of cluster diameter.
    """
    grid = _LinkGrid(link_km)
    indexed_points = _add_cartesian_coords(points, "lat", "lng").withColumn(
        "cell", grid.number()
    )
    links = _find_linked_cells(indexed_points, grid, link_km)
    clustered = indexed_points.withColumnRenamed("cell", "cluster")
    tile_side = 1
    while tile_side < grid.width:
        tile_side *= CELLS_PER_TILE
        tiles = links.withColumns(grid.tile("cell", tile_side)).groupBy(*AXES)
        roots = tiles.applyInPandas(_find_connected_components, "cell long, root long")
        # A cell on a tile boundary gets a root from each tile that links to it; the next level merges those roots.
        roots = materialize(
            roots.withColumn("least", F.min("root").over(Window.partitionBy("cell"))),
            "tile-roots",
        )
        links = (
            roots.where("root != least")
            .selectExpr("least AS cell", "root AS other")
            .distinct()
        )
        with_roots = join_lookup(
            clustered,
            roots.where("root = least").selectExpr("cell AS cluster", "root"),
            "cluster",
        )
        clustered = with_roots.withColumn(
            "cluster", F.coalesce("root", "cluster")
        ).drop("root")
    return clustered.select(*points.columns, "cluster")
