"""Warehouse placement using k-means over zip centroids, weighted by order count.

MLlib's k-means is initialized randomly. Initialization here is deterministic, so the same orders give the same sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.geo import great_circle_km
from parcelvoice.functions.measures import weighted_mean
from parcelvoice.operators import facts
from parcelvoice.session import cached, create_small_df, materialize
from parcelvoice.sources.tables import open_core

Site = tuple[float, float]


def _assign_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Add a ``nearest`` struct: ``gap`` (squared degrees), ``site`` ID and coordinates. Ties go to the lowest ID."""
    indexed_sites = enumerate(sites, 1)
    site_structs = ", ".join(
        f"struct({site_id} AS site, {lat}D AS y, {lng}D AS x)"
        for site_id, (lat, lng) in indexed_sites
    )
    squared_distance = (
        "(lat - place.y) * (lat - place.y) + (lng - place.x) * (lng - place.x)"
    )
    distances = f"transform(array({site_structs}), place -> struct({squared_distance} AS gap, place.site, place.y, place.x))"
    return points.selectExpr("*", f"array_min({distances}) AS nearest")


def _initialize_sites(points: DataFrame, num_sites: int) -> list[Site]:
    """Pick the highest-weight point, then repeatedly the one with the largest weighted squared distance to its site."""
    sites: list[Site] = []
    while len(sites) < num_sites:
        cost = F.expr("weight * nearest.gap" if sites else "weight")
        candidates = _assign_nearest_site(points, sites) if sites else points
        next_site = (
            candidates.filter(cost > 0).orderBy(cost.desc(), "zip_prefix").first()
        )
        if next_site is None:
            break
        sites.append((next_site.lat, next_site.lng))
    return sites


def _aggregate_by_site(
    points: DataFrame, sites: list[Site], *aggregations: Column
) -> dict[int, tuple]:
    """Compute ``aggregations`` over each site's points, keyed by site ID. Sites without points are omitted."""
    if not sites:
        return {}
    aggregated = (
        _assign_nearest_site(points, sites).groupBy("nearest.site").agg(*aggregations)
    )
    return {site_id: tuple(values) for site_id, *values in aggregated.collect()}


def _run_kmeans(
    points: DataFrame, sites: list[Site], max_iterations: int
) -> list[Site]:
    """Move each site to the weighted centroid of its points, until convergence or ``max_iterations``."""
    centroid_exprs = [
        weighted_mean(F.col(axis), F.col("weight")) for axis in ("lat", "lng")
    ]
    for _ in range(max_iterations):
        centroids = _aggregate_by_site(points, sites, *centroid_exprs)
        updated_sites = [
            centroids.get(site_id, site) for site_id, site in enumerate(sites, 1)
        ]
        if updated_sites == sites:
            break
        sites = updated_sites
    return sites


def place_sites(
    points: DataFrame, num_sites: int = 8, max_iterations: int = 20
) -> DataFrame:
    """Cluster ``points`` (``zip_prefix``, ``lat``, ``lng``, ``weight``) and summarize up to ``num_sites`` sites."""
    mean_km = weighted_mean(
        great_circle_km("lat", "lng", "nearest.y", "nearest.x"), F.col("weight")
    )
    with cached(materialize(points, "demand-points")) as points:
        sites = _run_kmeans(
            points, _initialize_sites(points, num_sites), max_iterations
        )
        site_stats = _aggregate_by_site(
            points, sites, F.count("*"), F.sum("weight"), mean_km
        )
    rows = (
        (site_id, *site, *site_stats.get(site_id, (0, 0, None)))
        for site_id, site in enumerate(sites, 1)
    )
    schema = "site int, lat double, lng double, zip_count long, order_count long, avg_km double"
    return create_small_df(points.sparkSession, rows, schema)


@job
def warehouse_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose eight warehouse sites close to where orders are delivered."""
    core = open_core(spark, data_dir)
    orders = facts.order_facts(core)
    demand = orders.groupBy(F.col("customer_zip").alias("zip_prefix")).agg(
        F.count("*").alias("weight")
    )
    return place_sites(
        demand.join(facts.zip_centres(core["geolocation"]), "zip_prefix")
    )
