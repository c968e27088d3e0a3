"""Connected components over edges between 64-bit node IDs, used to cluster near-duplicate pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvoice.operators.joins import join_lookup
from parcelvoice.session import materialize

EDGES_PER_TASK = 500_000


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with vectorized union-find. ``roots`` maps each index to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``left``, ``right``) with the representative node of its ``component``.

    In each round, every node is assigned to the lowest-ranked of itself and its neighbours under a new pseudo-random
    ordering, and the edges are rewritten to connect the resulting groups (Łącki, Mirrokni and Włodarczyk, "Connected
    components at scale via local contractions", 2018). The number of rounds is logarithmic even for a path graph.
    High-degree nodes are aggregated before the shuffle, and each round is materialized so that losing an executor does
    not recompute earlier rounds. Once at most ``links_per_task`` edges remain, a single task resolves them.
    """
    round_labels: list[DataFrame] = []
    while not round_labels or edges.count() > links_per_task:
        endpoints = edges.select(
            F.explode(F.array("left", "right")).alias("node"), "left", "right"
        )
        ranks = [
            F.xxhash64(endpoint, F.lit(len(round_labels)))
            for endpoint in ("left", "right")
        ]
        min_rank_node = F.min_by(
            F.when(ranks[0] < ranks[1], F.col("left")).otherwise(F.col("right")),
            F.least(*ranks),
        )
        labels = materialize(
            endpoints.groupBy("node").agg(min_rank_node.alias("component")), "groups"
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "left", labels), "right", labels
        ).filter(F.col("left") != F.col("right"))
        canonical = contracted.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = materialize(canonical.distinct(), "links")
        round_labels.append(labels)
    components = edges.coalesce(1).mapInArrow(
        _resolve_components_locally, "node long, component long"
    )
    for labels in reversed(round_labels):
        components = materialize(
            _relabel_nodes(labels, "component", components), "components"
        )
    return components.select("node", "component")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``component_id``: the minimum ``first_id`` of its component's ``nodes``."""
    components = connected_components(edges)
    members = components.join(nodes.select("node", "first_id"), "node")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(components, component_ids, "component").select(
        "node", "component_id"
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = merge(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
