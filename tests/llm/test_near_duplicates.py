"""Tests for SimHash groups, embedding groups and connected components against all-pairs brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from parcelvoice.llm import embedding_dedup
from parcelvoice.llm.components import connected_components
from parcelvoice.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from parcelvoice.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from parcelvoice.session import create_small_df
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def signed(number):
    return number - (number >> 63 << 64)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_connected_components_converge_on_chain_star_and_pairs_over_multiple_iterations(
    spark,
):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(-1, -n) for n in range(2, 200)]
        + [(500, 501), (501, 500), (600, 600)]
    )
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "left long, right long"), links_per_task=12
        ).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        find_connected_components(actual, actual.items()) == expected
        and len(set(actual.values())) == 4
    )


@pytest.mark.parametrize(
    "distance, cell_rows", [(2, 2048), (2, 3), (1, 3), (3, 3), (6, 3)]
)
def test_byte_index_components_match_brute_force(spark, distance, cell_rows):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    expected_edges = [
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = set(map(signed, fingerprints))
    edges = link_fingerprints(
        create_small_df(spark, zip(nodes), "node long"), distance, cell_rows
    ).collect()
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected_edges
    )


def test_simhash_groups_match_brute_force(spark):
    texts = [
        None,
        "",
        " \x0b\n",
        "One",
        "one\tTWO",
        "É a\xa0b\x1cc d",
        "a b c d",
        "a b c " * 9,
        generate_text("book", 70_000),
    ]
    texts += [
        f"{generate_text(i % 5, 600)} {generate_text(i, i % 9)}" for i in range(120)
    ]
    fingerprints = dict(enumerate(map(simhash, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    groups = find_connected_components(fingerprints, edges)
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 20
    result_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, signed(fingerprints[doc_id]), groups[doc_id])
            for doc_id in fingerprints
        ],
    )


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in "abcd")
    expected = [(1, a), (1, b), (None, c), (7, d), (8, None)]
    source_df = with_clashing_columns(
        documents(
            spark, [(2, f" {a}\n"), (None, a), (1, a), (None, c), (9, ""), *expected]
        )
    )
    assert_same_rows(
        drop_near_duplicates(source_df),
        with_clashing_columns(documents(spark, expected)),
    )


@pytest.mark.parametrize("tile_rows", [None, 90, 1_000])
def test_embedding_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(150, 24)) * np.geomspace(4, 0.5, 24)
    vectors = (
        centroids[np.r_[[0] * 300, rng.integers(150, size=600)]]
        + rng.normal(size=(900, 24)) * 0.65
    )
    vectors = (
        np.vstack([vectors, vectors[:20], 3 * vectors[400:420]])
        @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        tile_rows=tile_rows,
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, group_id, vec_id == group_id)
            for vec_id, group_id in groups.items()
        ],
    )


def test_principal_axis_bound_prunes_dissimilar_candidates(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(200, 32)) * 0.1 + np.outer(
        np.repeat([1, -1], 100), np.ones(32)
    )
    axes = compute_principal_axes(
        create_small_df(spark, zip(vectors.tolist()), "vector array<double>")
    )
    first_bound = embedding_dedup._compute_bound_terms(
        embedding_dedup._project_onto_axes(vectors, axes)
    )[:1]
    assert (
        len(
            embedding_dedup._prune_candidates(
                first_bound, np.arange(100), np.arange(100, 200), 0.9
            )[0]
        )
        == 0
    )
    assert (
        len(
            embedding_dedup._prune_candidates(
                first_bound, np.arange(50), np.arange(50, 100), 0.9
            )[0]
        )
        == 50
    )


def test_prunes_tile_pairs_when_vectors_share_a_dominant_direction(spark):
    vectors = np.random.default_rng(8).normal(size=(400, 16)) * 0.02
    vectors[:, 3] += 1
    vectors[:, 9] += np.repeat([0.5, -0.5], 200)
    nodes_df = create_small_df(
        spark, enumerate(vectors.tolist()), "node long, vector array<double>"
    )
    nodes_df = nodes_df.selectExpr("*", "1L AS copies", "size(vector) AS width")
    assignments_df = embedding_dedup._assign_tile_pairs(
        nodes_df, compute_principal_axes(nodes_df), 0.9, tile_rows=50
    )
    assert assignments_df.count() == 400 * 4


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    records = [
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (None, [4.0, 3.0]),
        *[(22, [-1.0, 0.0])] * 2,
    ]
    records += [
        (None, [0.0, -1.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0, 0.0, 0.1]),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        *[(22, 1, 22, True)] * 2,
    ]
    expected += [
        (None, 0, None, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
        *((n, 0, n, True) for n in range(12)),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(create_small_df(spark, records, VECTORS_SCHEMA)), 0.8
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert (
        find_near_duplicate_vectors(
            create_small_df(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
