"""Tests for embedding deduplication against the full cosine similarity matrix."""

from math import inf, nan, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import lit

from adgauge.llm import embedding_dedup
from adgauge.llm.embedding_dedup import SearchPlan, embedding_duplicates
from adgauge.session import create_local_df
from tests.llm.corpus import collect_multiset, reference_components

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    vectors = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return vectors.withColumns(
        dict.fromkeys(["row", "node", "cells", "kept", "label"], lit(None).cast("int"))
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_calibrated_recall_at_similarity_threshold(recall):
    left, noise = np.random.default_rng(1).normal(size=(2, 3000, 64))
    left = l2_normalize(left)
    right = 0.9 * left + sqrt(1 - 0.81) * l2_normalize(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    plan = SearchPlan.calibrated(10**6, 0.9, recall, 2048, seed=0)
    is_candidate = np.concatenate([rows for _, rows in plan.candidates(left, right)])
    shares_cell = (plan.cells(left) == plan.cells(right)).any(axis=1)
    assert (shares_cell & is_candidate.diagonal()).mean() >= recall - 0.005
    assert is_candidate.mean() < 0.02


@pytest.mark.parametrize("cell_vectors", [2048, 40])
def test_links_and_components_match_brute_force(spark, cell_vectors):
    random = np.random.default_rng(2)
    centroids = random.normal(size=(60, 24))
    noisy_vectors = centroids[random.integers(60, size=400)] + random.normal(
        0, 0.33, (400, 24)
    )
    dense_cluster = centroids[0] + random.normal(0, 0.02, (200, 24))
    vectors = np.concatenate(
        [
            noisy_vectors,
            dense_cluster,
            noisy_vectors[:30],
            3 * noisy_vectors[:10],
            np.tile(noisy_vectors[50], (300, 1)),
        ]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    expected = {
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id): 1
        for vec_id, component_id in enumerate(components)
    }
    result = embedding_duplicates(
        table(spark, enumerate(vectors.tolist())),
        recall=0.99999,
        cell_vectors=cell_vectors,
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == expected


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    random = np.random.default_rng(3)
    tile_row_counts = []
    vectors = np.concatenate(
        [1 + random.normal(0, 0.03, (3000, 24)), random.normal(size=(100, 24))]
    )
    monkeypatch.setattr(
        embedding_dedup,
        "spread",
        lambda tiles, _: tile_row_counts.append(tiles.count()) or tiles,
    )
    result = embedding_duplicates(
        table(spark, [*enumerate(vectors.tolist()), (-1, [1.0])]), cell_vectors=50
    )
    assert collect_multiset(result, "n_links", "kept") == {
        (2999, True): 1,
        (2999, False): 2999,
        (0, True): 101,
    }
    assert (
        tile_row_counts[0]
        < 1.1
        * len(vectors)
        * SearchPlan.calibrated(len(vectors), 0.9, 0.999, 50, seed=0).repetitions
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    result = embedding_duplicates(
        table(spark, [*enumerate(invalid_vectors), *rows, (23, [-1.0, -2.0])])
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    expected_duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, False),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert collect_multiset(result, *RESULT_COLUMNS) == dict.fromkeys(
        expected_singletons + expected_duplicates, 1
    )


def test_empty_table(spark):
    result = embedding_duplicates(table(spark, []))
    assert tuple(result.columns) == RESULT_COLUMNS and result.count() == 0
