import math

import numpy as np
import pytest

from ebbline.llm.embedding_dedup import embedding_components
from ebbline.llm.nn_descent import NNDescentSettings, build_neighbour_graph
from ebbline.llm.storage import TempWorkspace
from tests.llm.support import compute_min_component_ids, with_conflicting_columns
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
OUTPUT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def sample_cluster_vectors(rng, centroid, n_rows, spread):
    centroid = centroid / np.linalg.norm(centroid)
    return list(
        centroid
        + spread * rng.standard_normal((n_rows, len(centroid))) / len(centroid) ** 0.5
    )


def reference_embedding_dedup(rows, threshold=0.93):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = compute_min_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in degrees
    ]


def test_finds_all_edges_for_pairs_duplicates_and_large_or_dense_clusters(bench):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((300, 24)))
    for n_rows, spread in [(2, 0.25)] * 30 + [
        (12, 0.25),
        (25, 0.1),
        (150, 0.05),
        (120, 0.22),
    ]:
        vectors += sample_cluster_vectors(rng, rng.standard_normal(24), n_rows, spread)
    # Two dense clusters that share edges, although their own members fill their neighbour lists.
    vectors += sample_cluster_vectors(rng, np.eye(24)[0], 60, 0.02)
    vectors += sample_cluster_vectors(
        rng, np.eye(24)[0] + 0.39 * np.eye(24)[1], 60, 0.02
    )
    vectors += [vectors[0]] * 200 + [vectors[-1]] * 5 + [vectors[300]] * 3
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, list(vector), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    settings = NNDescentSettings(
        most_neighbours=32, block_rows=600, target_recall=1, least_gain=0
    )
    result_df = embedding_components(
        with_conflicting_columns(bench.table(EMBEDDINGS_SCHEMA, rows)), settings
    )
    assert_rows_equal(result_df, reference_embedding_dedup(rows), *OUTPUT_COLUMNS)


def test_nn_descent_warns_on_low_recall_and_recovers_from_weak_initialization(bench):
    rng = np.random.default_rng(2)
    vectors = [
        vector
        for _ in range(30)
        for vector in sample_cluster_vectors(rng, rng.standard_normal(16), 20, 0.15)
    ]
    rows = [(n, list(vector), 0) for n, vector in enumerate(vectors)]
    points_df = bench.table("id bigint, vector array<double>, space bigint", rows)
    weak_init = {"n_trees": 1, "leaf_rows": 4, "n_neighbours": 4}
    with TempWorkspace(bench.spark, "test") as workspace:
        with pytest.warns(UserWarning, match="recall"):
            assert (
                build_neighbour_graph(
                    points_df, NNDescentSettings(**weak_init, max_rounds=1), workspace
                ).recall
                < 0.2
            )
        graph = build_neighbour_graph(
            points_df, NNDescentSettings(**weak_init, least_gain=0.05), workspace
        )
        # The tree leaves alone compare each vector with at most three others per round.
        assert graph.recall >= 0.99 and graph.n_rounds <= 8
        assert graph.edges.filter("cosine >= 0.93").count() >= 0.99 * 600 * 19


def test_invalid_or_incomparable_vectors_have_no_edges(bench):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1e-300, 0.0], 1),
        (1, [1.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 2),
        (7, [1.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1), (6, [1.0, 0.0], 1)]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, 7, *range(100, 112)]]
    assert_rows_equal(
        embedding_components(bench.table(EMBEDDINGS_SCHEMA, rows)),
        expected,
        *OUTPUT_COLUMNS
    )
