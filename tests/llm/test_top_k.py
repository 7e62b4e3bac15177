import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm import queries
from ebbline.llm.cover_tree import MAX_SCORE, NO_SCORE, CoverTree, DualTreeSearch
from ebbline.llm.grouping import limit_duplicates
from ebbline.llm.top_k import quantize, top_inner_products
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_rows_equal, to_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def clustered(seed, n_rows, n_dimensions=8):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).integers(-200, 200, (12, n_dimensions))
    return centres[rng.integers(0, 12, n_rows)] + rng.integers(
        -4, 5, (n_rows, n_dimensions)
    )


def reference_score(query, vector):
    return max(-MAX_SCORE, min(sum(a * b for a, b in zip(query, vector)), MAX_SCORE))


def reference_top_k(query_rows, data, k, exclude_own=True):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in query_rows
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-reference_score(query, vector), vec_id)
                for vec_id, vector in data
                if not (exclude_own and vec_id == query_id)
            )[:k],
            1,
        )
    ]


def test_each_node_covers_its_points_and_shares_centre_with_first_child():
    points = clustered(1, 500)
    tree = CoverTree(points, leaf_size=4)
    assert sorted(tree.order) == list(range(500))
    for span, children, centre, radius, _ in zip(
        tree.spans, tree.children, *tree.balls
    ):
        assert np.linalg.norm(points[tree.order[span]] - centre, axis=1).max() <= radius
        assert np.array_equal(tree.balls.centres[children][0], centre)
        assert (
            sum(child.stop - child.start for child in tree.spans[children])
            == span.stop - span.start
        )


@pytest.mark.parametrize("kind", ["clustered", "tied", "huge"])
def test_dual_tree_search_matches_brute_force(kind):
    rng = np.random.default_rng(2)
    points = {
        "clustered": clustered(1, 2_200),
        "tied": rng.integers(-1, 2, (2_200, 3)),
        "huge": 2**29 + rng.integers(-9, 9, (2_200, 4)),
    }[kind]
    query_vectors = points[:200]
    data = points[200:]
    ids = rng.permutation(2_000)
    search = DualTreeSearch(
        query_vectors, np.full(200, NO_SCORE), data, ids, k=5, leaf_size=16
    )
    scores = query_vectors @ data.T
    top_indices = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :5]
    assert np.array_equal(search.ids, ids[top_indices])
    assert np.array_equal(
        search.scores, np.take_along_axis(scores, top_indices, axis=1)
    )
    assert kind != "clustered" or search.n_products < 0.3 * scores.size


def test_tiled_search_handles_hot_vector_and_breaks_ties_by_lowest_id(bench):
    vectors = clustered(3, 600).tolist()
    data = list(zip(range(900, 0, -1), vectors + [vectors[0]] * 300))
    df = with_conflicting_columns(bench.table(VECTORS_SCHEMA, data))
    result_df = top_inner_products(df.filter("vec_id % 3 = 0"), df, k=4, tile_rows=64)
    assert_rows_equal(
        result_df, reference_top_k([row for row in data if row[0] % 3 == 0], data, 4)
    )


def test_limit_duplicates_keeps_lowest_ids_per_vector(bench):
    # Hashing skips nulls, so [1, None, 2] collides with [1, 2] without being a duplicate of it.
    other_rows = [(500, [1, None, 2]), (501, [2, 1]), (502, [2, 1]), (503, [7])]
    duplicates = [(n, [1, 2]) for n in range(400, 0, -1)]
    df = bench.table(
        "id bigint, vector array<bigint>", duplicates + other_rows
    ).repartition(4)
    assert_rows_equal(limit_duplicates(df, "vector", 3), duplicates[-3:] + other_rows)


def test_query_among_retained_duplicates_still_gets_k_neighbours(
    bench, nothing_is_small
):
    data = [(n, [3, 4]) for n in range(40)] + [
        (40, [3, 4, 0]),
        (41, [1, 1]),
        (42, [-3, 4]),
    ]
    df = bench.table(VECTORS_SCHEMA, data)
    assert_rows_equal(top_inner_products(df, df, k=3), reference_top_k(data, data, 3))


def test_top_k_handles_edge_case_vectors(bench):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0]), (5, [-1, 9])]
    valid_rows += [(8, [2**55 + 1, 1]), (9, [-(2**62), 0])]
    dropped_rows = [
        (5, [-2, 0]),
        (1, [1, 2]),
        (None, [7, 7]),
        (6, None),
        (7, [1, None]),
    ]
    df = bench.table(VECTORS_SCHEMA, valid_rows + dropped_rows)
    result_df = top_inner_products(df, df, k=9, exclude_own=False)
    assert_rows_equal(
        result_df, reference_top_k(valid_rows, valid_rows, 9, exclude_own=False)
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(bench):
    vectors = [[-0.001, 0.5], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = bench.table("v array<float>", [[vector] for vector in vectors])
    quantized_df = df.select(quantize(F.col("v")))
    assert_rows_equal(quantized_df, [[[-1, 128]], [[]], *[[None]] * 4, [[2**63 - 1]]])


def test_best_matches_query_matches_reference_sql(spark, sample_dir):
    result = queries.best_matches(spark, str(sample_dir)).toArrow()
    expected = run_corpus_sql(queries.BEST_MATCHES_SQL, sample_dir)
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, to_sorted_rows(expected))
