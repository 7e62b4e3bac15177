"""Exact top-k search by integer inner product, using a distributed dual cover tree.

The top level of the tree is a set of cells shared by queries and data. Each query first searches
a sample of its own cell to get a lower bound on its k-th score. Cell pairs are then pruned by
comparing their covering-radius score bounds with the query cell's smallest lower bound. The
remaining pairs are split into bounded tiles, where tasks build and traverse the lower levels.

Ties cannot be pruned, so duplicate vectors are capped at the number that could reach the top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import from_matrix, slice_by_size, to_matrix
from ebbline.llm.cover_tree import (
    NO_SCORE,
    Balls,
    DualTreeSearch,
    farthest_first_traversal,
)
from ebbline.llm.grouping import (
    limit_duplicates,
    split_tile,
    split_unique_and_duplicates,
    downsample_by_hash,
    group_into_tiles,
    aggregate_for_skew_join,
)
from ebbline.llm.storage import TempWorkspace, store
from ebbline.operators.ranking import top_n_rows_per_group
from ebbline.session import get_shuffle_partitions

MAX_CELLS = 1024
SAMPLES_PER_CELL = 8
_VALUES_PER_BATCH = 2**21


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to a 64-bit ``floor(scale * x)``; null unless all are finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own: bool = True,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. Ties are broken by the lower id,
    and a query with fewer than ``k`` candidates returns all of them. ``exclude_own`` drops the
    match with the query's own id. Cells come from a bounded sample, which affects only performance.

    Shorter vectors are zero-padded, and scores saturate at 64 bits. Rows with a null id, vector or
    component are dropped. Rows with the same id are deduplicated, keeping the vector that sorts
    last. Other columns are ignored, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Fetch one extra match when excluding self-matches, since one may occupy a top-k slot.
    search_k = k + exclude_own

    def search(cell_queries: DataFrame, candidates: DataFrame) -> DataFrame:
        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(*split_tile(tile), search_k)

        matches = group_into_tiles(
            cell_queries, candidates.select("cell", "id", "vector"), "cell", tile_rows
        )
        matches = matches.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint"
        )
        if exclude_own:
            matches = matches.filter("query_id != vec_id")
        top_matches = top_n_rows_per_group(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_matches.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    with TempWorkspace(data.sparkSession, "top-k") as workspace:
        rows = workspace.store(
            _prepare_vectors(queries, is_query=True).union(
                _prepare_vectors(data, is_query=False)
            )
        )
        n_rows, n_dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        pad_length = (n_dimensions or 1) - F.size("vector")
        rows = rows.withColumn(
            "vector", F.concat("vector", F.array_repeat(F.lit(0), pad_length))
        )
        centres = _choose_centres(rows, n_rows)
        capped_data = limit_duplicates(rows.filter("NOT is_query"), "vector", search_k)
        assigned = workspace.store(
            _place(rows.filter("is_query").union(capped_data), centres)
        )
        query_df = assigned.filter("is_query").withColumn("floor", F.lit(NO_SCORE))
        data_df = assigned.filter("NOT is_query")

        with_cell_sizes = data_df.join(
            aggregate_for_skew_join(data_df, ["cell"], n_rows=F.count("*")), "cell"
        )
        cell_samples = workspace.store(
            downsample_by_hash(with_cell_sizes, "id", F.col("n_rows"), tile_rows // 2)
        )
        lower_bounds = search(query_df, cell_samples).filter(F.col("rank") == k)
        lower_bounds = lower_bounds.select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        query_df = query_df.drop("floor").join(lower_bounds, "id", "left")
        query_df = workspace.store(
            query_df.withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
        )
        return store(
            search(_route_queries_to_cells(query_df, data_df, centres), data_df),
            "top-k",
        )


def _prepare_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
    )
    rows = rows.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    unique, duplicates = split_unique_and_duplicates(rows, "id")
    deduplicated = unique.union(duplicates.groupBy("id").agg(F.max("vector")))
    return deduplicated.withColumn("is_query", F.lit(is_query))


def _choose_centres(rows: DataFrame, n_rows: int) -> np.ndarray:
    """Pick well-separated centres from at most ``MAX_CELLS * SAMPLES_PER_CELL`` sampled rows."""
    if not n_rows:
        return np.zeros((1, 1))
    n_cells = min(MAX_CELLS, math.ceil(math.sqrt(n_rows) / 4))
    n_samples = n_cells * SAMPLES_PER_CELL
    sample = (
        downsample_by_hash(rows, "id", n_rows, n_samples)
        .orderBy("draw")
        .limit(n_samples)
    )
    points = to_matrix(sample.toArrow()["vector"]).astype(np.float64)
    return points[farthest_first_traversal(points, n_cells)[0]]


def _place(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each row's nearest ``cell``, its ``distance`` from the centre and its ``norm``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.full(len(batch), max(centres.shape)), _VALUES_PER_BATCH
            ):
                points = to_matrix(batch["vector"][row_slice]).astype(np.float64)
                cells = np.argmin(
                    (centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1
                )
                yield pa.record_batch(
                    {
                        **dict(zip(batch.column_names, batch[row_slice].columns)),
                        "cell": cells,
                        "distance": np.linalg.norm(points - centres[cells], axis=1),
                        "norm": np.linalg.norm(points, axis=1),
                    }
                )

    added_fields = "cell bigint, distance double, norm double"
    return rows.mapInArrow(
        assign_cells,
        f"id bigint, vector array<bigint>, is_query boolean, {added_fields}",
    )


def _compute_cell_bounding_balls(
    rows: DataFrame, centres: np.ndarray, *extra_aggs: Column
) -> tuple[pa.Table, Balls]:
    """Collect per-cell statistics (at most ``MAX_CELLS`` rows) and each cell's bounding ball."""
    bound_aggs = [F.max("distance").alias("radius"), F.max("norm").alias("norm")]
    cell_stats = rows.groupBy("cell").agg(*bound_aggs, *extra_aggs).toArrow()
    cell_centres = centres[cell_stats["cell"].to_numpy()]
    return cell_stats, Balls(
        cell_centres, cell_stats["radius"].to_numpy(), cell_stats["norm"].to_numpy()
    )


def _route_queries_to_cells(
    query_df: DataFrame, data_df: DataFrame, centres: np.ndarray
) -> DataFrame:
    """Replicate each query to every data cell that survives cell-level and query-level pruning."""
    data_cells, data_balls = _compute_cell_bounding_balls(data_df, centres)
    query_cells, query_balls = _compute_cell_bounding_balls(
        query_df, centres, F.min("floor").alias("worst")
    )
    cell_pair_mask = np.zeros((len(centres), len(data_cells)), bool)
    cell_pair_mask[query_cells["cell"].to_numpy()] = (
        query_balls.score_bounds(data_balls) >= query_cells["worst"].to_numpy()[:, None]
    )
    cell_ids = data_cells["cell"].to_numpy()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.full(len(batch), centres.size), _VALUES_PER_BATCH
            ):
                chunk = batch[row_slice]
                vectors = to_matrix(batch["vector"][row_slice])
                points = Balls(
                    vectors.astype(float),
                    np.zeros(len(chunk)),
                    chunk["norm"].to_numpy(),
                )
                query_mask = (
                    points.score_bounds(data_balls)
                    >= chunk["floor"].to_numpy()[:, None]
                )
                row_indices, cell_indices = np.nonzero(
                    cell_pair_mask[chunk["cell"].to_numpy()] & query_mask
                )
                yield pa.record_batch(
                    {
                        "cell": cell_ids[cell_indices],
                        "id": chunk["id"].take(row_indices),
                        "vector": from_matrix(vectors[row_indices]),
                        "floor": chunk["floor"].take(row_indices),
                    }
                )

    repartitioned = query_df.repartition(
        get_shuffle_partitions(query_df.sparkSession), "id"
    )
    return repartitioned.mapInArrow(
        route, "cell bigint, id bigint, vector array<bigint>, floor bigint"
    )


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    scores = ids = np.zeros((0, k), np.int64)
    if len(queries) and len(data):
        search = DualTreeSearch(
            to_matrix(queries["vector"]),
            queries["floor"].to_numpy(),
            to_matrix(data["vector"]),
            data["id"].to_numpy(),
            k,
        )
        scores, ids = search.scores, search.ids
    match_indices = np.nonzero(scores != NO_SCORE)
    query_ids = queries["id"].to_numpy()[match_indices[0]]
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": ids[match_indices],
            "score": scores[match_indices],
        }
    )
