"""Exact cosine similarity between bounded blocks of vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.llm.arrays import to_matrix
from ebbline.llm.components import local_connected_components
from ebbline.llm.grouping import split_tile, group_into_tiles

TILE_ROWS = 1024


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be finite, non-zero and of equal size."""
    matrix = to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def count_similar_neighbours(
    left: DataFrame, right: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Compare each left ``vector`` with all right vectors sharing its ``key``, emitting no pairs.

    Each tile yields one row per ``id`` with a match (cosine similarity of at least ``threshold``).
    For a left id, ``n_links`` is the total ``weight`` of its matches, excluding itself. ``parent``
    is an id in the same component, chosen so that the ``(id, parent)`` edges give the same
    connected components as the full set of matches.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        lhs, rhs = split_tile(tile)
        ids = np.concatenate([lhs["id"].to_numpy(), rhs["id"].to_numpy()])
        is_match = ids[: len(lhs), None] != ids[len(lhs) :]
        if is_match.size:
            is_match &= (
                normalize_vectors(lhs["vector"]) @ normalize_vectors(rhs["vector"]).T
                >= threshold
            )
        rows, columns = np.nonzero(is_match)
        parents = ids[local_connected_components(len(ids), rows, len(lhs) + columns)]
        n_links = np.pad(is_match @ rhs["weight"].to_numpy(), (0, len(rhs)))
        has_match = np.concatenate([is_match.any(axis=1), is_match.any(axis=0)])
        return pa.table({"id": ids, "n_links": n_links, "parent": parents}).filter(
            has_match
        )

    columns = [key, "id", "vector", "weight"]
    tiles = group_into_tiles(
        left.select(columns), right.select(columns), key, TILE_ROWS
    )
    return tiles.applyInArrow(compare_tile, "id bigint, n_links bigint, parent bigint")
