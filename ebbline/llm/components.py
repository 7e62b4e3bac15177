"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.grouping import aggregate_for_skew_join
from ebbline.llm.storage import TempWorkspace

EDGE_SCHEMA = "id bigint, parent bigint"
EDGES_PER_TASK = 500_000


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node ``0..n_nodes - 1`` of an in-memory graph with its lowest reachable node."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents


def build_star_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a spanning forest that connects each id directly to its component's lowest id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = ids[local_connected_components(len(ids), *np.split(endpoints, 2))]
    return pa.table({"id": ids, "parent": parents}).filter(ids != parents)


def connected_components(
    edges: DataFrame, workspace: TempWorkspace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``id`` with its ``component_id`` (the lowest reachable id), omitting roots.

    ``edges`` has two id columns and is treated as undirected. The number of iterations is
    logarithmic in component size. Edges of high-degree nodes are combined before every shuffle.
    """
    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("parent")
    )
    while True:
        edges = workspace.store(_contract_edges(workspace.store(edges), links_per_task))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges = _small_star(_large_star(edges))


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Replace each bounded chunk of edges with its star forest, which saves most iterations."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from build_star_forest(
                *[ids.to_numpy() for ids in chunk.columns]
            ).to_batches()

    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    return edges.coalesce(n_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every id with a parent appears in exactly one edge."""
    nodes = edges.select(
        F.posexplode(F.array("parent", "id")).alias("is_child", "node")
    )
    stats = nodes.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return stats.filter("is_child = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's lowest parent, if there is one."""
    grandparents = aggregate_for_skew_join(
        edges, ["id"], lowest=F.min("parent")
    ).withColumnRenamed("id", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "id", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each id and all its other parents to its lowest parent."""
    min_parents = aggregate_for_skew_join(edges, ["id"], lowest=F.min("parent"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("id")).otherwise(
        F.col("parent")
    )
    rewired = edges.join(min_parents, "id").select(
        child.alias("id"), F.col("lowest").alias("parent")
    )
    return rewired.distinct()
