"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011).

Each round runs a local join for every vector (the hub), comparing its neighbours and reverse
neighbours pairwise. Local joins are batched into blocks of nearby vectors, so a vector is shuffled
once per block that needs it. Blocks are reassigned every round, and the leaves of random projection
trees within each block provide the initial neighbours and help the descent escape local optima.
Recall is measured against exact search.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.arrays import run_offsets, run_start_mask, run_ranks
from ebbline.llm.cosines import count_similar_neighbours, normalize_vectors
from ebbline.llm.grouping import downsample_by_hash, aggregate_for_skew_join
from ebbline.llm.storage import TempWorkspace
from ebbline.operators.ranking import top_n_rows_per_group

_GRAPH_SCHEMA = "id bigint, neighbour bigint, cosine double"
_CODE_BITS = 48
_MAX_PENDING_PAIRS = 2**20


@dataclass(frozen=True)
class NNDescentSettings:
    """NN-descent parameters. A link is a pair with cosine similarity of at least ``threshold``.

    A neighbour list starts with capacity ``n_neighbours``, which doubles whenever the list fills
    with links, up to ``most_neighbours``. Descent stops once recall on about ``n_probes`` sampled
    vectors reaches ``target_recall`` and a round's relative gain in links is at most
    ``least_gain``. The gain uses the logarithm of each list's link count, so that a few dense
    clusters do not mask many missing pairs.
    """

    threshold: float = 0.93
    n_neighbours: int = 8
    most_neighbours: int = 128
    block_rows: int = 4096
    n_trees: int = 6
    leaf_rows: int = 48
    n_probes: int = 2000
    target_recall: float = 0.99
    least_gain: float = 0.001
    max_rounds: int = 20
    seed: int = 0

    def room(self, n_links: Column) -> Column:
        """Return the capacity of a neighbour list that has ``n_links`` links."""
        doublings = F.length(
            F.ltrim(F.bin(F.floor(n_links / self.n_neighbours)), F.lit("0"))
        )
        return F.least(
            self.n_neighbours * F.pow(2, doublings), F.lit(self.most_neighbours)
        )


class NeighbourGraph(NamedTuple):
    """A graph's ``edges`` (``id``, ``neighbour``, ``cosine``) and its estimated ``recall``."""

    edges: DataFrame
    recall: float
    n_rounds: int


def build_neighbour_graph(
    points: DataFrame, settings: NNDescentSettings, workspace: TempWorkspace
) -> NeighbourGraph:
    """Build neighbour lists for materialised rows with a unique ``id``, ``vector`` and ``space``.

    Only vectors in the same space are compared. Recall is estimated on a bounded sample: it is the
    mean fraction of each sampled vector's exact link count, capped at the maximum list size, that
    its list contains. Warns if recall is still below the target after the last round.
    """
    space_sizes = workspace.store(
        points.groupBy("space").agg(F.count("*").alias("space_size"))
    )
    ground_truth = workspace.store(_count_true_neighbours(points, settings))
    self_pairs = points.select(
        F.col("id").alias("hub"), "id", F.lit(True).alias("is_new")
    )
    edges, list_stats, link_score = None, None, 0

    for round_no in range(1, settings.max_rounds + 1):
        if edges is None:
            neighbourhoods = self_pairs
            members = points.withColumn("floor", F.lit(None).cast("double"))
        else:
            neighbourhoods = self_pairs.unionByName(
                _build_neighbourhoods(edges, settings, round_no)
            )
            members = points.join(list_stats, "id", "left")
        blocks = _assign_blocks(
            points.join(space_sizes, "space"), settings, round_no, workspace
        )
        candidates = _local_join(neighbourhoods, blocks, members, settings, round_no)
        edges = workspace.store(_merge(edges, candidates, settings))
        list_stats = workspace.store(_summarize_neighbour_lists(edges, settings))

        probe_recall = F.least(
            F.coalesce("n_links", F.lit(0)) / F.col("n_true"), F.lit(1.0)
        )
        log_links = F.round(1_000 * F.log1p("n_links"))
        metrics = [F.sum(log_links), F.avg(F.when(F.col("n_true") > 0, probe_recall))]
        prev_score, (link_score, recall) = (
            link_score,
            list_stats.join(ground_truth, "id", "full").agg(*metrics).first(),
        )
        link_score = link_score or 0
        recall = 1.0 if recall is None else recall
        has_converged = (
            round_no > 1 and link_score - prev_score <= settings.least_gain * link_score
        )
        if has_converged and recall >= settings.target_recall:
            break
    if recall < settings.target_recall:
        warnings.warn(
            f"the audited recall is only {recall:.3f}; allow more rounds", stacklevel=2
        )
    return NeighbourGraph(edges.drop("is_new"), recall, round_no)


def _count_true_neighbours(points: DataFrame, settings: NNDescentSettings) -> DataFrame:
    """Return ``n_true``, the exact link count capped at the list limit, per probe with links."""
    points = points.withColumn("weight", F.lit(1).cast("bigint"))
    probes = downsample_by_hash(points, "id", points.count(), settings.n_probes)
    counts = count_similar_neighbours(
        probes, points, "space", settings.threshold
    ).filter("n_links > 0")
    n_true = F.least(F.sum("n_links"), F.lit(settings.most_neighbours))
    return counts.groupBy("id").agg(n_true.alias("n_true"))


def _assign_blocks(
    points: DataFrame,
    settings: NNDescentSettings,
    round_no: int,
    workspace: TempWorkspace,
) -> DataFrame:
    """Map each id (``hub``) to a block: a hyperplane LSH bucket (``cell``) and salt (``lane``)."""

    @F.arrow_udf("bigint")
    def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        codes = np.zeros(len(vectors), np.int64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([settings.seed, round_no])
            planes = rng.standard_normal((dim, _CODE_BITS))
            dim_mask = dims == dim
            is_above = normalize_vectors(vectors.filter(dim_mask)) @ planes > 0
            codes[dim_mask] = is_above @ 2 ** np.arange(_CODE_BITS)
        return pa.array(codes)

    n_planes = F.greatest(
        F.ceil(F.log2(F.col("space_size") / settings.block_rows)), F.lit(0)
    )
    code = compute_lsh_codes("vector") % F.pow(2, n_planes).cast("bigint")
    codes_df = workspace.store(points.select("id", "space", code.alias("code")))
    n_salts = F.ceil(F.count("*") / (2 * settings.block_rows))
    buckets = aggregate_for_skew_join(
        codes_df, ["space", "code"], cell=F.min("id"), n_lanes=n_salts
    )
    salt = F.pmod(F.xxhash64("id", F.lit(round_no)), F.col("n_lanes"))
    return codes_df.join(buckets, ["space", "code"]).select(
        F.col("id").alias("hub"), "cell", salt.alias("lane")
    )


def _build_neighbourhoods(
    edges: DataFrame, settings: NNDescentSettings, round_no: int
) -> DataFrame:
    """Pair each ``hub`` with its neighbours and a bounded per-round sample of reverse neighbours."""
    forward = edges.select(
        F.col("id").alias("hub"), F.col("neighbour").alias("id"), "is_new"
    )
    order = [
        F.col("cosine") < settings.threshold,
        F.xxhash64("id", "hub", F.lit(round_no)),
    ]
    reverse = edges.withColumnRenamed("neighbour", "hub")
    reverse = top_n_rows_per_group(reverse, ["hub"], order, settings.n_neighbours)
    return forward.unionByName(reverse.select(forward.columns))


def _local_join(
    neighbourhoods: DataFrame,
    blocks: DataFrame,
    members: DataFrame,
    settings: NNDescentSettings,
    round_no: int,
) -> DataFrame:
    """Return candidate pairs that share a hub or tree leaf and would improve a neighbour list."""

    def join_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        unit_vectors = normalize_vectors(block["vector"])
        memberships = block["roles"].combine_chunks()
        rows = memberships.value_parent_indices().to_numpy()
        hubs, is_new = (
            field.to_numpy(zero_copy_only=False)
            for field in memberships.flatten().flatten()
        )
        order = np.lexsort((~is_new, rows, hubs))
        order = order[run_start_mask(hubs[order], rows[order])]
        rows = rows[order]
        hubs = hubs[order]
        is_new = is_new[order]

        split_indices = run_offsets(hubs)[1:-1]
        rng = np.random.default_rng([settings.seed, round_no, 1])
        leaves = _random_projection_leaves(
            unit_vectors, rows[ids[rows] == hubs], settings, rng
        )
        groups = chain(
            zip(np.split(rows, split_indices), np.split(is_new, split_indices)),
            ((leaf, np.ones(len(leaf), bool)) for leaf in leaves),
        )
        min_cosines = block["floor"].fill_null(-np.inf).to_numpy()
        left, right, cosines = _select_top_pairs(
            groups, unit_vectors, min_cosines, settings
        )
        return pa.table({"id": ids[left], "neighbour": ids[right], "cosine": cosines})

    memberships = F.collect_list(F.struct("hub", "is_new")).alias("roles")
    block_members = (
        neighbourhoods.join(blocks, "hub")
        .groupBy("cell", "lane", "id")
        .agg(memberships)
    )
    block_vectors = block_members.join(members.select("id", "vector", "floor"), "id")
    return block_vectors.groupBy("cell", "lane").applyInArrow(join_block, _GRAPH_SCHEMA)


def _random_projection_leaves(
    unit_vectors: np.ndarray,
    rows: np.ndarray,
    settings: NNDescentSettings,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield the leaves of random projection trees that split ``rows`` at the median."""
    stack = [rows] * (settings.n_trees if len(rows) > settings.leaf_rows else 1)
    while stack:
        node = stack.pop()
        if len(node) <= settings.leaf_rows:
            yield node
        else:
            projections = unit_vectors[node] @ rng.standard_normal(
                unit_vectors.shape[1]
            )
            stack += np.array_split(node[np.argsort(projections)], 2)


def _select_top_pairs(
    groups: Iterator[tuple[np.ndarray, np.ndarray]],
    unit_vectors: np.ndarray,
    min_cosines: np.ndarray,
    settings: NNDescentSettings,
) -> tuple[np.ndarray, ...]:
    """Return each row's top candidates within its groups, skipping pairs where neither is new."""

    def prune_candidates(
        candidates: list[tuple[np.ndarray, ...]],
    ) -> tuple[np.ndarray, ...]:
        left, right, cosines = map(np.concatenate, zip(*candidates))
        unique_indices = np.unique(left * len(unit_vectors) + right, return_index=True)[
            1
        ]
        order = unique_indices[
            np.lexsort((-cosines[unique_indices], left[unique_indices]))
        ]
        is_link = cosines[order] >= settings.threshold
        capacity = np.where(is_link, settings.most_neighbours, settings.n_neighbours)
        top_indices = order[run_ranks(left[order], is_link) < capacity]
        return left[top_indices], right[top_indices], cosines[top_indices]

    candidates, n_pending = [], 0
    for rows, is_new in groups:
        cosines = unit_vectors[rows] @ unit_vectors[rows].T
        is_candidate = (cosines > min_cosines[rows, None]) & (is_new[:, None] | is_new)
        np.fill_diagonal(is_candidate, False)
        left, right = np.nonzero(is_candidate)
        candidates.append((rows[left], rows[right], cosines[left, right]))
        if (n_pending := n_pending + len(left)) > _MAX_PENDING_PAIRS:
            candidates, n_pending = [prune_candidates(candidates)], 0
    return prune_candidates(candidates)


def _merge(
    edges: DataFrame | None, candidates: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Merge candidates into the existing edges, keeping each list's best up to its capacity."""
    all_edges = candidates.withColumn("is_new", F.lit(True))
    if edges is not None:
        all_edges = all_edges.unionByName(edges.withColumn("is_new", F.lit(False)))
    unique_edges = all_edges.groupBy("id", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    order = [F.desc("cosine"), "neighbour"]
    top_edges = top_n_rows_per_group(
        unique_edges, ["id"], order, settings.most_neighbours
    )
    n_links = F.count_if(F.col("cosine") >= settings.threshold).over(
        Window.partitionBy("id")
    )
    within_capacity = F.col("place") <= settings.room(F.col("n_links"))
    return (
        top_edges.withColumn("n_links", n_links)
        .filter(within_capacity)
        .select(unique_edges.columns)
    )


def _summarize_neighbour_lists(
    edges: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return each list's ``n_links`` and, if full, the cosine a candidate must beat (``floor``)."""
    n_links = F.count_if(F.col("cosine") >= settings.threshold)
    min_cosine = F.when(n_links >= settings.most_neighbours, float("inf"))
    min_cosine = min_cosine.when(
        F.count("*") >= settings.room(n_links), F.min("cosine")
    )
    return edges.groupBy("id").agg(n_links.alias("n_links"), min_cosine.alias("floor"))
