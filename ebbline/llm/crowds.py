"""Exact similarity matching for vectors with more matches than a neighbour list can hold.

A dense cluster (the ``crowd`` column) is a connected set of such vectors. Its core is the vectors
within half the threshold angle of the centroid. By the triangle inequality these all match each
other, so they are counted without pairwise comparison. The remaining vectors form the periphery.
Each core and periphery has a bounding ball, and the vectors of two balls are compared, in tiles,
only if the balls are close enough to contain a match.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.cosines import TILE_ROWS, count_similar_neighbours, normalize_vectors
from ebbline.llm.grouping import split_tile, group_into_tiles
from ebbline.llm.storage import TempWorkspace

_ANGLE_TOLERANCE = 1e-6


def link_dense_clusters(
    members: DataFrame, threshold: float, workspace: TempWorkspace
) -> DataFrame:
    """Find all matches among ``members``, in the output format of ``count_similar_neighbours``.

    ``members`` has the columns ``id``, ``space``, ``vector``, ``weight`` and ``crowd`` (the
    cluster id).
    """
    max_angle = math.acos(threshold)
    centroids = workspace.store(_compute_centroids(members))
    products = F.zip_with(
        _normalize_vector(F.col("vector")), "centre", lambda x, y: x * y
    )
    angle = F.acos(F.greatest(F.least(_array_sum(products), F.lit(1.0)), F.lit(-1.0)))
    is_core = F.col("angle") <= max_angle / 2 - _ANGLE_TOLERANCE
    points = members.join(centroids, "crowd").withColumn("angle", angle).drop("centre")
    points = workspace.store(
        points.withColumn("ball", F.struct("crowd", is_core.alias("is_core")))
    )
    balls = points.groupBy("space", "crowd", "ball").agg(
        F.max("angle").alias("radius"),
        F.sum("weight").alias("total"),
        F.min("id").alias("id"),
    )
    balls = workspace.store(balls.join(centroids, "crowd"))

    def find_candidate_pairs(tile: pa.Table) -> pa.Table:
        lhs, rhs = split_tile(tile)
        margin = (
            lhs["radius"].to_numpy()[:, None] + rhs["radius"].to_numpy() + max_angle
        )
        if margin.size:
            cosines = (
                normalize_vectors(lhs["centre"]) @ normalize_vectors(rhs["centre"]).T
            )
            margin -= np.arccos(cosines.clip(-1, 1))
        rows, columns = np.nonzero(margin >= -_ANGLE_TOLERANCE)
        return pa.table(
            {"host": lhs["ball"].take(rows), "ball": rhs["ball"].take(columns)}
        )

    ball_type = "struct<crowd: bigint, is_core: boolean>"
    ball_pairs = group_into_tiles(balls, balls, "space", TILE_ROWS)
    ball_pairs = ball_pairs.applyInArrow(
        find_candidate_pairs, f"host {ball_type}, ball {ball_type}"
    )
    ball_pairs = workspace.store(ball_pairs.filter("host != ball OR NOT ball.is_core"))
    queries = points.withColumnRenamed("ball", "host")
    matches = count_similar_neighbours(
        queries, points.join(ball_pairs, "ball"), "host", threshold
    )

    cores = balls.filter("ball.is_core").select(
        "ball", "total", F.col("id").alias("parent")
    )
    n_core_links = (F.col("total") - F.col("weight")).alias("n_links")
    return matches.unionByName(
        points.join(cores, "ball").select("id", n_core_links, "parent")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_vector(vector: Column) -> Column:
    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.zip_with(
        vector, F.array_repeat(norm, F.size(vector)), lambda x, divisor: x / divisor
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each cluster's mean direction as a unit vector.

    Any direction gives correct results, so an arbitrary one is used if the members cancel out.
    """
    components = members.select(
        "crowd", F.posexplode(_normalize_vector(F.col("vector")))
    )
    means = components.groupBy("crowd", "pos").agg(F.avg("col").alias("mean"))
    mean = F.array_sort(F.collect_list(F.struct("pos", "mean")))["mean"]
    centroid = F.transform(
        mean, lambda x: F.coalesce(F.nullif(x, F.lit(0.0)), F.lit(1e-12))
    )
    centroids = means.groupBy("crowd").agg(centroid.alias("centre"))
    return centroids.withColumn("centre", _normalize_vector(F.col("centre")))
