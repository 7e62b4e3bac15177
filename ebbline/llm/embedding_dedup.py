"""Near-duplicate embedding detection via connected components of a thresholded NN-descent graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.components import connected_components
from ebbline.llm.crowds import link_dense_clusters
from ebbline.llm.grouping import split_unique_and_duplicates, aggregate_for_skew_join
from ebbline.llm.nn_descent import NNDescentSettings, build_neighbour_graph
from ebbline.llm.storage import TempWorkspace, store


def embedding_components(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and the run's
    ``audited_recall``.

    Two rows with the same ``label`` are linked if the search finds that their ``embedding`` cosine
    similarity, in double precision, is at least the threshold. Pairs below it are never linked.
    ``component_id`` is the lowest id in the component, and that row is the one kept.

    Identical vectors are deduplicated before NN-descent but still count individually. Vectors that
    saturate the longest neighbour list, and their neighbours, are matched with each other exactly,
    so the list length does not cap any count.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different sizes are never linked. Rows with a null id
    are dropped, and for duplicate ids the row whose label and vector sort last is used. Other
    columns are ignored, and an empty input gives an empty result.
    """
    with TempWorkspace(embeddings.sparkSession, "embedding-dedup") as workspace:
        rows = workspace.store(_with_fingerprint(_deduplicate_by_id(embeddings)))
        points = workspace.store(_deduplicate_vectors(rows))
        graph = build_neighbour_graph(points.drop("fingerprint"), settings, workspace)
        degrees, components = _compute_degrees_and_components(
            points, graph.edges, settings, workspace
        )

        n_links = F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))
        point_stats = points.join(degrees, "id", "left").join(components, "id", "left")
        point_stats = point_stats.select(
            "fingerprint",
            n_links.alias("n_links"),
            F.coalesce("component_id", "id").alias("root"),
        )
        valid_rows = rows.filter("fingerprint IS NOT NULL").join(
            point_stats, "fingerprint"
        )
        invalid_rows = rows.filter("fingerprint IS NULL").select("id", F.lit(0), "id")
        result = valid_rows.select("id", "n_links", "root").union(invalid_rows)
        result = result.toDF("vec_id", "n_links", "component_id").withColumns(
            {
                "kept": F.expr("vec_id = component_id"),
                "audited_recall": F.lit(graph.recall),
            }
        )
        return store(result, "embedding-components")


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    content = F.struct("label", F.col("embedding").alias("vector")).alias("content")
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("id"), content)
    unique, duplicates = split_unique_and_duplicates(rows.dropna(subset="id"), "id")
    return unique.union(duplicates.groupBy("id").agg(F.max("content"))).select(
        "id", "content.*"
    )


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` hash of label and vector, or null if either is invalid."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    hashes = [
        F.xxhash64(F.lit(salt), "label", "vector").alias(salt)
        for salt in ("high", "low")
    ]
    return rows.withColumn("fingerprint", F.when(is_valid, F.struct(*hashes)))


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Keep the lowest-id row per fingerprint, with the fingerprint's row count as ``weight``."""
    valid_rows = rows.filter("fingerprint IS NOT NULL").withColumn(
        "size", F.size("vector")
    )
    weight = F.count("*").alias("weight")
    canonical = valid_rows.groupBy("fingerprint").agg(F.min("id").alias("id"), weight)
    spaces = aggregate_for_skew_join(valid_rows, ["label", "size"], space=F.min("id"))
    points = valid_rows.join(spaces, ["label", "size"]).join(
        canonical.drop("fingerprint"), "id"
    )
    return points.select("id", "space", "vector", "weight", "fingerprint")


def _compute_degrees_and_components(
    points: DataFrame,
    edges: DataFrame,
    settings: NNDescentSettings,
    workspace: TempWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Return each point's total neighbour weight as ``n_links``, and the connected components."""
    matches = edges.filter(F.col("cosine") >= settings.threshold).select(
        "id", "neighbour"
    )
    components = connected_components(matches, workspace)
    saturated = (
        matches.groupBy("id").count().filter(F.col("count") >= settings.most_neighbours)
    )
    adjacent = matches.join(
        saturated.select(F.col("id").alias("neighbour")), "neighbour", "semi"
    )
    dense_ids = saturated.select("id").union(adjacent.select("id")).distinct()
    dense_ids = workspace.store(dense_ids.withColumn("is_crowded", F.lit(True)))

    nodes = workspace.store(
        points.select("id", "weight").join(dense_ids, "id", "left").fillna(False)
    )
    links = matches.union(matches.select("neighbour", "id")).distinct()
    links = links.join(nodes.drop("weight"), "id")
    links = links.join(nodes.toDF("neighbour", "n_links", "meets_crowded"), "neighbour")
    degrees = links.filter("NOT (is_crowded AND meets_crowded)").select("id", "n_links")
    if not dense_ids.isEmpty():
        dense_points = points.join(dense_ids, "id").join(components, "id", "left")
        cluster_id = F.coalesce("component_id", "id").alias("crowd")
        dense_points = workspace.store(
            dense_points.select("id", "space", "vector", "weight", cluster_id)
        )
        exact_links = workspace.store(
            link_dense_clusters(dense_points, settings.threshold, workspace)
        )
        components = connected_components(
            components.union(exact_links.select("id", "parent")), workspace
        )
        degrees = degrees.union(exact_links.select("id", "n_links"))
    return degrees.groupBy("id").agg(F.sum("n_links").alias("n_links")), components
