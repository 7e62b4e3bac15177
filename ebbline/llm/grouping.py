"""Skew-tolerant joins, aggregations and grouping that keep task size bounded for hot keys."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbline.operators.joins import broadcast_if_small
from ebbline.operators.ranking import top_n_rows_per_group
from ebbline.session import get_shuffle_partitions

# If any row is replicated to more tiles than this, repartition before exploding to spread the load.
MOST_COPIES_IN_PLACE = 16


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per key so that the result can be joined back on a skewed key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle. A
    plain aggregate would already be partitioned by the keys, so this one groups by their struct.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return (
        df.groupBy(F.struct(*keys).alias("_keys"))
        .agg(*agg_exprs)
        .select("_keys.*", *aggregations)
    )


def split_unique_and_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique ``key`` and rows with a duplicate one. Nulls compare equal."""
    counts = df.groupBy(F.col(key).alias("_repeated")).count()
    duplicate_keys = counts.filter(F.col("count") > 1).select("_repeated")
    if duplicate_keys.isEmpty():
        return df, df.limit(0)
    duplicate_keys = broadcast_if_small(duplicate_keys)
    condition = df[key].eqNullSafe(duplicate_keys["_repeated"])
    return df.join(duplicate_keys, condition, "anti"), df.join(
        duplicate_keys, condition, "semi"
    )


def limit_duplicates(df: DataFrame, column: str, n_copies: int) -> DataFrame:
    """Keep the ``n_copies`` rows with the lowest ``id`` for each value of ``column``.

    Only rows with a duplicate hash are ranked, and each task shuffles only its top rows per value.
    """
    unique_df, duplicates_df = split_unique_and_duplicates(
        df.withColumn("_digest", F.xxhash64(column)), "_digest"
    )
    top_rows = top_n_rows_per_group(
        duplicates_df, ["_digest", column], ["id"], n_copies
    )
    return unique_df.select(df.columns).union(top_rows.select(df.columns))


def downsample_by_hash(
    df: DataFrame, key: str, n_rows: int | Column, sample_size: int
) -> DataFrame:
    """Sample slightly more than ``sample_size`` of ``n_rows`` rows, by lowest key hash (``draw``).

    A plain sort and limit would make every task send that many rows to a single partition.
    """
    hashed_df = df.withColumn("draw", F.pmod(F.xxhash64(key), 2**52) / 2**52)
    return hashed_df.filter(F.col("draw") * n_rows < 1.1 * sample_size + 100)


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of ``df``, pre-aggregating each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def group_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    limit: int,
    weight_col: str | None = None,
) -> GroupedData:
    """Group rows into tiles so that each left-right pair with the same ``key`` occurs exactly once.

    Each side of a key is hashed on ``id`` into buckets of about ``limit`` rows, or of that total
    weight if ``weight_col`` is given. Every pair of a left and a right bucket forms a tile. Use
    ``split_tile`` to separate the two sides again. The inputs are scanned several times.
    """
    combined_df = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    is_left = F.col("is_left")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    bucket_counts = aggregate_for_skew_join(
        combined_df,
        [key],
        _left_lanes=F.ceil(F.sum(F.when(is_left, weight)) / limit),
        _right_lanes=F.ceil(F.sum(F.when(~is_left, weight)) / limit),
    )
    tiled_df = combined_df.join(bucket_counts.dropna(), key)
    if not bucket_counts.filter(
        F.greatest("_left_lanes", "_right_lanes") > MOST_COPIES_IN_PLACE
    ).isEmpty():
        tiled_df = tiled_df.repartition(
            get_shuffle_partitions(combined_df.sparkSession), key, "id"
        )
    for side, is_on_side in (("_left", is_left), ("_right", ~is_left)):
        n_buckets = F.col(f"{side}_lanes")
        hash_bucket = F.array(F.pmod(F.xxhash64("id", key), n_buckets))
        buckets = F.when(is_on_side, hash_bucket).otherwise(
            F.sequence(F.lit(0), n_buckets - 1)
        )
        tiled_df = tiled_df.withColumn(f"{side}_lane", F.explode(buckets)).drop(
            f"{side}_lanes"
        )
    # Repartition explicitly, or all tiles of a key would stay in the task that ran the join.
    tile_keys = [key, "_left_lane", "_right_lane"]
    return tiled_df.repartition(*tile_keys).groupBy(*tile_keys)


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its left and right rows. Hash bucketing may leave either side empty."""
    is_left = tile["is_left"].to_numpy()
    return tile.filter(is_left), tile.filter(~is_left)
