"""Approximate event traffic statistics, each computed in one pass with fixed-size sketches.

Aggregations with few groups first merge the per-task sketches by bucket (the ``lane`` column), so
that no single task has to merge a sketch from every task in the cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.time import HOUR_MS, MINUTE_MS, window_start
from ebbline.jobs.events import WINDOW_MS
from ebbline.operators.routing import connect

# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_REGISTER_BITS = 14
# Tracking this many keys keeps the error of every count below 0.1% of all records.
MAX_TRACKED_KEYS = 3_000
N_SKETCH_BUCKETS = 256


def _with_sketch_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % N_SKETCH_BUCKETS)


def estimate_lag_quantiles(
    events: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the lag between event time and arrival time for each source."""
    lag = F.col("arrival_ms") - F.col("event_ms")
    bucket_sketches = (
        _with_sketch_bucket(events.filter(F.col("event_ms").isNotNull()))
        .groupBy("source_no", "lane")
        .agg(F.kll_sketch_agg_bigint(lag, QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    source_sketches = bucket_sketches.groupBy("source_no").agg(
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percents])
    )
    return source_sketches.select(
        "source_no",
        F.kll_sketch_get_n_bigint("sketch").alias("n_records"),
        F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles)).alias(
            "pct", "lag_ms"
        ),
    ).select("source_no", "pct", "n_records", "lag_ms")


def estimate_active_keys(
    events: DataFrame, sizes_ms: Sequence[int] = (WINDOW_MS, MINUTE_MS, HOUR_MS)
) -> DataFrame:
    """Estimate key cardinality per event-time window of each size, for sizing keyed state.

    Sketches are built once at the finest granularity, then unioned into the larger windows.
    """
    # Hash the keys first, because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("event_key"), DISTINCT_REGISTER_BITS)
    base_sketches = (
        events.filter(F.isnotnull("event_key") & F.isnotnull("event_ms"))
        .groupBy(window_start(F.col("event_ms"), math.gcd(*sizes_ms)).alias("start"))
        .agg(F.count("*").alias("n_records"), sketch.alias("sketch"))
    )
    return (
        base_sketches.withColumn(
            "size_ms", F.explode(F.lit(list(sizes_ms)).cast("array<bigint>"))
        )
        .groupBy(
            "size_ms",
            window_start(F.col("start"), F.col("size_ms")).alias("window_start"),
        )
        .agg(
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_keys"),
        )
    )


def estimate_hot_keys(
    left: DataFrame, right: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find keys that make up at least ``share`` of either join input, with approximate counts.

    The reporting threshold is 75% of ``share``, so that sketch error causes no false negatives.
    """
    min_share = 0.75 * share
    top_k = math.ceil(2 / min_share)
    max_tracked = max(MAX_TRACKED_KEYS, 10 * top_k)
    keys = connect({"left": (left, ["event_key"]), "right": (right, ["event_key"])})
    bucket_sketches = (
        _with_sketch_bucket(keys.filter(F.col("event_key").isNotNull()))
        .groupBy("side", "lane")
        .agg(
            F.count("*").alias("n_total"),
            F.expr(f"approx_top_k_accumulate(event_key, {max_tracked})").alias(
                "sketch"
            ),
        )
    )
    side_sketches = bucket_sketches.groupBy("side").agg(
        F.sum("n_total").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    frequent_keys = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        side_sketches.select(
            "side", "n_total", frequent_keys.alias("event_key", "n_estimate")
        )
        .filter(F.col("n_estimate") >= F.col("n_total") * min_share)
        .select("side", "event_key", "n_total", "n_estimate")
    )
