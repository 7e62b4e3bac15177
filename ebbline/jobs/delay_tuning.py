"""Tune window sizes and watermark delays on historical traffic.

Each record has a minimum watermark delay at which it is not late. That delay is computed once and
compared with any number of candidate delays, without rereading or duplicating records.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.time import window_start
from ebbline.jobs.events import (
    WATERMARK_DELAY_MS,
    LEFT,
    RIGHT,
    WINDOW_MS,
    is_complete,
    traced,
    trace_combined_progress,
)
from ebbline.operators.blocks import GridBlocks
from ebbline.operators.joins import lookup_join
from ebbline.operators.running import RunningAggregate, with_running
from ebbline.session import materialize

CANDIDATE_SIZES_MS = (2_000, 5_000, 10_000, 60_000)
CANDIDATE_DELAYS_MS = (0, 1_000, 5_000, 5_100, 10_000, 30_000, 60_000)


def _min_watermark_delay(size_ms: int) -> Column:
    """Return the minimum non-negative delay at which a record is not late, given ``newest_ms``."""
    window_last_ms = window_start(F.col("event_ms"), size_ms) + (size_ms - 1)
    return F.greatest(F.col("newest_ms") - window_last_ms + 1, F.lit(0))


def _bigint_literal(value: int, name: str) -> Column:
    return F.lit(value).cast("bigint").alias(name)


def sweep_window_delays(
    events: DataFrame,
    sizes_ms: Sequence[int] = CANDIDATE_SIZES_MS,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> DataFrame:
    """Count the late records for each combination of window size and watermark delay."""
    min_delay_by_size = {size_ms: _min_watermark_delay(size_ms) for size_ms in sizes_ms}
    metrics = [
        F.struct(
            _bigint_literal(size_ms, "size_ms"),
            _bigint_literal(delay_ms, "delay_ms"),
            F.count("*").alias("n_records"),
            F.count_if(min_delay_by_size[size_ms] > delay_ms).alias("n_late"),
        )
        for size_ms, delay_ms in product(sizes_ms, delays_ms)
    ]
    return (
        traced(events)
        .agg(F.array(*metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("late_share", F.try_divide("n_late", "n_records"))
    )


def sweep_join_delays(
    left: DataFrame,
    right: DataFrame,
    size_ms: int = WINDOW_MS,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> DataFrame:
    """Count the records and joined pairs that the window join would drop at each watermark delay.

    Pair counts are the product of both sides' counts per key and window, so the join itself is
    never materialized.
    """
    min_delay = _min_watermark_delay(size_ms)

    def count_input_records(input_no: int) -> Column:
        is_from_input = F.col("input_no") == input_no
        on_time_counts = [
            F.count_if(is_from_input & (min_delay <= delay_ms))
            for delay_ms in delays_ms
        ]
        return F.struct(
            F.count_if(is_from_input).alias("all"),
            F.array(*on_time_counts).alias("kept"),
        )

    window_counts_df = (
        trace_combined_progress(left, right)
        .groupBy("event_key", window_start(F.col("event_ms"), size_ms))
        .agg(
            count_input_records(LEFT).alias("left"),
            count_input_records(RIGHT).alias("right"),
        )
    )

    def build_delay_metrics(index: int, delay_ms: int) -> Column:
        total_left = F.col("left.all")
        total_right = F.col("right.all")
        on_time_left = F.col("left.kept")[index]
        on_time_right = F.col("right.kept")[index]
        counts = {
            "n_late_left": total_left - on_time_left,
            "n_late_right": total_right - on_time_right,
            "n_pairs": on_time_left * on_time_right,
            "n_lost_pairs": total_left * total_right - on_time_left * on_time_right,
        }
        totals = [
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        ]
        return F.struct(_bigint_literal(delay_ms, "delay_ms"), *totals)

    metrics = F.array(
        *[build_delay_metrics(*indexed_delay) for indexed_delay in enumerate(delays_ms)]
    )
    return window_counts_df.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def find_lossless_delays(
    events: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return each key's late record count at ``delay_ms`` and the minimum delay that drops none."""
    min_delay = _min_watermark_delay(size_ms)
    return (
        traced(events)
        .groupBy("event_key")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(min_delay > delay_ms).alias("n_late"),
            F.max(min_delay).alias("lossless_delay_ms"),
        )
    )


def learn_source_delays(
    events: DataFrame, size_ms: int = WINDOW_MS, loss_percent: int = 1
) -> DataFrame:
    """Fit each source's delay on the first half of the time range and evaluate it on the second.

    The fitted delay is the smallest that drops at most ``loss_percent`` percent of the source's
    training records under its own watermark. It is an exact quantile, computed from a histogram of
    per-record minimum delays.
    """
    valid_df = events.filter(is_complete())
    first_ms, last_ms = valid_df.agg(F.min("arrival_ms"), F.max("arrival_ms")).first()
    is_training = F.col("arrival_ms") <= ((first_ms or 0) + (last_ms or 0)) // 2
    histogram_df = materialize(
        traced(events, ["source_no"])
        .groupBy("source_no", _min_watermark_delay(size_ms).alias("delay_ms"))
        .agg(
            F.count_if(is_training).alias("train"),
            F.count_if(~is_training).alias("test"),
        )
    )
    split_sizes_df = histogram_df.groupBy("source_no").agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test")
    )
    late_counts_df = with_running(
        histogram_df,
        ["delay_ms"],
        GridBlocks("delay_ms", 1),
        {
            f"lost_{split}": RunningAggregate(F.sum, F.col(split), inclusive=False)
            for split in ("train", "test")
        },
        ["source_no"],
        descending=True,
    ).fillna(0, ["lost_train", "lost_test"])
    return (
        lookup_join(
            late_counts_df,
            split_sizes_df.filter(F.col("n_train") > 0),
            ["source_no"],
            "inner",
        )
        .filter(F.col("lost_train") * 100 <= F.col("n_train") * loss_percent)
        .groupBy("source_no", "n_train", "n_test")
        .agg(
            F.min("delay_ms").alias("delay_ms"), F.max("lost_test").alias("n_test_late")
        )
        .select("source_no", "delay_ms", "n_train", "n_test", "n_test_late")
    )
