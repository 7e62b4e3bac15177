"""Per-record watermark computation, for tracing and for tuning the watermark delay.

Records are range-partitioned into blocks by arrival order and the blocks are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.arrivals import (
    ARRIVAL_ORDER,
    MERGED_ORDER,
    interleave_inputs,
    compute_arrival_stats,
    position_column,
)
from ebbline.operators.blocks import BLOCK_COLUMN, RangeBlocks, sample_blocks
from ebbline.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    compute_block_offsets,
    with_running,
)


def with_max_event_time(
    events_df: DataFrame, blocks: RangeBlocks, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``newest_ms``, the maximum event time seen before each record, floored at 0."""
    max_event_time = RunningAggregate(F.max, F.col("event_ms"), inclusive=False)
    running_df = with_running(
        events_df, ARRIVAL_ORDER, blocks, {"newest_ms": max_event_time}, keys
    )
    return running_df.withColumn("newest_ms", F.greatest("newest_ms", F.lit(0)))


def with_min_input_progress(input_dfs: Sequence[DataFrame]) -> DataFrame:
    """Interleave a small number of inputs and add their event-time progress before each record.

    ``newest_by_input`` holds each input's maximum event time, floored at 0, or null once the input
    is exhausted. ``newest_ms`` is the minimum of those values.
    """
    merged_df = interleave_inputs(input_dfs)
    n_records, _, end_positions = compute_arrival_stats(merged_df, len(input_dfs))
    blocks = sample_blocks(merged_df, MERGED_ORDER, n_rows=n_records)
    temp_cols = [f"_newest_{input_no}" for input_no in range(len(input_dfs))]
    measures = {
        name: RunningAggregate(
            F.max,
            F.when(F.col("input_no") == input_no, F.col("event_ms")),
            inclusive=False,
        )
        for input_no, name in enumerate(temp_cols)
    }
    progress_cols = [
        (
            F.when(
                position_column() <= end_positions[input_no].column(),
                F.greatest(name, F.lit(0)),
            )
            if input_no in end_positions
            else F.lit(None).cast("bigint")
        )
        for input_no, name in enumerate(temp_cols)
    ]
    return (
        with_running(merged_df, MERGED_ORDER, blocks, measures)
        .withColumn("newest_by_input", F.array(*progress_cols))
        .withColumn("newest_ms", F.array_min("newest_by_input"))
        .drop(*temp_cols)
    )


def with_min_source_progress(events_df: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Add ``slowest_ms``, the minimum event-time progress across sources not yet exhausted.

    A source's progress at any point is the ``newest_ms`` of its next record, and it never
    decreases. The minimum across sources therefore equals the minimum over all remaining records,
    which takes a single backward pass regardless of the number of sources.
    """
    max_measures = {
        "newest_ms": RunningAggregate(F.max, F.col("event_ms"), inclusive=False)
    }
    progress = F.greatest("newest_ms", F.lit(0))
    min_measures = {"slowest_ms": RunningAggregate(F.min, progress)}
    bucketed_df = blocks.assign(events_df)
    # Within a block, a source's progress is lowest at the start, so the offsets for both passes
    # can be derived from the block totals and the passes can share one shuffle.
    forward_offsets_df = compute_block_offsets(bucketed_df, max_measures, ["source_no"])
    backward_offsets_df = compute_block_offsets(
        forward_offsets_df, min_measures, descending=True
    )
    combined_df = (
        bucketed_df.withColumn("newest_ms", F.col("event_ms"))
        .unionByName(forward_offsets_df, allowMissingColumns=True)
        .unionByName(backward_offsets_df, allowMissingColumns=True)
    )
    forward_df = with_running_aggregates(
        blocks.spread(combined_df),
        [BLOCK_COLUMN, "source_no"],
        ARRIVAL_ORDER,
        max_measures,
    )
    candidates_df = forward_df.withColumn(
        "slowest_ms", F.nvl2("seq", progress, "slowest_ms")
    )
    backward_df = with_running_aggregates(
        candidates_df, [BLOCK_COLUMN], ARRIVAL_ORDER, min_measures, descending=True
    )
    return backward_df.filter(F.isnotnull("seq")).drop(BLOCK_COLUMN)
