"""Distributed running sums, maxima and minima over a global ordering.

A window function sends each key, or the whole table if there are no keys, to a single task. This
module range-partitions the rows into blocks instead. It aggregates each block, runs a prefix scan
over the small set of block totals, and then processes the blocks in parallel, each starting from
the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.operators.blocks import BLOCK_COLUMN, RangeBlocks


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.max`` or ``F.min`` that includes or excludes the current row."""

    combine: Callable[[Column], Column]
    value: Column
    inclusive: bool = True


RunningAggregates = Mapping[str, RunningAggregate]


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    sort_fn = F.desc_nulls_first if descending else F.asc_nulls_first
    return Window.partitionBy(*partition_cols).orderBy(*map(sort_fn, order))


def compute_block_offsets(
    rows: DataFrame,
    measures: RunningAggregates,
    keys: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """For each key and block in ``rows``, aggregate each measure over the key's preceding blocks."""
    block_totals_df = rows.groupBy(*keys, BLOCK_COLUMN).agg(
        *[
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    preceding_window = _build_window_spec(keys, [BLOCK_COLUMN], descending).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return block_totals_df.withColumns(
        {
            name: measure.combine(F.col(name)).over(preceding_window)
            for name, measure in measures.items()
        }
    )


def with_running_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    measures: RunningAggregates,
    descending: bool = False,
) -> DataFrame:
    """Replace each column named in ``measures`` with its running aggregate per window partition.

    Rows with null sort keys, such as those from ``compute_block_offsets``, sort first in their
    partition.
    """
    window_spec = _build_window_spec(partition_cols, order, descending)
    return rows.withColumns(
        {
            name: measure.combine(F.col(name)).over(
                window_spec.rowsBetween(
                    Window.unboundedPreceding, 0 if measure.inclusive else -1
                )
            )
            for name, measure in measures.items()
        }
    )


def with_running(
    rows: DataFrame,
    order: Sequence[str],
    blocks: RangeBlocks,
    measures: RunningAggregates,
    keys: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add each measure's running aggregate per key, using one full shuffle.

    The ``order`` columns must be non-null.
    """
    value_cols = {name: measure.value for name, measure in measures.items()}
    if not blocks.has_cuts:
        return with_running_aggregates(
            rows.withColumns(value_cols), keys, order, measures, descending
        )
    bucketed_df = blocks.assign(rows)
    offsets_df = compute_block_offsets(
        bucketed_df.filter(blocks.is_split()), measures, keys, descending
    )
    combined_df = bucketed_df.withColumns(value_cols).unionByName(
        offsets_df, allowMissingColumns=True
    )
    running_df = with_running_aggregates(
        blocks.spread(combined_df), [*keys, BLOCK_COLUMN], order, measures, descending
    )
    return running_df.filter(F.isnotnull(order[0])).drop(BLOCK_COLUMN)


def with_row_number(
    rows: DataFrame,
    order: Sequence[str],
    blocks: RangeBlocks,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number per key, sorted by ``order``."""
    return with_running(
        rows,
        order,
        blocks,
        {output_col: RunningAggregate(F.sum, F.lit(1).cast("bigint"))},
        keys,
    )
