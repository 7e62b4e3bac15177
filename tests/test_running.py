from bisect import bisect_right
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbline.operators.blocks import (
    BLOCK_COLUMN,
    GridBlocks,
    SampledBlocks,
    sample_blocks,
)
from ebbline.operators.running import RunningAggregate, with_row_number, with_running
from tests.support import assert_rows_equal, to_sorted_rows

ORDER = ["arrival_ms", "seq"]


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows share one key and timestamp, and some keys are null."""
    return spark.range(6_000).selectExpr(
        "id * 7919 % 6007 - 3000 AS seq",
        "if(id % 3 = 0, 500, hash(id) % 1000) AS arrival_ms",
        "if(id % 3 = 0, 'hot', nullif(string(id % 200), '1')) AS key",
        "nullif(hash(id, 1) % 50, 0) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_running_aggregates_match_single_window(skewed, keys, descending):
    value = F.col("value")
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "peak": RunningAggregate(F.max, value, inclusive=False),
    }
    blocks = sample_blocks(skewed, ORDER, keys)
    window_spec = Window.partitionBy(*keys).orderBy(
        *map(F.desc if descending else F.asc, ORDER)
    )
    expected = skewed.select(
        "*",
        F.sum(value).over(window_spec),
        F.max(value).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_rows_equal(
        with_running(skewed, ORDER, blocks, aggregates, keys, descending),
        to_sorted_rows(expected),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_hot_key_with_single_timestamp_is_split_into_small_blocks(skewed, keys):
    block_sizes = (
        sample_blocks(skewed, ORDER, keys)
        .assign(skewed)
        .groupBy(*keys, BLOCK_COLUMN)
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 6_000 / 12


def test_unskewed_keys_are_not_split_into_blocks(skewed):
    assert not sample_blocks(skewed, ORDER, ["seq"]).has_cuts


@pytest.mark.parametrize("n_cuts", [1, 2, 7, 8, 13])
def test_block_assignment_matches_bisect_right(spark, n_cuts):
    boundaries = [(0, 3 * index) for index in range(n_cuts)]
    assigned = SampledBlocks(["0", "id"], boundaries).assign(spark.range(-2, 45))
    assert_rows_equal(
        assigned,
        [(value, bisect_right(boundaries, (0, value))) for value in range(-2, 45)],
    )


def test_grid_blocks_carry_running_totals_across_large_gaps(bench):
    ticks = [-(10**15), -10, 0, 10, 10**7, 10**7 + 10, 10**16]
    df = bench.table("tick bigint", zip(ticks))
    blocks = GridBlocks("tick", 10)
    running_totals = with_running(
        df, ["tick"], blocks, {"total": RunningAggregate(F.sum, F.col("tick"))}
    )
    assert_rows_equal(running_totals, zip(ticks, accumulate(ticks)))
    assert_rows_equal(
        with_row_number(df, ["tick"], blocks, "place"), zip(ticks, range(1, 8))
    )
