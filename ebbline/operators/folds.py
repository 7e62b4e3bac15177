"""Order-dependent folds over the rows of each group.

A left fold is inherently sequential. ``bracket_fold`` and ``damped_fold`` are reformulated to fold
segments of a large group in parallel and then combine the partial results. Callers that know an
upper bound on group size can pass it as ``most_rows`` to skip the job that samples for large groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import (
    LONG_MAX,
    LONG_MIN,
    integer_divide,
    widen_to_decimal,
)
from ebbline.operators.blocks import (
    BLOCK_COLUMN,
    SINGLE_BLOCK,
    RangeBlocks,
    sample_blocks,
)
from ebbline.operators.running import with_row_number
from ebbline.session import materialize, scratch_folder

STRETCH_ROWS = 65_536
# 21 factorial exceeds 2**64, so that many divisions bring any two bigints within 1 of each other.
CONVERGENCE_STEPS = 21


def _choose_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], most_rows: int | None
) -> RangeBlocks:
    fits_one_segment = most_rows is not None and most_rows <= STRETCH_ROWS
    return SINGLE_BLOCK if fits_one_segment else sample_blocks(df, order, keys)


def ordered_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    merge: Callable[[Column, Column], Column],
    most_rows: int | None = None,
) -> DataFrame:
    """Left-fold each group's values with ``merge`` into the ``folded`` column.

    An arbitrary function cannot be parallelized. To support groups of any size, each group is
    sorted in parallel and split into segments of ``STRETCH_ROWS`` rows, and the accumulator is
    passed from one segment to the next.
    """
    sorted_values = F.sort_array(F.collect_list(F.struct(*order, value)))[value].alias(
        "_values"
    )
    values = F.col("_values")
    segment_no = F.col("stretch_no")
    initial_fold = F.aggregate(
        F.slice(values, 2, STRETCH_ROWS), values[0], merge
    ).alias("folded")
    if most_rows is not None and most_rows <= STRETCH_ROWS:
        return (
            df.repartition(*keys)
            .groupBy(*keys)
            .agg(sorted_values)
            .select(*keys, initial_fold)
        )

    numbered_df = with_row_number(
        df, order, sample_blocks(df, order, keys), "_place", keys
    )
    segment_expr = integer_divide(F.col("_place") - 1, STRETCH_ROWS).alias("stretch_no")
    segments_df = numbered_df.groupBy(*keys, segment_expr).agg(sorted_values)
    segments_df = materialize(
        segments_df.select(F.struct(*keys).alias("_group"), segment_no, values)
    )
    first_segments_df = segments_df.filter(segment_no == 0)
    is_full = F.size(values) == STRETCH_ROWS
    acc_df = first_segments_df.filter(is_full).select("_group", initial_fold)
    acc_df = _fold_remaining_segments(acc_df, segments_df.filter(segment_no > 0), merge)
    small_groups_df = first_segments_df.filter(~is_full).select("_group", initial_fold)
    return small_groups_df.union(acc_df).select("_group.*", "folded")


def _fold_remaining_segments(
    acc_df: DataFrame, segments_df: DataFrame, merge: Callable[[Column, Column], Column]
) -> DataFrame:
    """Fold the remaining segments into ``acc_df``. Each pass reads only the segments it folds."""
    spark = acc_df.sparkSession
    max_segment_no = segments_df.agg(F.max("stretch_no")).first()[0]
    if max_segment_no is None:
        return acc_df
    folded = F.nvl2(
        "_values", F.aggregate("_values", F.col("folded"), merge), F.col("folded")
    )
    with scratch_folder(spark, "stretches") as temp_dir:
        segments_df.write.partitionBy("stretch_no").parquet(temp_dir, mode="append")
        reader = spark.read.schema(segments_df.drop("stretch_no").schema)
        for i in range(1, max_segment_no + 1):
            joined_df = acc_df.join(
                reader.parquet(f"{temp_dir}/stretch_no={i}"), "_group", "left"
            )
            acc_df = materialize(joined_df.select("_group", folded.alias("folded")))
    return acc_df


def bracket_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    most_rows: int | None = None,
) -> DataFrame:
    """Left-fold each group's non-null strings into nested brackets: ``x``, ``[x,y]``, ``[[x,y],z]``.

    Returns the keys, ``folded``, ``n_values`` and the aggregated ``sums`` and ``maxima`` columns.
    Each value after the first only appends ``,value]``, so a hot group is concatenated in segments
    of ``STRETCH_ROWS`` rows, and no task holds more of it than the final string.
    """
    aggregates = [F.sum(name).alias(name) for name in ("n_values", *sums)]
    aggregates += [F.max(name).alias(name) for name in maxima]

    def concatenate(
        parts_df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(*order_by, "_text", "_first_length"))
        )
        return (
            parts_df.groupBy(*group_by)
            .agg(sorted_parts.alias("_pieces"), *aggregates)
            .withColumn("_text", F.array_join("_pieces._text", ""))
            .withColumn("_first_length", F.col("_pieces")[0]["_first_length"])
        )

    parts_df = df.withColumns(
        {
            "_text": F.concat(F.lit(","), value, F.lit("]")),
            "_first_length": F.length(value),
            "n_values": F.lit(1),
        }
    )
    blocks = _choose_blocks(df, keys, order, most_rows)
    if blocks.has_cuts:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
        )
        partitioned_df = blocks.spread(blocks.assign(parts_df))
        numbered_df = partitioned_df.withColumn(
            "_stretch", integer_divide(row_number - 1, STRETCH_ROWS)
        )
        segments_df = concatenate(numbered_df, [*keys, BLOCK_COLUMN, "_stretch"], order)
        groups_df = concatenate(segments_df, keys, [BLOCK_COLUMN, "_stretch"])
    else:
        # A map-side collect_list would not reduce the shuffle size, so shuffle the raw rows.
        groups_df = concatenate(parts_df.repartition(*keys), keys, order)

    first_length = F.col("_first_length")
    folded = F.concat(
        F.repeat(F.lit("["), (F.col("n_values") - 1).cast("int")),
        F.substr("_text", F.lit(2), first_length),
        F.substr("_text", first_length + 3),
    )
    return groups_df.select(*keys, folded.alias("folded"), "n_values", *sums, *maxima)


def _apply_damping(steps: Column, start: Column) -> Column:
    """Fold ``steps``, an array of (row number, value) structs, starting from ``start``."""

    def apply_step(acc: Column, step: Column) -> Column:
        row_number, value = step["place"], step["number"]
        quotient = F.coalesce(
            integer_divide(F.try_add(acc, value), row_number),
            integer_divide(widen_to_decimal(acc) + value, row_number),
        )
        return F.when(row_number == 1, value).otherwise(quotient)

    return F.aggregate(steps, start.cast("bigint"), apply_step)


def damped_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    most_rows: int | None = None,
) -> DataFrame:
    """Fold each group from its first value, applying ``(acc + value) div k`` for the k-th value.

    Returns the keys, ``folded`` and ``n_values``. This is not the mean: 2, 4, 6 give 3.

    Regardless of the accumulator at the start of a segment, only two adjacent values are possible
    after its first ``CONVERGENCE_STEPS`` steps. Each segment is folded independently for both. The
    final pass replays only those first steps to select the right outcome, so the result is exact.
    """
    blocks = _choose_blocks(df, keys, order, most_rows)
    numbered_df = with_row_number(
        df.select(*keys, *order, value), order, blocks, "place", keys
    )
    segment_no = integer_divide(F.col("place") - 1, STRETCH_ROWS).alias("stretch_no")
    step = F.struct("place", F.col(value).cast("bigint").alias("number"))
    segments_df = (
        numbered_df.groupBy(*keys, segment_no)
        .agg(
            F.sort_array(F.collect_list(step)).alias("steps"),
            F.count("*").alias("n_steps"),
        )
        .withColumn("head", F.slice("steps", 1, CONVERGENCE_STEPS))
    )
    converges = F.col("n_steps") > CONVERGENCE_STEPS
    summary = F.struct(
        "stretch_no",
        "head",
        F.when(converges, _apply_damping(F.col("head"), F.lit(LONG_MIN))).alias("low"),
        F.when(converges, _apply_damping(F.col("steps"), F.lit(LONG_MIN))).alias(
            "after_low"
        ),
        F.when(converges, _apply_damping(F.col("steps"), F.lit(LONG_MAX))).alias(
            "after_high"
        ),
    )

    def merge_segment(acc: Column, segment: Column) -> Column:
        after_head = _apply_damping(segment["head"], acc)
        return (
            F.when(segment["low"].isNull(), after_head)
            .when(after_head == segment["low"], segment["after_low"])
            .otherwise(segment["after_high"])
        )

    summaries = F.sort_array(F.collect_list(summary))
    return segments_df.groupBy(*keys).agg(
        F.aggregate(summaries, F.lit(0).cast("bigint"), merge_segment).alias("folded"),
        F.sum("n_steps").alias("n_values"),
    )
