"""Event-time window joins and reductions over streams, with user-defined columns and functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.arrivals import ARRIVAL_ORDER
from ebbline.operators.folds import ordered_fold
from ebbline.operators.joins import salted_join, find_hot_keys
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.windows import Windows
from ebbline.streaming.closed_windows import WatermarkTrigger, process_closed_windows
from ebbline.streaming.idle_inputs import IdleAwareWatermarkTrigger
from ebbline.streaming.runs import Run

JoinProjection = Callable[[Column, Column], Sequence[Column | str]]


@dataclass(frozen=True)
class KeyedStream:
    """A stream with its key, time and ordering columns. Rows with a null key or time are skipped.

    ``time`` is the event time in epoch milliseconds. ``order`` is the arrival time and an integer
    tiebreaker. With ``has_copies``, rows that match on both ``order`` columns are deduplicated.
    """

    rows: DataFrame
    keys: Sequence[str] = ("event_key",)
    time: str = "event_ms"
    order: tuple[str, str] = ARRIVAL_ORDER
    has_copies: bool = False

    @property
    def group(self) -> list[str]:
        """The grouping columns: the key aliases used by ``records``, plus ``window_start``."""
        return [*[f"key_{i}" for i in range(len(self.keys))], "window_start"]

    def records(self, **payload_columns: Column) -> DataFrame:
        """Return the valid rows in the schema that triggers expect, plus ``payload_columns``."""
        valid_df = self.rows
        for name in (*self.keys, self.time):
            valid_df = valid_df.filter(F.isnotnull(name))
        column_mapping = zip((self.time, *self.order), ("event_ms", *ARRIVAL_ORDER))
        return valid_df.select(
            *[
                F.col(source).alias(target)
                for source, target in zip(self.keys, self.group)
            ],
            *[
                F.col(source).cast("bigint").alias(target)
                for source, target in column_mapping
            ],
            *[value.alias(name) for name, value in payload_columns.items()],
        )

    def once(self, records: DataFrame) -> DataFrame:
        """Deduplicate the records of closed windows if ``has_copies`` is set.

        Duplicates always fall in the same window, so no additional state is needed.
        """
        return (
            records.dropDuplicates([*self.group, *ARRIVAL_ORDER])
            if self.has_copies
            else records
        )


@dataclass(frozen=True)
class WindowJoin:
    """Join of two streams on their keys and window.

    ``combine`` receives the left and right rows as structs and returns the output columns. It may
    also reference ``window_start`` and, for event-time windows, ``closed_at``.
    """

    left: KeyedStream
    right: KeyedStream
    combine: JoinProjection

    def __post_init__(self) -> None:
        if len(self.left.keys) != len(self.right.keys):
            raise ValueError("both sides need the same number of keys")

    def inputs(self) -> list[DataFrame]:
        """Return both streams with a common schema."""
        null_left, null_right = (
            F.lit(None).cast(side.rows.schema) for side in (self.left, self.right)
        )
        return [
            self.left.records(left=F.struct("*"), right=null_right),
            self.right.records(left=null_left, right=F.struct("*")),
        ]

    def pairs(
        self,
        records: DataFrame,
        max_window_rows: int,
        sample_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join the records of closed windows, salting hot keys to mitigate skew."""
        join_keys = self.left.group
        left_df = self.left.once(records.filter("input_no = 0")).drop("right")
        right_df = self.right.once(records.filter("input_no = 1")).select(
            *join_keys, "right"
        )
        hot_keys = find_hot_keys(
            records, join_keys, most_rows=max_window_rows, sample=sample_df
        )
        joined_df = salted_join(left_df, right_df, join_keys, hot_keys=hot_keys)
        return joined_df.select(*self.combine(F.col("left"), F.col("right")))


def join_windows(
    join: WindowJoin,
    output_path: str,
    run: Run,
    size_ms: int,
    delay_ms: int,
    idle_ms: int | None = None,
) -> DataFrame:
    """Join on-time rows as their windows close, append them to a table, and return that table.

    If ``idle_ms`` is set, an input that is inactive for longer stops holding back the watermark.
    """
    watermark_policy = WatermarkPolicy(Windows(size_ms), delay_ms)
    if idle_ms is None:
        trigger = WatermarkTrigger(watermark_policy)
    else:
        *keys, _window = join.left.group
        trigger = IdleAwareWatermarkTrigger(
            watermark_policy, idle_ms, run.ending(n_inputs=2), sampled_keys=keys
        )
    return process_closed_windows(join.inputs(), trigger, join.pairs, output_path, run)


def reduce_windows(
    source: KeyedStream,
    value: Column,
    merge: Callable[[Column, Column], Column],
    output_path: str,
    run: Run,
    size_ms: int,
    delay_ms: int,
) -> DataFrame:
    """Append the keys, ``window_start`` and ``folded`` of each window to a table as it closes.

    ``folded`` is initialized to the ``value`` of the first on-time row. Each subsequent row, in
    arrival order, updates it to ``merge(folded, value)``, which must return the same type.
    """

    def fold_windows(records: DataFrame, max_window_rows: int) -> DataFrame:
        deduplicated_df = source.once(records)
        folded_df = ordered_fold(
            deduplicated_df,
            source.group,
            ARRIVAL_ORDER,
            "value",
            merge,
            max_window_rows,
        )
        return folded_df.toDF(*source.keys, "window_start", "folded")

    trigger = WatermarkTrigger(WatermarkPolicy(Windows(size_ms), delay_ms))
    return process_closed_windows(
        [source.records(value=value)], trigger, fold_windows, output_path, run
    )
