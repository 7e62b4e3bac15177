"""Identify exactly which records are late, meaning they arrived after their window closed.

An input's watermark is its maximum event time so far (at least 0) minus the allowed delay.
A window closes when the watermarks of all inputs that have not ended reach its last millisecond.

Classifying a record requires only the position at which its window closed, not the watermark at
that record. Those positions are derived from a summary with a few rows per window, whose size
depends on the time range rather than the data volume. Records are aggregated map-side and then
joined to the closing positions. They are never sorted, and are not shuffled either if the
positions can be broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MAX, LONG_MIN
from ebbline.operators.arrivals import (
    MAX_POSITION,
    ArrivalPosition,
    interleave_inputs,
    position_column,
)
from ebbline.operators.blocks import GridBlocks
from ebbline.operators.joins import salted_join
from ebbline.operators.outlines import drawn, summarize_group_bounds
from ebbline.operators.running import RunningAggregate, with_running
from ebbline.operators.windows import Windows
from ebbline.session import materialize

# A closing position takes 32 bytes, so this limits the broadcast to about 16 MB.
MAX_BROADCAST_WINDOWS = 500_000

EndPositions = Mapping[int, ArrivalPosition]
"""Per input, the position after which it keeps no window open; ``MAX_POSITION`` if it may continue."""


class WatermarkTimeline(Protocol):
    """Tracks when each input's watermark passed each window in a set of interleaved records."""

    last: Mapping[int, ArrivalPosition]
    """The position of each input's last record."""
    most_records: int
    """An upper bound on the number of records between two consecutive window starts."""

    def passed(self, position: ArrivalPosition) -> dict[int, int]:
        """Return the start of the last window each input's watermark had passed at ``position``."""

    def with_closed_at(
        self, windowed_df: DataFrame, end_positions: EndPositions
    ) -> DataFrame:
        """Add the position of the record that closes the row's window, or ``MAX_POSITION``."""


def _sort_by_position(table: pa.Table, column: str) -> pa.Table:
    """Stable-sort the table by a position column."""
    return table.take(
        np.lexsort([field.to_numpy() for field in table[column].flatten()][::-1])
    )


class _BroadcastTimeline:
    """A timeline with few enough windows to broadcast their closing positions."""

    def __init__(self, summary: pa.Table, windows: Windows) -> None:
        self._summary = summary
        self._windows = windows
        by_last = _sort_by_position(summary, "last")
        input_nos, indices = np.unique(
            by_last["input_no"].to_numpy()[::-1], return_index=True
        )
        last_positions = by_last["last"].take(len(by_last) - 1 - indices).to_pylist()
        self.last = {
            int(i): ArrivalPosition(**last)
            for i, last in zip(input_nos, last_positions)
        }
        window_counts = summary.group_by("own").aggregate([("n_records", "sum")])
        self._own_starts = window_counts["own"].to_numpy()
        self.most_records = int(
            window_counts["n_records_sum"].to_numpy().max(initial=0)
        )

    def _with_marks(self, markers: Mapping[int, ArrivalPosition]) -> pa.Table:
        """Return the summary in arrival order, with a row per marker that closes all windows."""
        events = self._summary.select(["input_no", "first", "closes"])
        rows = [
            {"input_no": i, "first": pos, "closes": LONG_MAX}
            for i, pos in markers.items()
        ]
        combined = pa.concat_tables([events, pa.Table.from_pylist(rows, events.schema)])
        return _sort_by_position(combined, "first")

    def passed(self, position: ArrivalPosition) -> dict[int, int]:
        events = self._with_marks({-1: position})
        prior_events = events[: events["input_no"].index(-1).as_py()]
        latest = (
            prior_events.group_by("input_no").aggregate([("closes", "max")]).to_pydict()
        )
        return dict(zip(latest["input_no"], latest["closes_max"]))

    def with_closed_at(
        self, windowed_df: DataFrame, end_positions: EndPositions
    ) -> DataFrame:
        offsets = np.arange(0, self._windows.size_ms, self._windows.step_ms)
        starts = np.unique(self._own_starts[:, None] - offsets)
        events = self._with_marks(end_positions)
        close_idx = np.zeros(len(starts), np.int64)
        for input_no in end_positions:
            closes = np.where(
                events["input_no"].to_numpy() == input_no, events["closes"], LONG_MIN
            )
            # A record that closes one window also closes all earlier ones.
            close_idx = np.maximum(
                close_idx, np.searchsorted(np.maximum.accumulate(closes), starts)
            )
        closed_at = pa.table(
            {"window_start": starts, "closed_at": events["first"].take(close_idx)}
        )
        closed_at_df = F.broadcast(windowed_df.sparkSession.createDataFrame(closed_at))
        return windowed_df.join(closed_at_df, "window_start")


class _DistributedTimeline:
    """A timeline of any size, kept as a DataFrame and applied with a shuffle join."""

    def __init__(self, summary_df: DataFrame, windows: Windows) -> None:
        self._summary = materialize(summary_df)
        self._windows = windows
        stats = (
            self._summary.groupBy("input_no")
            .agg(F.max("last"), F.sum("n_records"))
            .collect()
        )
        self.last = {input_no: ArrivalPosition(*last) for input_no, last, _ in stats}
        self.most_records = sum(n_records for _, _, n_records in stats)

    def passed(self, position: ArrivalPosition) -> dict[int, int]:
        prior_df = self._summary.filter(F.col("first") <= position.column())
        return dict(prior_df.groupBy("input_no").agg(F.max("closes")).collect())

    def with_closed_at(
        self, windowed_df: DataFrame, end_positions: EndPositions
    ) -> DataFrame:
        start = F.col("window_start")
        closes = F.col("closes")
        all_starts = F.array_append(
            self._windows.overlapping_starts(F.col("own")), closes
        )
        names = {i: f"passed_{i}" for i in end_positions}
        first_close_aggs = [
            F.min(
                F.when((start == closes) & (F.col("input_no") == i), F.col("first"))
            ).alias(name)
            for i, name in names.items()
        ]
        per_window = self._summary.withColumn(
            "window_start", F.explode(all_starts)
        ).groupBy(start)
        # A record that closes one window also closes all earlier ones.
        earliest_df = with_running(
            per_window.agg(*first_close_aggs),
            ["window_start"],
            GridBlocks("window_start", self._windows.step_ms),
            {name: RunningAggregate(F.min, F.col(name)) for name in names.values()},
            descending=True,
        )
        passed_at = F.array(
            *[F.coalesce(name, end_positions[i].column()) for i, name in names.items()]
        )
        closed_at_df = materialize(
            earliest_df.select(start, F.array_max(passed_at).alias("closed_at"))
        )
        return salted_join(windowed_df, closed_at_df, ["window_start"])


@dataclass(frozen=True)
class WatermarkPolicy:
    """Event-time windows and the delay by which the watermark lags the maximum event time."""

    windows: Windows
    delay_ms: int

    def __post_init__(self) -> None:
        if self.delay_ms < 0:
            raise ValueError("the delay must not be negative")

    def outline(self, records: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce the records to a few weighted rows with the same ``timeline`` and a key sample."""
        event_ms = F.col("event_ms")
        closes = self.windows.latest_closed(event_ms - self.delay_ms)
        closes_from_ms = closes + (self.windows.size_ms - 1) + self.delay_ms
        # Round down to the earliest event time that falls in and closes the same windows.
        rounded_ms = F.greatest(self.windows.latest_start(event_ms), closes_from_ms)
        groups_df = records.groupBy(
            rounded_ms.alias("event_ms"), "input_no", drawn(keys)
        ).agg(
            F.min(position_column()).alias("first"),
            F.max(position_column()).alias("last"),
            F.count("*").alias("n_records"),
        )
        return summarize_group_bounds(groups_df)

    def timeline(
        self,
        records: DataFrame,
        newest_ms: Column | None = None,
        holder: Column | None = None,
        weight: Column | None = None,
    ) -> WatermarkTimeline:
        """Build the watermark timeline of interleaved records in one pass.

        Records are grouped by input, by the start of their window (``own``) and by the start of the
        last window that their event time closes (``closes``). For a custom watermark, ``newest_ms``
        replaces the event time and ``holder`` replaces the input number. ``weight`` gives the
        number of records that each row represents.
        """
        newest_ms = F.col("event_ms") if newest_ms is None else newest_ms
        holder = F.col("input_no") if holder is None else holder
        summary_df = records.groupBy(
            self.windows.latest_start(F.col("event_ms")).alias("own"),
            self.windows.latest_closed(newest_ms - self.delay_ms).alias("closes"),
            holder.cast("bigint").alias("input_no"),
        ).agg(
            F.min(position_column()).alias("first"),
            F.max(position_column()).alias("last"),
            (F.count("*") if weight is None else F.sum(weight)).alias("n_records"),
        )
        limit = MAX_BROADCAST_WINDOWS // self.windows.overlap
        local_summary = summary_df.limit(limit + 1).toArrow()
        if len(local_summary) <= limit:
            return _BroadcastTimeline(local_summary, self.windows)
        return _DistributedTimeline(summary_df, self.windows)

    def classify(
        self,
        windowed_df: DataFrame,
        timeline: WatermarkTimeline,
        end_positions: EndPositions,
    ) -> DataFrame:
        """Add ``closed_at`` and ``is_late`` to records that already have a ``window_start``."""
        initially_closed = self.windows.is_closed(
            F.col("window_start"), F.lit(-self.delay_ms)
        )
        is_late = initially_closed | (F.col("closed_at") < position_column())
        return timeline.with_closed_at(windowed_df, end_positions).withColumn(
            "is_late", is_late
        )

    def mark(self, inputs: Sequence[DataFrame]) -> DataFrame:
        """Interleave complete inputs and ``classify`` every record in each of its windows.

        Windows still open after the final record have ``closed_at`` set to ``MAX_POSITION``.
        """
        records = interleave_inputs(inputs)
        timeline = self.timeline(records)
        final_position = max(timeline.last.values(), default=None)
        end_positions = {
            i: MAX_POSITION if last == final_position else last
            for i, last in timeline.last.items()
        }
        return self.classify(
            self.windows.assign(records, "event_ms"), timeline, end_positions
        )
