"""Close event-time windows over two inputs, even when one of them is idle.

Only a few records can close a window: an input's first record past the window, an input's final
record, and the first record to arrive after the other input becomes idle. These are selected with
aggregations, which avoids sorting the full dataset.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MAX, LONG_MIN
from ebbline.functions.time import window_start
from ebbline.operators.arrivals import (
    MERGED_ORDER,
    MAX_POSITION,
    ArrivalPosition,
    compute_arrival_stats,
    position_column,
)
from ebbline.operators.blocks import SINGLE_BLOCK, RangeBlocks, sample_blocks
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.outlines import (
    drawn,
    summarize_group_bounds,
    get_sampled_records,
)
from ebbline.operators.running import RunningAggregate, with_running
from ebbline.operators.windows import Windows
from ebbline.session import materialize
from ebbline.streaming.closed_windows import Progress, WindowCloseResult

INPUT_INDEXES = (0, 1)
_START_POSITION = ArrivalPosition(LONG_MIN, 0, 0)

# Each idle-slot row takes 32 bytes, so this caps the broadcast at about 16 MB.
MAX_BROADCAST_SILENCES = 500_000
# Up to this many rows, sorting in a single task is cheaper than range partitioning into blocks.
MAX_UNCUT_ROWS = 1_000


@dataclass(frozen=True)
class IdleAwareWatermarkTrigger:
    """Like ``WatermarkTrigger``, but idle inputs do not hold back the watermark.

    Closed windows never reopen. While neither input has ended, an input is idle if its latest
    record (or the other input's first, if it has none) arrived more than ``idle_ms`` before the
    current record.

    An input that has delivered nothing for that long is assumed to be idle. If it later delivers a
    record from that period, the job fails as for any out-of-order input. The ``ending`` inputs are
    about to be marked as ended, so they are exempt from this assumption.
    """

    lateness: WatermarkPolicy
    idle_ms: int
    ending: Collection[int] = field(default=(), repr=False)
    sampled_keys: Sequence[str] = field(default=(), repr=False)
    time_column = "event_ms"

    @property
    def windows(self) -> Windows:
        return self.lateness.windows

    def settle(self, records: DataFrame, progress: Progress) -> WindowCloseResult:
        start_position = progress.judged or _START_POSITION
        summary_df = materialize(self._outline(records, start_position))
        arrival_stats = compute_arrival_stats(summary_df, len(INPUT_INDEXES))
        progress.advance(arrival_stats.last)
        if progress.first_ms is None:
            progress.first_ms = arrival_stats.first_ms
        end_position = progress.judged = max(start_position, self._horizon(progress))
        progress.recall_from_ms = max(LONG_MIN, end_position.arrival_ms - self.idle_ms)

        is_in_range = (position_column() >= start_position.column()) & (
            position_column() < end_position.column()
        )
        event_progress_ms = F.coalesce(
            F.when(is_in_range, self._slowest_active(progress)), F.lit(0)
        )
        candidates_df = self._with_first_to_notice(
            summary_df, records, arrival_stats.first_ms
        )
        progress_df = _with_per_input_progress(
            candidates_df, _choose_blocks(summary_df, arrival_stats.n_records)
        )
        timeline = self.lateness.timeline(
            progress_df, event_progress_ms, holder=F.lit(0), weight=F.col("weight")
        )
        final_position = (
            MAX_POSITION
            if progress.running
            else max(progress.last.values(), default=MAX_POSITION)
        )

        def drop_late_records(df: DataFrame) -> DataFrame:
            windowed_df = self.windows.assign(df, self.time_column)
            classified_df = self.lateness.classify(
                windowed_df, timeline, {0: final_position}
            )
            return classified_df.filter(~F.col("is_late")).drop("is_late")

        return WindowCloseResult(
            kept=drop_late_records(records),
            open_from=timeline.passed(end_position).get(0, LONG_MIN)
            + self.windows.step_ms,
            most_records=timeline.most_records,
            sample=(
                drop_late_records(get_sampled_records(summary_df))
                if self.sampled_keys
                else None
            ),
        )

    @property
    def _slot_ms(self) -> int:
        """Arrival-time slot width, chosen so an input cannot time out in its last record's slot."""
        return min(max(self.idle_ms, 0) + 1, LONG_MAX)

    def _slot(self) -> Column:
        return window_start(F.col("arrival_ms"), self._slot_ms)

    def _order_in_slot(self) -> Column:
        """Return a numeric sort key that orders an input's records by position within a slot.

        Spark sorts all records to find the minimum of a struct, which a numeric key avoids.
        """
        midpoint_offset_ms = F.pmod("arrival_ms", self._slot_ms) - self._slot_ms // 2
        return midpoint_offset_ms * F.lit(Decimal(LONG_MAX - LONG_MIN + 1)) + F.col(
            "seq"
        )

    def _outline(
        self, records: DataFrame, start_position: ArrivalPosition
    ) -> DataFrame:
        """Summarize records as the first and last per input, slot, window and last closed window.

        The summary has the same watermark progress and idle periods as the full data, and includes
        the first record at or after ``start_position``. The last record of each group carries the
        group size as ``weight``.
        """

        def boundary_position(agg_func: Callable, agg_by_func: Callable) -> Column:
            seq = agg_by_func("seq", self._order_in_slot())
            return F.struct(
                agg_func("arrival_ms").alias("arrival_ms"), "input_no", seq.alias("seq")
            )

        groups_df = records.groupBy(
            self._slot(),
            self.windows.latest_start(F.col("event_ms")),
            self.windows.latest_closed(
                F.greatest("event_ms", F.lit(0)) - self.lateness.delay_ms
            ),
            "input_no",
            position_column() >= start_position.column(),
            drawn(self.sampled_keys),
        ).agg(
            boundary_position(F.min, F.min_by).alias("first"),
            boundary_position(F.max, F.max_by).alias("last"),
            F.max("event_ms").alias("event_ms"),
            F.count("*").alias("n_records"),
        )
        return summarize_group_bounds(groups_df)

    def _silences(self, summary_df: DataFrame, first_ms: int | None) -> DataFrame:
        """Find the slots where an input becomes idle among records omitted from the summary.

        If both inputs become idle, the later timeout is used. The earlier one is already detected
        at the slot's first record.
        """
        arrival_ms = F.col("arrival_ms")
        slot = F.col("slot")

        def get_idle_start(input_no: int) -> Column:
            resets_timeout = (F.col("input_no") == input_no) | (arrival_ms == first_ms)
            last_before_slot_ms = F.max(
                F.when(resets_timeout & (arrival_ms < slot), arrival_ms)
            )
            first_in_slot_ms = F.min(
                F.when(resets_timeout & (arrival_ms >= slot), arrival_ms)
            )
            deadline_ms = F.try_add(last_before_slot_ms, F.lit(self._slot_ms))
            return F.when(
                first_in_slot_ms.isNull() | (first_in_slot_ms >= deadline_ms),
                deadline_ms,
            )

        current_and_next_slots = F.array(
            self._slot(), F.try_add(self._slot(), F.lit(self._slot_ms))
        )
        return (
            summary_df.withColumn("slot", F.explode(current_and_next_slots))
            .groupBy(slot)
            .agg(
                F.greatest(*map(get_idle_start, INPUT_INDEXES)).alias("idle_from"),
                F.max(F.when(F.col("weight") > 2, arrival_ms)).alias("left_out_until"),
            )
            .filter(F.col("idle_from") <= F.col("left_out_until"))
            .select(slot, "idle_from")
        )

    def _with_first_to_notice(
        self, summary_df: DataFrame, records: DataFrame, first_ms: int | None
    ) -> DataFrame:
        """Extend the summary with the boundary records that follow an idle timeout in each slot."""
        idle_slots_df = self._silences(summary_df, first_ms)
        collected_slots = idle_slots_df.limit(MAX_BROADCAST_SILENCES + 1).toArrow()
        if len(collected_slots) == 0:
            return summary_df
        if len(collected_slots) <= MAX_BROADCAST_SILENCES:
            idle_slots_df = F.broadcast(
                records.sparkSession.createDataFrame(collected_slots)
            )
        after_timeout_df = (
            records.withColumn("slot", self._slot())
            .join(idle_slots_df, "slot")
            .filter(F.col("arrival_ms") >= F.col("idle_from"))
        )
        timeout_summary_df = self._outline(
            after_timeout_df, _START_POSITION
        ).withColumn("weight", F.lit(0))
        return summary_df.unionByName(materialize(timeout_summary_df))

    def _horizon(self, progress: Progress) -> ArrivalPosition:
        """Return the first position that cannot be evaluated yet.

        The bound is exclusive because an input's latest record may turn out to be its final one.
        """
        if not progress.last:
            return _START_POSITION
        now_ms = max(progress.last.values()).arrival_ms

        def is_idle(input_no: int) -> bool:
            last_seen_ms = (
                progress.last[input_no].arrival_ms
                if input_no in progress.last
                else progress.first_ms
            )
            return input_no not in self.ending and now_ms - last_seen_ms > self.idle_ms

        can_idle = len(progress.running) == len(INPUT_INDEXES)
        active_inputs = [
            input_no
            for input_no in progress.running
            if not (can_idle and is_idle(input_no))
        ]
        return min(
            (
                progress.last.get(input_no, _START_POSITION)
                for input_no in active_inputs
            ),
            default=MAX_POSITION,
        )

    def _slowest_active(self, progress: Progress) -> Column:
        """Return the minimum event-time progress after each record, skipping ended or idle inputs."""
        has_ended = [
            position_column() >= progress.ends.get(input_no, _START_POSITION).column()
            for input_no in INPUT_INDEXES
        ]

        def max_event_ms_if_active(input_no: int) -> Column:
            inactive_ms = F.col("arrival_ms") - F.coalesce(
                f"heard_{input_no}", F.lit(progress.first_ms)
            )
            is_idle = ~(has_ended[0] | has_ended[1]) & (inactive_ms > self.idle_ms)
            return F.when(
                ~has_ended[input_no] & ~is_idle,
                F.greatest(f"newest_{input_no}", F.lit(0)),
            )

        return F.least(*map(max_event_ms_if_active, INPUT_INDEXES))


def _choose_blocks(df: DataFrame, n_rows: int) -> RangeBlocks:
    return (
        SINGLE_BLOCK
        if n_rows <= MAX_UNCUT_ROWS
        else sample_blocks(df, MERGED_ORDER, n_rows=n_rows)
    )


def _with_per_input_progress(df: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Add each input's running maximum event time and arrival time."""
    running_aggregates = {
        f"{prefix}_{input_no}": RunningAggregate(
            F.max, F.when(F.col("input_no") == input_no, F.col(column))
        )
        for prefix, column in (("newest", "event_ms"), ("heard", "arrival_ms"))
        for input_no in INPUT_INDEXES
    }
    return with_running(df, MERGED_ORDER, blocks, running_aggregates)
