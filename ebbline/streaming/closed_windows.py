"""Buffer a stream's records until their window closes, then process the complete window.

Spark's built-in watermark only advances between micro-batches, so which rows it drops depends on
batch boundaries, and its state store sends a hot key to a single task. Here each micro-batch is a
regular batch job over the new and buffered records, with the buffer stored in a Parquet table in
the checkpoint directory. Late-record detection is exact, and folds and joins can split hot keys.

Each input must be delivered in its own arrival order, or the job fails before writing anything.
One input may run ahead of another, and the order within a micro-batch does not matter. An inactive
input keeps all windows open until the run marks it as ended or the trigger marks it as idle.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MAX, LONG_MIN
from ebbline.operators.arrivals import MAX_POSITION, ArrivalPosition, interleave_inputs
from ebbline.operators.lateness import WatermarkPolicy, WatermarkTimeline
from ebbline.operators.outlines import get_sampled_records
from ebbline.operators.windows import Windows
from ebbline.session import create_empty_df, materialize
from ebbline.sinks.tables import TransactionalTable
from ebbline.streaming.ordering import ArrivalOrderValidator
from ebbline.streaming.runs import FINISHED_MESSAGE, Mode, Run

WindowProcessor = (
    Callable[[DataFrame, int], DataFrame]
    | Callable[[DataFrame, int, DataFrame], DataFrame]
)


@dataclass
class Progress:
    """Checkpointed read position of each input and emission progress of the windows.

    All windows that start before ``open_from`` have been emitted.
    """

    rule: str
    running: set[int]
    last: dict[int, ArrivalPosition] = field(default_factory=dict)
    open_from: int = LONG_MIN
    first_ms: int | None = None
    judged: ArrivalPosition | None = None
    """Position an idle-aware trigger has evaluated up to, starting from ``first_ms``."""
    recall_from_ms: int | None = None
    """Arrival time from which records are retained for the trigger, regardless of their window."""

    def advance(self, last_positions: Mapping[int, ArrivalPosition]) -> None:
        """Advance each input to the last position seen in a micro-batch."""
        for input_no, position in last_positions.items():
            self.last[input_no] = max(position, self.last.get(input_no, position))

    def reached(self, n_inputs: int) -> dict[int, ArrivalPosition]:
        """Return each input's high-water mark, at or before which new records are rejected."""
        high_water_marks = {
            input_no: MAX_POSITION
            for input_no in range(n_inputs)
            if input_no not in self.running
        }
        for input_no in self.running:
            if limits := [
                limit for limit in (self.last.get(input_no), self.judged) if limit
            ]:
                high_water_marks[input_no] = max(limits)
        return high_water_marks

    @property
    def frontier(self) -> ArrivalPosition | None:
        """The position all running inputs have reached, or ``None`` if one has no records yet."""
        if not self.running <= self.last.keys():
            return None
        return min(
            (self.last[input_no] for input_no in self.running), default=MAX_POSITION
        )

    @property
    def ends(self) -> dict[int, ArrivalPosition]:
        """The position of each input's final record, or ``MAX_POSITION`` if it is still running."""
        return self.last | dict.fromkeys(self.running, MAX_POSITION)

    def needs(self, trigger: "ClosingRule") -> Column:
        """Return a predicate matching the records that must stay in the buffer."""
        is_open = (
            trigger.windows.latest_start(F.col(trigger.time_column)) >= self.open_from
        )
        if self.recall_from_ms is None:
            return is_open
        return is_open | (F.col("arrival_ms") >= self.recall_from_ms)

    def to_notes(self) -> dict:
        """Serialize to JSON-compatible commit metadata."""
        return vars(self) | {
            "running": sorted(self.running),
            "last": list(self.last.values()),
        }

    @classmethod
    def of_notes(cls, metadata: dict) -> "Progress":
        """Deserialize commit metadata produced by ``to_notes``."""
        positions = [ArrivalPosition(*values) for values in metadata["last"]]
        last_positions = {position.input_no: position for position in positions}
        evaluated_until = metadata.get("judged") and ArrivalPosition(
            *metadata["judged"]
        )
        return cls(
            **metadata
            | {
                "running": set(metadata["running"]),
                "last": last_positions,
                "judged": evaluated_until,
            }
        )

    @classmethod
    def resume(
        cls, metadata: dict, trigger: "ClosingRule", n_inputs: int
    ) -> "Progress":
        """Restore progress from commit metadata, or initialize it if there is none.

        Raises ``ValueError`` if the trigger settings have changed or the job has already finished.
        """
        if not metadata:
            return cls(repr(trigger), set(range(n_inputs)))
        if metadata["rule"] != repr(trigger):
            raise ValueError(
                f"this checkpoint belongs to other settings: {metadata['rule']}"
            )
        if not metadata["running"]:
            raise ValueError(FINISHED_MESSAGE)
        return cls.of_notes(metadata)


class WindowCloseResult(NamedTuple):
    """On-time records, the first open window's start, and an upper bound on records per window."""

    kept: DataFrame
    open_from: int
    most_records: int
    sample: DataFrame | None = None
    """Sample of the on-time records for hot-key detection, if the trigger collected one."""


class ClosingRule(Protocol):
    """Trigger that assigns records to windows and decides when each window is complete."""

    windows: Windows
    time_column: str

    def settle(self, records: DataFrame, progress: Progress) -> WindowCloseResult:
        """Classify the new and buffered records, and advance ``progress`` in place."""


@dataclass(frozen=True)
class WatermarkTrigger:
    """Close event-time windows using an exact watermark, and drop late records.

    Windows are emitted in whole spans of ``span_ms``, for results that aggregate several windows.
    For joins, ``sampled_keys`` are sampled in the same scan that finds where windows close.
    """

    lateness: WatermarkPolicy
    span_ms: int = 1
    sampled_keys: Sequence[str] = field(default=(), repr=False)
    time_column = "event_ms"

    @property
    def windows(self) -> Windows:
        return self.lateness.windows

    def settle(self, records: DataFrame, progress: Progress) -> WindowCloseResult:
        # Once all inputs have ended, only buffered records remain. Their key columns can be
        # scanned on their own, so there is no need to sample here.
        if self.sampled_keys and progress.running:
            summary_df = materialize(self.lateness.outline(records, self.sampled_keys))
            timeline = self.lateness.timeline(summary_df, weight=F.col("weight"))
        else:
            summary_df, timeline = None, self.lateness.timeline(records)
        progress.advance(timeline.last)

        def drop_late_records(df: DataFrame) -> DataFrame:
            windowed_df = self.windows.assign(df, self.time_column)
            classified_df = self.lateness.classify(windowed_df, timeline, progress.ends)
            return classified_df.filter(~F.col("is_late")).drop("is_late")

        return WindowCloseResult(
            kept=drop_late_records(records),
            open_from=self._first_open(timeline, progress),
            most_records=timeline.most_records,
            sample=(
                None
                if summary_df is None
                else drop_late_records(get_sampled_records(summary_df))
            ),
        )

    def _first_open(self, timeline: WatermarkTimeline, progress: Progress) -> int:
        frontier = progress.frontier
        if frontier is None:
            return LONG_MIN
        last_closed_by_input = timeline.passed(frontier)
        active_inputs = {
            input_no for input_no, end in progress.ends.items() if end > frontier
        }
        if not active_inputs <= last_closed_by_input.keys():
            return LONG_MIN
        last_closed = min(
            (last_closed_by_input[input_no] for input_no in active_inputs),
            default=LONG_MAX,
        )
        return (last_closed + self.windows.step_ms) // self.span_ms * self.span_ms


@dataclass(frozen=True)
class ArrivalTimeTrigger:
    """Close arrival-time windows once every input has passed their end. No record is ever late.

    With ``shared_clock``, all inputs are timestamped by one clock, so any input can close a window.
    """

    windows: Windows
    shared_clock: bool = False
    time_column = "arrival_ms"

    def settle(self, records: DataFrame, progress: Progress) -> WindowCloseResult:
        first_open_at_arrival = (
            self.windows.latest_closed(F.col("arrival_ms") - 1) + self.windows.step_ms
        )
        input_stats = (
            records.groupBy("input_no")
            .agg(
                F.min(first_open_at_arrival).alias("oldest"),
                F.max("arrival_ms").alias("newest"),
                F.count("*").alias("n_records"),
            )
            .collect()
        )
        min_window_start = min((row.oldest for row in input_stats), default=LONG_MAX)
        if min_window_start < progress.open_from:
            raise ValueError(
                "a record is older than an emitted window: the input is out of order"
            )
        progress.advance(
            {
                row.input_no: ArrivalPosition(row.newest, row.input_no, 0)
                for row in input_stats
            }
        )
        frontier = (
            max(progress.last.values(), default=None)
            if self.shared_clock
            else progress.frontier
        )
        open_from = progress.open_from
        if frontier and frontier.arrival_ms >= min_window_start + self.windows.size_ms:
            open_from = frontier.arrival_ms - self.windows.size_ms + 1
        windowed_df = self.windows.assign(records, self.time_column)
        return WindowCloseResult(
            windowed_df, open_from, sum(row.n_records for row in input_stats)
        )


def process_closed_windows(
    inputs: Sequence[DataFrame],
    trigger: ClosingRule,
    processor: WindowProcessor,
    output_path: str,
    run: Run,
) -> DataFrame:
    """Apply ``processor`` to closed windows, append the results to a table, and return the table.

    ``processor`` receives all records of the windows closed by a micro-batch, with ``input_no`` and
    ``window_start`` columns, and an upper bound on the records per window. If the trigger collected
    a sample of those records, it is passed as a third argument. Each window is processed exactly
    once, even across restarts.
    """
    stream_df = interleave_inputs(inputs)
    spark = stream_df.sparkSession
    output_table = run.watched(TransactionalTable(spark, output_path))
    validator = ArrivalOrderValidator(spark, run)
    buffer_table = TransactionalTable(spark, f"{run.checkpoint}/waiting")
    empty_df = create_empty_df(spark, stream_df.schema)
    window_start = F.col("window_start")

    def emit_closed_windows(
        records: DataFrame, progress: Progress, batch_name: str
    ) -> Progress:
        # A replayed batch keeps its committed output, even if the run mode has since changed.
        if output_table.number_of(batch_name) is not None:
            return Progress.of_notes(output_table.notes())
        close_result = trigger.settle(records, progress)
        open_from = close_result.open_from if progress.running else LONG_MAX
        if open_from > progress.open_from:
            is_closed = (window_start >= progress.open_from) & (
                window_start < open_from
            )
            progress.open_from = open_from
            sample_args = (
                []
                if close_result.sample is None
                else [close_result.sample.filter(is_closed)]
            )
            output_df = processor(
                close_result.kept.filter(is_closed),
                close_result.most_records,
                *sample_args,
            )
            output_table.add_batch(output_df, batch_name, progress.to_notes())
        return progress

    def process_batch(
        batch_df: DataFrame, batch_name: str, ended_inputs: Collection[int] = ()
    ) -> None:
        # The buffer is committed last, so its commit means the batch was fully processed.
        if buffer_table.number_of(batch_name) is not None:
            return
        progress = Progress.resume(buffer_table.notes(), trigger, len(inputs))
        # Arrival-time triggers do their own out-of-order check.
        if not ended_inputs and trigger.time_column != "arrival_ms":
            batch_df = validator.admit(
                batch_df, progress.reached(len(inputs)), batch_name
            )
        progress.running -= set(ended_inputs)
        buffered_df = buffer_table.read(stream_df.schema)
        previous_open_from = progress.open_from
        records = buffered_df.filter(progress.needs(trigger)).unionByName(batch_df)

        progress = emit_closed_windows(records, progress, batch_name)
        is_retained = progress.needs(trigger)
        may_have_expired_records = (
            progress.open_from > previous_open_from and buffer_table.next_number > 0
        )
        if may_have_expired_records and (
            not progress.running or _should_compact(buffered_df, is_retained)
        ):
            buffer_table.replace(
                records.filter(is_retained), batch_name, progress.to_notes()
            )
        else:
            buffer_table.add_batch(
                batch_df.filter(is_retained), batch_name, progress.to_notes()
            )

    ending_inputs = run.ending(len(inputs))
    if ending_inputs or run.mode is Mode.PAUSE:
        replace(run, mode=Mode.PAUSE).for_each_batch(stream_df, process_batch)
    if ending_inputs:
        process_batch(
            empty_df,
            "-".join([run.job_id(spark), "end", *map(str, ending_inputs)]),
            ending_inputs,
        )
    if run.mode is Mode.FOLLOW:
        run.for_each_batch(stream_df, process_batch)
    if output_table.next_number:
        return output_table.read()
    empty_windowed_df = trigger.windows.assign(empty_df, trigger.time_column)
    return processor(
        empty_windowed_df.withColumn("closed_at", MAX_POSITION.column()), 0
    )


def _should_compact(buffered_df: DataFrame, is_retained: Column) -> bool:
    """Return whether compaction would drop at least as many records as it rewrites.

    This threshold bounds write amplification, no matter how long records stay buffered.
    """
    n_retained, n_buffered = buffered_df.agg(
        F.count_if(is_retained), F.count("*")
    ).first()
    return 2 * n_retained <= n_buffered
