"""Windowed joins of keyed event streams.

``left`` and ``right`` use the ``keyed_events`` schema, and records containing a null are skipped.
In event time, the slower input's watermark determines which records are late, and a finished input
no longer holds the watermark back. Ties in arrival time are ordered left before right.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.time import MINUTE_MS, current_time_ms, window_start
from ebbline.jobs.events import (
    WINDOW_KEYS,
    LEFT,
    RIGHT,
    THIRD,
    WINDOW_MS,
    filter_complete_events,
    trace_combined_progress,
)
from ebbline.operators.joins import (
    salted_join,
    salted_multi_join,
    join_with_null_placeholders,
    find_hot_keys,
)
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.ranking import top_n_rows
from ebbline.operators.windows import Windows
from ebbline.sinks.tables import TransactionalTable
from ebbline.streaming.closed_windows import (
    ArrivalTimeTrigger,
    WatermarkTrigger,
    process_closed_windows,
)
from ebbline.streaming.keyed_windows import KeyedStream, WindowJoin, join_windows
from ebbline.streaming.runs import Run, with_heartbeat

JOIN_WATERMARK_DELAY_MS = 5_100
ARRIVAL_WINDOW_MS = 5_000
IDLE_TIMEOUT_MS = 10_000
CLOCK_INTERVAL_MS = 250


def _select_join_side(records: DataFrame, input_no: int, **aliases: str) -> DataFrame:
    """Filter interleaved records to one input, and select its join keys and aliased columns."""
    columns = [F.col(source).alias(alias) for alias, source in aliases.items()]
    return records.filter(F.col("input_no") == input_no).select(*WINDOW_KEYS, *columns)


def _left(records: DataFrame, **aliases: str) -> DataFrame:
    return _select_join_side(
        records, LEFT, left_seq="seq", left_payload="payload", **aliases
    )


def _right(records: DataFrame, **aliases: str) -> DataFrame:
    return _select_join_side(
        records, RIGHT, right_seq="seq", right_payload="payload", **aliases
    )


def _build_event_join(
    left: DataFrame, right: DataFrame, *extra_columns: Column
) -> WindowJoin:
    def project_pair(left: Column, right: Column) -> list[Column | str]:
        return [
            left["seq"].alias("left_seq"),
            right["seq"].alias("right_seq"),
            "window_start",
            left["event_key"].alias("event_key"),
            left["payload"].alias("left_payload"),
            right["payload"].alias("right_payload"),
            left["event_ms"].alias("left_ms"),
            right["event_ms"].alias("right_ms"),
            *extra_columns,
        ]

    return WindowJoin(
        KeyedStream(filter_complete_events(left)),
        KeyedStream(filter_complete_events(right)),
        project_pair,
    )


def join_event_windows(
    left: DataFrame,
    right: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Inner join two streams by key and event-time window, dropping late records."""
    return join_windows(_build_event_join(left, right), output, run, size_ms, delay_ms)


def join_despite_idle_input(
    left: DataFrame,
    right: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
    idle_ms: int = IDLE_TIMEOUT_MS,
) -> DataFrame:
    """Join two streams by key and window, continuing to close windows while one input is idle.

    An input is idle once its latest record arrived more than ``idle_ms`` before the current one.
    ``closed_at_ms`` is the arrival time of the record that closed the pair's window.
    """
    join = _build_event_join(
        left, right, F.col("closed_at.arrival_ms").alias("closed_at_ms")
    )
    return join_windows(join, output, run, size_ms, delay_ms, idle_ms)


def join_reveals_to_clicks(
    actions: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Join streamed impressions (``reveal``) to clicks by user, feed entry and event-time window.

    Redelivered actions are deduplicated. ``reaction_ms`` is negative if the click's event time
    precedes the impression's.
    """

    def build_stream(action_type: str) -> KeyedStream:
        df = actions.filter(F.col("action_type") == action_type)
        return KeyedStream(
            df, ("user_id", "feed_id"), "event_ms", ("arrival_ms", "action_id"), True
        )

    def project_pair(reveal: Column, click: Column) -> list[Column | str]:
        return [
            reveal["action_id"].alias("reveal_id"),
            click["action_id"].alias("click_id"),
            reveal["user_id"].alias("user_id"),
            reveal["feed_id"].alias("feed_id"),
            "window_start",
            reveal["event_ms"].alias("reveal_ms"),
            click["event_ms"].alias("click_ms"),
            (click["event_ms"] - reveal["event_ms"]).alias("reaction_ms"),
            reveal["attrs"].alias("reveal_attrs"),
        ]

    join = WindowJoin(build_stream("reveal"), build_stream("click"), project_pair)
    return join_windows(join, output, run, size_ms, delay_ms)


def outer_join_event_windows(
    left: DataFrame,
    right: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Full outer join two streams by key and event-time window.

    In unmatched rows, the missing side has a null sequence number and the string ``null`` as its
    payload.
    """

    def outer_join(
        records: DataFrame, max_rows: int, sample: DataFrame | None = None
    ) -> DataFrame:
        hot_keys = find_hot_keys(
            records, WINDOW_KEYS, most_rows=max_rows, sample=sample
        )
        joined = join_with_null_placeholders(
            _left(records), _right(records), WINDOW_KEYS, "full", hot_keys
        )
        return joined.select(
            *WINDOW_KEYS, "left_seq", "right_seq", "left_payload", "right_payload"
        )

    trigger = WatermarkTrigger(
        WatermarkPolicy(Windows(size_ms), delay_ms), sampled_keys=["event_key"]
    )
    return process_closed_windows(
        [filter_complete_events(left), filter_complete_events(right)],
        trigger,
        outer_join,
        output,
        run,
    )


def join_three_streams(
    left: DataFrame,
    right: DataFrame,
    actions: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Join two event streams and the feed actions by device and event-time window.

    Actions without a device or an event time are dropped, and redelivered ones are deduplicated.
    """
    action_events = actions.filter(
        F.isnotnull("event_key") & F.isnotnull("event_ms")
    ).select(
        F.col("action_id").alias("seq"),
        "arrival_ms",
        "event_key",
        F.col("action_type").alias("payload"),
        "event_ms",
    )

    def join_sides(
        records: DataFrame, max_rows: int, sample: DataFrame | None = None
    ) -> DataFrame:
        # Duplicates of an action fall in the same window, so deduplication needs no extra state.
        action_side = _select_join_side(
            records, THIRD, action_id="seq", action_type="payload"
        ).distinct()
        sides = [_left(records), _right(records), action_side]
        hot_keys = find_hot_keys(records, WINDOW_KEYS, len(sides), max_rows, sample)
        return salted_multi_join(sides, WINDOW_KEYS, hot_keys).select(
            "left_seq",
            "right_seq",
            "action_id",
            *WINDOW_KEYS,
            "left_payload",
            "right_payload",
            "action_type",
        )

    inputs = [
        filter_complete_events(left),
        filter_complete_events(right),
        action_events,
    ]
    trigger = WatermarkTrigger(
        WatermarkPolicy(Windows(size_ms), delay_ms), sampled_keys=["event_key"]
    )
    return process_closed_windows(inputs, trigger, join_sides, output, run)


def total_pairs_per_city(
    left: DataFrame,
    right: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Count the window join's pairs and distinct keys per minute and city (the right payload).

    Both sides are pre-aggregated and their counts multiplied, so the pairs are never
    materialized. Each minute is written once, after its last window has closed.
    """

    def count_pairs(records: DataFrame, _max_rows: int) -> DataFrame:
        left_counts = (
            _select_join_side(records, LEFT)
            .groupBy(*WINDOW_KEYS)
            .agg(F.count("*").alias("n_left"))
        )
        right_counts = (
            _select_join_side(records, RIGHT, city="payload")
            .groupBy(*WINDOW_KEYS, "city")
            .count()
        )
        minute = window_start(F.col("window_start"), MINUTE_MS).alias("minute_start")
        return (
            right_counts.join(left_counts, list(WINDOW_KEYS))
            .groupBy("city", minute)
            .agg(
                F.sum(F.col("n_left") * F.col("count")).alias("n_pairs"),
                F.count_distinct("event_key").alias("n_keys"),
            )
        )

    trigger = WatermarkTrigger(
        WatermarkPolicy(Windows(size_ms), delay_ms), span_ms=MINUTE_MS
    )
    return process_closed_windows(
        [filter_complete_events(left), filter_complete_events(right)],
        trigger,
        count_pairs,
        output,
        run,
    )


def join_arrival_windows(
    left: DataFrame,
    right: DataFrame,
    output: str,
    run: Run,
    size_ms: int = ARRIVAL_WINDOW_MS,
) -> DataFrame:
    """Join two streams by key and window of recorded arrival time."""
    join = _build_event_join(left, right)
    trigger = ArrivalTimeTrigger(Windows(size_ms))
    return process_closed_windows(join.inputs(), trigger, join.pairs, output, run)


def join_clock_windows(
    left: DataFrame,
    right: DataFrame,
    output: str,
    run: Run,
    size_ms: int = ARRIVAL_WINDOW_MS,
) -> DataFrame:
    """Join two live streams by key and processing-time window.

    A record's arrival time is the start of its micro-batch, so the inputs need no ``arrival_ms``
    column. Limit the batch size to what can be read within one window.
    """
    join = _build_event_join(
        *[df.withColumn("arrival_ms", current_time_ms()) for df in (left, right)]
    )
    left_input, right_input = join.inputs()
    # Heartbeats have no key, so they never match; they only close an idle stream's last window.
    inputs = [
        with_heartbeat(left_input).withColumn("arrival_ms", current_time_ms()),
        right_input,
    ]
    trigger = ArrivalTimeTrigger(Windows(size_ms), shared_clock=True)
    return process_closed_windows(
        inputs, trigger, join.pairs, output, run.every(CLOCK_INTERVAL_MS)
    )


def backfill_window_join(
    left: DataFrame,
    right: DataFrame,
    output: str,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Join all historical records, flagging pairs that the streaming join dropped as ``missed``.

    The result overwrites the table at ``output``, so reruns are idempotent.
    """
    flagged = WatermarkPolicy(Windows(size_ms), delay_ms).mark(
        [filter_complete_events(left), filter_complete_events(right)]
    )
    pairs = salted_join(
        _left(flagged, left_late="is_late"),
        _right(flagged, right_late="is_late"),
        WINDOW_KEYS,
    )
    missed = (F.col("left_late") | F.col("right_late")).alias("missed")
    table = TransactionalTable(left.sparkSession, output)
    columns = ["left_seq", "right_seq", *WINDOW_KEYS, "left_payload", "right_payload"]
    table.replace(pairs.select(*columns, missed))
    return table.read()


def trace_join_watermarks(
    left: DataFrame,
    right: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Report both inputs' watermarks just before each record, and whether it is dropped as late.

    The watermark of a finished input is null.
    """
    windows = Windows(size_ms)
    traced = windows.assign(trace_combined_progress(left, right), "event_ms")
    watermark = F.col("newest_ms") - delay_ms
    return traced.select(
        F.when(F.col("input_no") == LEFT, "left").otherwise("right").alias("side"),
        "seq",
        (F.col("newest_by_input")[LEFT] - delay_ms).alias("left_mark"),
        (F.col("newest_by_input")[RIGHT] - delay_ms).alias("right_mark"),
        watermark.alias("watermark_ms"),
        "window_start",
        windows.is_closed(F.col("window_start"), watermark).alias("is_late"),
    )


def find_buffer_hot_spots(
    left: DataFrame,
    right: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = JOIN_WATERMARK_DELAY_MS,
    top: int = 100,
) -> DataFrame:
    """Rank the keys and windows for which the window join has to buffer the most records."""
    flagged = WatermarkPolicy(Windows(size_ms), delay_ms).mark(
        [filter_complete_events(left), filter_complete_events(right)]
    )
    buffer_sizes = (
        flagged.filter(~F.col("is_late"))
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.count_if(F.col("input_no") == LEFT).alias("n_left"),
            F.count_if(F.col("input_no") == RIGHT).alias("n_right"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
    )
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    ranked = top_n_rows(
        buffer_sizes, [(n_left + n_right).desc(), "window_start", "event_key"], top
    )
    n_pairs = (n_left * n_right).alias("n_pairs")
    return ranked.select(
        *WINDOW_KEYS, "place", n_left, n_right, n_pairs, "payload_bytes"
    )
