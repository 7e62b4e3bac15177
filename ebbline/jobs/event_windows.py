"""Event-time windowing jobs over a single stream of keyed events, with exact late-data tracking.

Events follow the ``keyed_events`` table schema. Unless a job documents otherwise, records that
contain a null are skipped and duplicates are not removed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numbers import parse_int
from ebbline.functions.time import format_timestamp_ms, window_start
from ebbline.jobs.events import (
    WATERMARK_DELAY_MS,
    WINDOW_KEYS,
    WINDOW_MS,
    filter_complete_events,
    is_complete,
    traced,
)
from ebbline.operators.arrivals import ARRIVAL_ORDER, MAX_POSITION, interleave_inputs
from ebbline.operators.blocks import GridBlocks, sample_blocks
from ebbline.operators.folds import bracket_fold
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.merging import merge_partial_records
from ebbline.operators.running import RunningAggregate, with_row_number, with_running
from ebbline.operators.watermarks import with_min_source_progress
from ebbline.operators.windows import Windows
from ebbline.session import materialize
from ebbline.sinks.outputs import write_routes
from ebbline.sinks.tables import COMMIT_NO, TransactionalTable, KeyedTable
from ebbline.streaming.aggregates import aggregate_windows
from ebbline.streaming.closed_windows import WatermarkTrigger, process_closed_windows
from ebbline.streaming.keyed_windows import KeyedStream, reduce_windows
from ebbline.streaming.runs import Run

EXTENDED_WATERMARK_DELAY_MS = 5_100
TIME_ZONE = "+08:00"


def assign_windows(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    offset_ms: int = 3_000,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Assign timestamped events to windows, with and without an offset, and format local times."""
    event_ms = F.col("event_ms")
    start = F.col("window_start")
    return (
        Windows(size_ms)
        .assign(events.filter(event_ms.isNotNull()), "event_ms")
        .select(
            "seq",
            "event_ms",
            "window_start",
            (start + size_ms).alias("window_end"),
            window_start(event_ms, size_ms, offset_ms).alias("offset_start"),
            format_timestamp_ms(event_ms, zone).alias("event_text"),
            format_timestamp_ms(start, zone).alias("start_text"),
        )
    )


def trace_watermark(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    zone: str = TIME_ZONE,
) -> DataFrame:
    """Return each record's window, and the max event time and watermark just after it arrives."""
    windowed_df = Windows(size_ms).assign(traced(events), "event_ms")
    max_event_ms = F.greatest("newest_ms", "event_ms")
    return windowed_df.select(
        "seq",
        "event_ms",
        max_event_ms.alias("max_event_ms"),
        (max_event_ms - delay_ms).alias("watermark_ms"),
        "window_start",
        (F.col("window_start") + size_ms).alias("window_end"),
        format_timestamp_ms(max_event_ms - delay_ms, zone).alias("watermark_text"),
    )


def trace_parallel_sources(
    events: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Flag late records using the minimum watermark across parallel source readers."""
    windows = Windows(size_ms)
    watermark = F.col("slowest_ms") - delay_ms
    progress_df = with_min_source_progress(
        events.filter(is_complete()), sample_blocks(events, ARRIVAL_ORDER)
    )
    return windows.assign(progress_df, "event_ms").select(
        "seq",
        "source_no",
        watermark.alias("watermark_ms"),
        "window_start",
        windows.is_closed(F.col("window_start"), watermark).alias("is_late"),
    )


def split_late(
    events: DataFrame,
    output: str,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Write kept, late and invalid records to separate directories so none is silently dropped.

    A kept record's ``status`` is ``on_time``, or ``behind`` if it was below the watermark but its
    window was still open. Records with a null are ``invalid`` and do not affect other records.
    """
    windows = Windows(size_ms)
    watermark = F.col("newest_ms") - delay_ms
    is_late = windows.is_closed(F.col("window_start"), watermark)
    status = F.when(is_late, "late").when(F.col("event_ms") < watermark, "behind")
    classified_df = windows.assign(traced(events), "event_ms").select(
        *events.columns,
        "window_start",
        watermark.alias("watermark_ms"),
        status.otherwise("on_time").alias("status"),
        F.when(is_late, "late").otherwise("kept").alias("fate"),
    )
    invalid_df = events.filter(~is_complete()).withColumns(
        dict.fromkeys(("status", "fate"), F.lit("invalid"))
    )
    return write_routes(
        classified_df.unionByName(invalid_df, allowMissingColumns=True), "fate", output
    )


def _aggregate_windows(
    kept: DataFrame, most_rows: int, sums: Sequence[str] = ()
) -> DataFrame:
    folded_df = bracket_fold(
        kept, WINDOW_KEYS, ARRIVAL_ORDER, "payload", sums, ["event_ms"], most_rows
    )
    mark = F.when(F.col("n_values") == 1, F.col("event_ms")).otherwise(1)
    return folded_df.select(*WINDOW_KEYS, "folded", mark.alias("mark"), *sums)


def fold_windows(
    events: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Fold streaming payloads per key and window, dropping exactly the late records.

    ``folded`` nests the payloads in arrival order, as in ``[[x,y],z]``. ``mark`` is the event
    time if the window has a single record, and 1 otherwise. For a custom fold function, use
    ``reduce_windows``.
    """
    trigger = WatermarkTrigger(WatermarkPolicy(Windows(size_ms), delay_ms))
    return process_closed_windows(
        [filter_complete_events(events)], trigger, _aggregate_windows, output, run
    )


def track_levels(
    events: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    tolerance: int = 10,
) -> DataFrame:
    """Track numeric payloads per key and window, ignoring changes within ``tolerance``.

    ``level`` starts at the first reading and is replaced by any reading that differs from it by
    more than ``tolerance``. ``n_changes`` counts these updates and ``n_readings`` counts all
    readings. Records with non-numeric payloads are skipped entirely.
    """

    def make_state(level: Column, n_changes: Column, n_readings: Column) -> Column:
        fields = {"level": level, "n_changes": n_changes, "n_readings": n_readings}
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def update_state(acc: Column, reading: Column) -> Column:
        has_changed = F.abs(reading["level"] - acc["level"]) > tolerance
        level = F.when(has_changed, reading["level"]).otherwise(acc["level"])
        return make_state(
            level, acc["n_changes"] + has_changed.cast("int"), acc["n_readings"] + 1
        )

    number = parse_int(F.col("payload"))
    readings = KeyedStream(events.filter(number.isNotNull()))
    initial_state = make_state(number, F.lit(0), F.lit(1))
    levels_df = reduce_windows(
        readings, initial_state, update_state, output, run, size_ms, delay_ms
    )
    return levels_df.select(*WINDOW_KEYS, "folded.*")


def refold_windows(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    longer_delay_ms: int = EXTENDED_WATERMARK_DELAY_MS,
) -> DataFrame:
    """Recompute the fold with a longer delay; ``n_rescued`` counts records no longer late."""
    windows = Windows(size_ms)
    extended_policy = WatermarkPolicy(windows, longer_delay_ms)
    baseline_df = (
        WatermarkPolicy(windows, delay_ms)
        .mark([filter_complete_events(events)])
        .withColumn("n_rescued", F.col("is_late").cast("int"))
        .drop("closed_at")
    )
    timeline = extended_policy.timeline(
        interleave_inputs([filter_complete_events(events)])
    )
    on_time_df = extended_policy.classify(baseline_df, timeline, timeline.last).filter(
        ~F.col("is_late")
    )
    return _aggregate_windows(on_time_df, timeline.most_records, ["n_rescued"])


def log_firings(
    events: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """List the windows in firing order, with the record that triggered each one.

    The triggering record is null for windows that are only flushed at the end of the input.
    """
    marked_df = WatermarkPolicy(Windows(size_ms), delay_ms).mark(
        [filter_complete_events(events)]
    )
    trigger_position = F.nullif("closed_at", MAX_POSITION.column())
    firings_df = (
        marked_df.filter(~F.col("is_late"))
        .groupBy(
            "window_start",
            trigger_position["seq"].alias("fired_by_seq"),
            trigger_position["arrival_ms"].alias("fired_at_ms"),
        )
        .agg(F.count("*").alias("n_records"))
    )
    blocks = GridBlocks("window_start", size_ms)
    return with_row_number(
        materialize(firings_df), ["window_start"], blocks, "fire_no"
    ).select("window_start", "fire_no", "n_records", "fired_by_seq", "fired_at_ms")


def count_sliding_windows(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    slide_ms: int = 2_000,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Count records per key and sliding window; a record is dropped only from closed windows."""
    marked_df = WatermarkPolicy(Windows(size_ms, slide_ms), delay_ms).mark(
        [filter_complete_events(events)]
    )
    on_time_df = marked_df.filter(~F.col("is_late"))
    return on_time_df.groupBy(*WINDOW_KEYS).agg(F.count("*").alias("n_records"))


def count_windows_leniently(
    events: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Count streaming records per key and window using Spark's built-in watermark.

    Spark's watermark is never ahead of the exact one, so no on-time record is dropped, but late
    records may still be counted. In exchange, the state is a single count per open window.
    """
    event_times_df = filter_complete_events(events).select("event_key", "event_ms")
    aggregations = {"n_records": F.count("*")}
    keys = ["event_key"]
    return aggregate_windows(
        event_times_df, keys, "event_ms", aggregations, output, run, size_ms, delay_ms
    )


def gauge_open_windows(
    events: DataFrame,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    period_ms: int = 3_000,
) -> DataFrame:
    """Count buffered records and open keyed windows at the end of each period with traffic."""
    marked_df = WatermarkPolicy(Windows(size_ms), delay_ms).mark(
        [filter_complete_events(events)]
    )
    intervals_df = marked_df.withColumns(
        {
            "enters": window_start(F.col("arrival_ms"), period_ms),
            "leaves": window_start(
                F.nullif("closed_at", MAX_POSITION.column())["arrival_ms"], period_ms
            ),
        }
    )
    is_on_time = ~F.col("is_late")
    record_counts_df = intervals_df.groupBy("enters", "leaves").agg(
        F.count_if(is_on_time).alias("n_waiting"), F.lit(0).alias("n_windows")
    )
    keyed_windows_df = (
        intervals_df.filter(is_on_time)
        .groupBy(*WINDOW_KEYS, "leaves")
        .agg(F.min("enters").alias("enters"))
        .select(
            "enters", "leaves", F.lit(0).alias("n_waiting"), F.lit(1).alias("n_windows")
        )
    )

    gauge_cols = ("n_waiting", "n_windows")
    signed_bounds = F.stack(F.lit(2), "enters", F.lit(1), "leaves", F.lit(-1)).alias(
        "bucket_start", "sign"
    )
    deltas_df = (
        record_counts_df.unionByName(keyed_windows_df)
        .select(signed_bounds, *gauge_cols)
        .filter(F.col("bucket_start").isNotNull())
        .groupBy("bucket_start")
        .agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in gauge_cols])
    )
    running_sums = {name: RunningAggregate(F.sum, F.col(name)) for name in gauge_cols}
    return with_running(
        deltas_df, ["bucket_start"], GridBlocks("bucket_start", period_ms), running_sums
    )


def window_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ``n_on_time`` and ``n_late`` counts per key and window.

    Each count is overwritten independently rather than incremented, so writes are idempotent.
    """
    count_cols = ("n_on_time", "n_late")
    return KeyedTable(
        spark,
        path,
        lambda df: merge_partial_records(df, WINDOW_KEYS, [COMMIT_NO], count_cols),
    )


def _count_by_lateness(marked_df: DataFrame) -> DataFrame:
    return marked_df.groupBy(*WINDOW_KEYS).agg(
        F.count_if(~F.col("is_late")).alias("n_on_time"),
        F.count_if("is_late").alias("n_late"),
    )


def publish_window_counts(
    events: DataFrame,
    output: str,
    late_records: str,
    size_ms: int = WINDOW_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Upsert on-time counts per key and window, and write late records to a separate table."""
    spark = events.sparkSession
    marked_df = WatermarkPolicy(Windows(size_ms), delay_ms).mark(
        [filter_complete_events(events)]
    )
    table = window_count_table(spark, output)
    table.upsert(_count_by_lateness(marked_df.filter(~F.col("is_late"))))
    TransactionalTable(spark, late_records).replace(
        marked_df.filter("is_late").drop("input_no")
    )
    return table.read()


def repair_window_counts(
    spark: SparkSession, output: str, late_records: str
) -> DataFrame:
    """Merge the stored late records into the published counts and report each row's outcome."""
    table = window_count_table(spark, output)
    table.upsert(_count_by_lateness(TransactionalTable(spark, late_records).read()))
    n_on_time = F.col("n_on_time")
    n_late = F.col("n_late")
    outcome = (
        F.when(n_late == 0, "unchanged")
        .when(n_on_time == 0, "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *WINDOW_KEYS,
        (n_on_time + n_late).alias("n_records"),
        "n_late",
        outcome.alias("outcome"),
    )
