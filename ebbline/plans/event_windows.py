"""Windowing, watermark and late-data queries on the keyed event stream."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import event_windows, key_counts
from ebbline.plans.common import (
    PRECEDING_ROWS_SQL,
    PAYLOAD_NUMBER_SQL,
    TRACED_EVENTS_SQL,
    complete_sql,
    floor_sql,
    create_run,
)
from ebbline.session import new_scratch_path
from ebbline.sources.tables import read_table, stream_table_unordered, stream_table

_LATE_SQL = "(window_start + 9999 <= newest - 5000)"
_FOLD_SQL = """
    list_reduce(list(payload ORDER BY arrival_ms, seq), lambda a, b: '[' || a || ',' || b || ']')
        AS folded,
    CASE WHEN count(*) = 1 THEN min(event_ms) ELSE 1 END AS mark"""


def _format_local_time_sql(time_ms: str) -> str:
    return f"strftime(epoch_ms({time_ms} + 8 * 3600000), '%Y-%m-%d %H:%M:%S.%g')"


def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to 10-second windows with and without a 3-second offset, adding UTC+8 time strings."""
    return event_windows.assign_windows(read_table(spark, data_dir, "keyed_events"))


WINDOW_ASSIGN_SQL = f"""
    SELECT seq, event_ms, {floor_sql("event_ms", 10000)} AS window_start,
        window_start + 10000 AS window_end,
        {floor_sql("event_ms - 3000", 10000)} + 3000 AS offset_start,
        {_format_local_time_sql("event_ms")} AS event_text,
        {_format_local_time_sql("window_start")} AS start_text
    FROM keyed_events WHERE event_ms IS NOT NULL"""


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum event time, watermark and window at each record."""
    return event_windows.trace_watermark(read_table(spark, data_dir, "keyed_events"))


WATERMARK_TRACE_SQL = f"""
    SELECT seq, event_ms, greatest(newest, event_ms) AS max_event_ms,
        max_event_ms - 5000 AS watermark_ms, window_start, window_start + 10000 AS window_end,
        {_format_local_time_sql("watermark_ms")} AS watermark_text
    FROM {TRACED_EVENTS_SQL}"""


def parallel_source_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late records using the minimum watermark across parallel source readers."""
    return event_windows.trace_parallel_sources(
        read_table(spark, data_dir, "keyed_events")
    )


PARALLEL_SOURCE_WATERMARK_SQL = f"""
    WITH records AS (
        SELECT *, row_number() OVER (ORDER BY arrival_ms, seq) AS place
        FROM {complete_sql("keyed_events")}),
    readers AS (SELECT source_no AS reader, max(place) AS last_place FROM records GROUP BY ALL),
    marks AS (
        SELECT *, greatest(0, max(event_ms) FILTER (source_no = reader) OVER (
            PARTITION BY reader ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 5000 AS mark
        FROM records JOIN readers ON place <= last_place)
    SELECT seq, source_no, min(mark) AS watermark_ms, window_start,
        window_start + 9999 <= min(mark) AS is_late
    FROM marks GROUP BY seq, source_no, window_start"""


def late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records to ``on_time``, ``behind``, ``late`` and ``invalid`` outputs and read them back."""
    events_df = read_table(spark, data_dir, "keyed_events")
    classified_df = event_windows.split_late(
        events_df, new_scratch_path(spark, "late-split")
    )
    return classified_df.select("seq", "status", "window_start", "watermark_ms")


LATE_SPLIT_SQL = f"""
    SELECT seq,
        CASE WHEN newest IS NULL THEN 'invalid' WHEN {_LATE_SQL} THEN 'late'
            WHEN traced.event_ms < newest - 5000 THEN 'behind' ELSE 'on_time' END AS status,
        window_start, newest - 5000 AS watermark_ms
    FROM keyed_events LEFT JOIN {TRACED_EVENTS_SQL} traced USING (seq)"""


def stream_window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold payloads per key and 10-second window, dropping late records."""
    events_df = stream_table(spark, data_dir, "keyed_events")
    return event_windows.fold_windows(events_df, *create_run(spark, "window-fold"))


STREAM_WINDOW_FOLD_SQL = f"""
    SELECT event_key, window_start, {_FOLD_SQL}
    FROM {TRACED_EVENTS_SQL} WHERE NOT {_LATE_SQL} GROUP BY event_key, window_start"""


def stream_window_custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the level per key and 10-second window, ignoring changes of 10 or less."""
    events_df = stream_table(spark, data_dir, "keyed_events")
    return event_windows.track_levels(events_df, *create_run(spark, "levels"))


STREAM_WINDOW_CUSTOM_REDUCE_SQL = f"""
    WITH readings AS (
        SELECT *, ({PAYLOAD_NUMBER_SQL})::BIGINT AS number,
            greatest(0, max(event_ms) OVER (ORDER BY arrival_ms, seq {PRECEDING_ROWS_SQL})) AS newest
        FROM {complete_sql("keyed_events")} WHERE number IS NOT NULL),
    reduced AS (
        SELECT event_key, window_start, count(*) AS n_readings, list_reduce(
            list([number, 0] ORDER BY arrival_ms, seq),
            lambda a, b: CASE WHEN abs(b[1] - a[1]) > 10 THEN [b[1], a[2] + 1] ELSE a END) AS state
        FROM readings WHERE NOT {_LATE_SQL} GROUP BY event_key, window_start)
    SELECT event_key, window_start, state[1] AS level, state[2] AS n_changes, n_readings
    FROM reduced"""


def window_fold_longer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window fold with 100 ms of extra watermark delay and count the records no longer late."""
    return event_windows.refold_windows(read_table(spark, data_dir, "keyed_events"))


WINDOW_FOLD_LONGER_DELAY_SQL = f"""
    SELECT event_key, window_start, {_FOLD_SQL}, count(*) FILTER {_LATE_SQL} AS n_rescued
    FROM {TRACED_EVENTS_SQL} WHERE window_start + 9999 > newest - 5100
    GROUP BY event_key, window_start"""


def window_firing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window with its firing order and the record that triggered it."""
    return event_windows.log_firings(read_table(spark, data_dir, "keyed_events"))


WINDOW_FIRING_LOG_SQL = f"""
    WITH traced AS {TRACED_EVENTS_SQL},
    windows AS (
        SELECT window_start, count(*) AS n_records FROM traced WHERE NOT {_LATE_SQL} GROUP BY ALL)
    SELECT windows.window_start, row_number() OVER (ORDER BY windows.window_start) AS fire_no,
        n_records, seq AS fired_by_seq, arrival_ms AS fired_at_ms
    FROM windows ASOF LEFT JOIN (FROM traced WHERE event_ms > newest) advances
        ON windows.window_start + 9999 <= advances.event_ms - 5000"""


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key in 10-second windows that slide every 2 seconds."""
    return event_windows.count_sliding_windows(
        read_table(spark, data_dir, "keyed_events")
    )


SLIDING_WINDOW_COUNT_SQL = f"""
    SELECT event_key, window_start, count(*) AS n_records
    FROM (
        SELECT event_key, newest,
            {floor_sql("event_ms", 2000)} - 2000 * unnest(range(5)) AS window_start
        FROM {TRACED_EVENTS_SQL})
    WHERE NOT {_LATE_SQL} GROUP BY ALL"""


def stream_window_count_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key and window using a lagging watermark, so late records may be included."""
    events_df = stream_table(spark, data_dir, "keyed_events")
    return event_windows.count_windows_leniently(
        events_df, *create_run(spark, "lenient-count")
    )


def open_window_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the number of buffered records and open keyed windows every 3 seconds."""
    return event_windows.gauge_open_windows(read_table(spark, data_dir, "keyed_events"))


OPEN_WINDOW_GAUGE_SQL = f"""
    WITH traced AS (SELECT *, {floor_sql("arrival_ms", 3000)} AS bucket FROM {TRACED_EVENTS_SQL}),
    samples AS (
        SELECT bucket AS bucket_start, max(greatest(newest, event_ms)) - 5000 AS watermark
        FROM traced GROUP BY ALL)
    SELECT bucket_start, count(seq) AS n_waiting,
        count(DISTINCT (event_key, window_start)) FILTER (seq IS NOT NULL) AS n_windows
    FROM samples LEFT JOIN traced ON bucket <= bucket_start AND window_start + 9999 > watermark
    GROUP BY ALL"""


def late_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time window counts, then merge the late records into them."""
    counts_path = new_scratch_path(spark, "window-counts")
    late_path = new_scratch_path(spark, "late-records")
    event_windows.publish_window_counts(
        read_table(spark, data_dir, "keyed_events"), counts_path, late_path
    )
    return event_windows.repair_window_counts(spark, counts_path, late_path)


LATE_REPAIR_MERGE_SQL = f"""
    SELECT event_key, window_start, count(*) AS n_records, count(*) FILTER {_LATE_SQL} AS n_late,
        CASE n_late WHEN 0 THEN 'unchanged' WHEN n_records THEN 'inserted' ELSE 'updated' END
            AS outcome
    FROM {TRACED_EVENTS_SQL} GROUP BY event_key, window_start"""


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per key at each record."""
    return key_counts.log_running_counts(read_table(spark, data_dir, "keyed_events"))


RUNNING_COUNT_SQL = """
    SELECT seq, event_key,
        row_number() OVER (PARTITION BY event_key ORDER BY arrival_ms, seq) AS n_so_far
    FROM keyed_events WHERE event_key IS NOT NULL"""


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running count per key for each record in the stream."""
    events_df = stream_table(spark, data_dir, "keyed_events")
    return key_counts.stream_running_counts(
        events_df, *create_run(spark, "running-count")
    )


STREAM_RUNNING_COUNT_SQL = RUNNING_COUNT_SQL


def stream_parallel_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count per key across two source replicas that each emit the full stream."""
    events_df = stream_table_unordered(spark, data_dir, "keyed_events")
    return key_counts.count_keys(
        events_df, *create_run(spark, "key-count"), source_copies=2
    )


STREAM_PARALLEL_KEY_COUNT_SQL = """
    SELECT event_key, 2 * count(*) AS n_records
    FROM keyed_events WHERE event_key IS NOT NULL GROUP BY ALL"""


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the sequence number and arrival time of the first occurrence."""
    events_df = stream_table(spark, data_dir, "keyed_events")
    return key_counts.drop_resends(events_df, *create_run(spark, "distinct-events"))


STREAM_DISTINCT_EVENTS_SQL = f"""
    SELECT event_key, payload, event_ms, seq AS first_seq, arrival_ms AS first_arrival_ms
    FROM {complete_sql("keyed_events")}
    QUALIFY row_number() OVER (
        PARTITION BY event_key, payload, event_ms ORDER BY arrival_ms, seq) = 1"""
