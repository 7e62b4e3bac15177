"""Window joins between the keyed event stream and the city event stream."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import window_joins
from ebbline.plans.common import (
    MERGED_EVENTS_SQL,
    complete_sql,
    floor_sql,
    create_run,
    merged_inputs_sql,
)
from ebbline.session import new_scratch_path
from ebbline.sources.tables import (
    LIVE_PORTION_BYTES_PER_CORE,
    read_table,
    stream_table_unordered,
    stream_table,
)

INPUT_TABLES = ("keyed_events", "city_events")

_LATE_SQL = "(window_start + 9999 <= newest - 5100)"
_ON_TIME_INPUTS_SQL = f"""
    kept AS (FROM merged WHERE NOT {_LATE_SQL}),
    l AS (FROM kept WHERE input_no = 0),
    r AS (FROM kept WHERE input_no = 1)"""


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in INPUT_TABLES]


def _stream_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [stream_table(spark, data_dir, table) for table in INPUT_TABLES]


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on-time records on key and 10-second event-time window."""
    output_path, run = create_run(spark, "window-join")
    joined_df = window_joins.join_event_windows(
        *_stream_inputs(spark, data_dir), output_path, run
    )
    return joined_df.drop("window_start")


STREAM_WINDOW_JOIN_SQL = f"""
    WITH merged AS {MERGED_EVENTS_SQL}, {_ON_TIME_INPUTS_SQL}
    SELECT l.seq AS left_seq, r.seq AS right_seq, event_key, l.payload AS left_payload,
        r.payload AS right_payload, l.event_ms AS left_ms, r.event_ms AS right_ms
    FROM l JOIN r USING (event_key, window_start)"""


def stream_idle_input_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window join, excluding an input idle for over 10 seconds from the watermark."""
    output_path, run = create_run(spark, "idle-input-join")
    joined_df = window_joins.join_despite_idle_input(
        *_stream_inputs(spark, data_dir), output_path, run
    )
    return joined_df.select(
        "left_seq", "right_seq", "event_key", "window_start", *joined_df.columns[4:]
    )


def _input_state_sql(input_no: int) -> str:
    input_filter = f"FILTER (input_no = {input_no})"
    return f"""
        greatest(0, max(event_ms) {input_filter} OVER so_far) AS mark_{input_no},
        coalesce(place >= max(place) {input_filter} OVER (), true) AS ended_{input_no},
        arrival_ms - coalesce(max(arrival_ms) {input_filter} OVER so_far, min(arrival_ms) OVER ()) > 10000
            AS silent_{input_no}"""


STREAM_IDLE_INPUT_JOIN_SQL = f"""
    WITH states AS (
        SELECT *, {_input_state_sql(0)}, {_input_state_sql(1)}
        FROM {MERGED_EVENTS_SQL} WINDOW so_far AS (ORDER BY place)),
    marked AS (
        SELECT *, max(least(
            CASE WHEN NOT ended_0 AND (ended_1 OR NOT silent_0) THEN mark_0 END,
            CASE WHEN NOT ended_1 AND (ended_0 OR NOT silent_1) THEN mark_1 END,
            9223372036854775807)) OVER (ORDER BY place) - 5100 AS reach
        FROM states),
    closers AS (SELECT reach, min(place) AS place, min(arrival_ms) AS at_ms FROM marked GROUP BY 1),
    kept AS (
        SELECT marked.*, closers.at_ms
        FROM marked ASOF JOIN closers ON marked.window_start + 9999 <= closers.reach
        WHERE marked.place <= closers.place AND window_start + 9999 > -5100)
    SELECT l.seq AS left_seq, r.seq AS right_seq, event_key, window_start,
        l.payload AS left_payload, r.payload AS right_payload,
        l.event_ms AS left_ms, r.event_ms AS right_ms, l.at_ms AS closed_at_ms
    FROM (FROM kept WHERE input_no = 0) l
        JOIN (FROM kept WHERE input_no = 1) r USING (event_key, window_start)"""


def stream_reveal_click_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join impressions (reveals) to clicks on user, feed item and 10-second event-time window."""
    actions_df = stream_table(spark, data_dir, "feed_actions")
    return window_joins.join_reveals_to_clicks(
        actions_df, *create_run(spark, "reveal-click-join")
    )


def _actions_of_type_sql(action_type: str) -> str:
    return f"""(
        SELECT DISTINCT action_id AS seq, arrival_ms, event_ms, user_id, feed_id, attrs,
            {floor_sql("event_ms", 10000)} AS window_start
        FROM feed_actions WHERE action_type = '{action_type}'
            AND user_id IS NOT NULL AND feed_id IS NOT NULL AND event_ms IS NOT NULL)"""


STREAM_REVEAL_CLICK_JOIN_SQL = f"""
    WITH merged AS {merged_inputs_sql(*map(_actions_of_type_sql, ("reveal", "click")))},
    {_ON_TIME_INPUTS_SQL}
    SELECT l.seq AS reveal_id, r.seq AS click_id, user_id, feed_id, window_start,
        l.event_ms AS reveal_ms, r.event_ms AS click_ms, r.event_ms - l.event_ms AS reaction_ms,
        l.attrs AS reveal_attrs
    FROM l JOIN r USING (user_id, feed_id, window_start)"""


def stream_window_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window join as a full outer join, keeping unmatched on-time records."""
    output_path, run = create_run(spark, "outer-join")
    return window_joins.outer_join_event_windows(
        *_stream_inputs(spark, data_dir), output_path, run
    )


STREAM_WINDOW_OUTER_JOIN_SQL = f"""
    WITH merged AS {MERGED_EVENTS_SQL}, {_ON_TIME_INPUTS_SQL}
    SELECT event_key, window_start, l.seq AS left_seq, r.seq AS right_seq,
        coalesce(l.payload, 'null') AS left_payload, coalesce(r.payload, 'null') AS right_payload
    FROM l FULL JOIN r USING (event_key, window_start)"""


def stream_three_way_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keyed events, city events and feed actions on device key and window."""
    actions_df = stream_table(spark, data_dir, "feed_actions")
    output_path, run = create_run(spark, "three-way-join")
    return window_joins.join_three_streams(
        *_stream_inputs(spark, data_dir), actions_df, output_path, run
    )


_ACTIONS_SQL = f"""(
    SELECT DISTINCT action_id AS seq, arrival_ms, event_key, action_type, event_ms,
        {floor_sql("event_ms", 10000)} AS window_start
    FROM feed_actions WHERE event_key IS NOT NULL AND event_ms IS NOT NULL)"""

STREAM_THREE_WAY_WINDOW_JOIN_SQL = f"""
    WITH merged AS {merged_inputs_sql(*map(complete_sql, INPUT_TABLES), _ACTIONS_SQL)}, {_ON_TIME_INPUTS_SQL}
    SELECT l.seq AS left_seq, r.seq AS right_seq, a.seq AS action_id, event_key, window_start,
        l.payload AS left_payload, r.payload AS right_payload, a.action_type
    FROM l JOIN r USING (event_key, window_start)
        JOIN (FROM kept WHERE input_no = 2) a USING (event_key, window_start)"""


def stream_join_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the window join's pairs and distinct keys per city and minute."""
    output_path, run = create_run(spark, "city-totals")
    return window_joins.total_pairs_per_city(
        *_stream_inputs(spark, data_dir), output_path, run
    )


STREAM_JOIN_CITY_TOTALS_SQL = f"""
    WITH merged AS {MERGED_EVENTS_SQL}, {_ON_TIME_INPUTS_SQL}
    SELECT r.payload AS city, {floor_sql("window_start", 60000)} AS minute_start,
        count(*) AS n_pairs, count(DISTINCT event_key) AS n_keys
    FROM l JOIN r USING (event_key, window_start) GROUP BY ALL"""


def stream_arrival_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records on key and 5-second arrival-time window."""
    output_path, run = create_run(spark, "arrival-join")
    return window_joins.join_arrival_windows(
        *_stream_inputs(spark, data_dir), output_path, run
    )


STREAM_ARRIVAL_WINDOW_JOIN_SQL = f"""
    SELECT l.seq AS left_seq, r.seq AS right_seq,
        {floor_sql("l.arrival_ms", 5000)} AS window_start, l.event_key,
        l.payload AS left_payload, r.payload AS right_payload,
        l.event_ms AS left_ms, r.event_ms AS right_ms
    FROM {complete_sql("keyed_events")} l JOIN {complete_sql("city_events")} r
        ON l.event_key = r.event_key
        AND {floor_sql("l.arrival_ms", 5000)} = {floor_sql("r.arrival_ms", 5000)}"""


def live_clock_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records on key and 5-second processing-time window."""
    streams = [
        stream_table_unordered(spark, data_dir, table, LIVE_PORTION_BYTES_PER_CORE)
        for table in INPUT_TABLES
    ]
    return window_joins.join_clock_windows(*streams, *create_run(spark, "clock-join"))


def window_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window join over all history, flagging pairs the streaming join missed."""
    output_path = new_scratch_path(spark, "join-backfill")
    return window_joins.backfill_window_join(
        *_read_inputs(spark, data_dir), output_path
    )


WINDOW_JOIN_BACKFILL_SQL = f"""
    WITH classified AS (SELECT *, {_LATE_SQL} AS is_late FROM {MERGED_EVENTS_SQL})
    SELECT l.seq AS left_seq, r.seq AS right_seq, event_key, window_start,
        l.payload AS left_payload, r.payload AS right_payload, l.is_late OR r.is_late AS missed
    FROM (FROM classified WHERE input_no = 0) l
        JOIN (FROM classified WHERE input_no = 1) r USING (event_key, window_start)"""


def two_input_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the watermarks of both window join inputs at every record."""
    return window_joins.trace_join_watermarks(*_read_inputs(spark, data_dir))


TWO_INPUT_WATERMARK_TRACE_SQL = f"""
    SELECT ['left', 'right'][input_no + 1] AS side, seq, newest_0 - 5100 AS left_mark,
        newest_1 - 5100 AS right_mark, newest - 5100 AS watermark_ms, window_start,
        {_LATE_SQL} AS is_late
    FROM {MERGED_EVENTS_SQL}"""


def join_buffer_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 (key, window) groups with the most records buffered in join state."""
    return window_joins.find_buffer_hot_spots(*_read_inputs(spark, data_dir))


JOIN_BUFFER_HOT_SPOTS_SQL = f"""
    SELECT event_key, window_start,
        row_number() OVER (ORDER BY count(*) DESC, window_start, event_key)::INTEGER AS place,
        count(*) FILTER (input_no = 0) AS n_left, count(*) FILTER (input_no = 1) AS n_right,
        n_left * n_right AS n_pairs, sum(strlen(payload))::BIGINT AS payload_bytes
    FROM {MERGED_EVENTS_SQL} WHERE NOT {_LATE_SQL}
    GROUP BY event_key, window_start ORDER BY 3 LIMIT 100"""
