"""Metrics and estimates for tuning window size, watermark delay and state size."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import delay_tuning, traffic_profile
from ebbline.plans.common import (
    PRECEDING_ROWS_SQL,
    MERGED_EVENTS_SQL,
    TRACED_EVENTS_SQL,
    complete_sql,
    floor_sql,
)
from ebbline.sources.tables import read_table

_DELAYS_SQL = "unnest([0, 1000, 5000, 5100, 10000, 30000, 60000]::BIGINT[]) AS delay_ms"


def delay_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late records for each of 28 combinations of window size and watermark delay."""
    return delay_tuning.sweep_window_delays(read_table(spark, data_dir, "keyed_events"))


DELAY_WINDOW_SWEEP_SQL = f"""
    WITH sizes AS (SELECT unnest([2000, 5000, 10000, 60000]::BIGINT[]) AS size_ms)
    SELECT size_ms, delay_ms, count(seq) AS n_records,
        count(*) FILTER ({floor_sql("event_ms", "size_ms")} + size_ms - 1 <= newest - delay_ms)
            AS n_late,
        n_late / nullif(n_records, 0) AS late_share
    FROM (SELECT size_ms, {_DELAYS_SQL} FROM sizes) LEFT JOIN {TRACED_EVENTS_SQL} ON true
    GROUP BY size_ms, delay_ms"""


def join_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and pairs the window join drops at each of seven watermark delays."""
    return delay_tuning.sweep_join_delays(
        read_table(spark, data_dir, "keyed_events"),
        read_table(spark, data_dir, "city_events"),
    )


JOIN_DELAY_SWEEP_SQL = f"""
    WITH classified AS (
        SELECT *, window_start + 9999 <= newest - delay_ms AS is_late
        FROM (SELECT *, {_DELAYS_SQL} FROM {MERGED_EVENTS_SQL})),
    records AS (
        SELECT delay_ms, count(*) FILTER (is_late AND input_no = 0) AS n_late_left,
            count(*) FILTER (is_late AND input_no = 1) AS n_late_right
        FROM classified GROUP BY ALL),
    pairs AS (
        SELECT delay_ms, count(*) FILTER (NOT l.is_late AND NOT r.is_late) AS n_pairs,
            count(*) FILTER (l.is_late OR r.is_late) AS n_lost_pairs
        FROM (FROM classified WHERE input_no = 0) l
            JOIN (FROM classified WHERE input_no = 1) r USING (delay_ms, event_key, window_start)
        GROUP BY ALL)
    SELECT delay_ms, coalesce(COLUMNS('^n_'), 0)
    FROM (SELECT {_DELAYS_SQL})
        LEFT JOIN records USING (delay_ms) LEFT JOIN pairs USING (delay_ms)"""


def lossless_delay_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's current late count and the minimum watermark delay that drops nothing."""
    return delay_tuning.find_lossless_delays(
        read_table(spark, data_dir, "keyed_events")
    )


LOSSLESS_DELAY_PER_KEY_SQL = f"""
    SELECT event_key, count(*) AS n_records,
        count(*) FILTER (window_start + 9999 <= newest - 5000) AS n_late,
        greatest(0, max(newest - window_start - 9998)) AS lossless_delay_ms
    FROM {TRACED_EVENTS_SQL} GROUP BY ALL"""


def source_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a watermark delay per source that drops at most 1%, and evaluate it on later traffic."""
    return delay_tuning.learn_source_delays(read_table(spark, data_dir, "keyed_events"))


SOURCE_DELAY_MODEL_SQL = f"""
    WITH records AS (
        SELECT source_no,
            2 * arrival_ms <= min(arrival_ms) OVER () + max(arrival_ms) OVER () AS train,
            greatest(0, max(event_ms) OVER (
                PARTITION BY source_no ORDER BY arrival_ms, seq {PRECEDING_ROWS_SQL})) AS newest,
            greatest(0, newest - window_start - 9998) AS needed
        FROM {complete_sql("keyed_events")}),
    learnt AS (
        SELECT source_no, list(needed ORDER BY needed DESC)[count(*) // 100 + 1] AS delay_ms
        FROM records WHERE train GROUP BY ALL)
    SELECT source_no, delay_ms, count(*) FILTER (train) AS n_train,
        count(*) FILTER (NOT train) AS n_test,
        count(*) FILTER (NOT train AND needed > delay_ms) AS n_test_late
    FROM records JOIN learnt USING (source_no) GROUP BY source_no, delay_ms"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag of each source."""
    return traffic_profile.estimate_lag_quantiles(
        read_table(spark, data_dir, "keyed_events")
    )


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys per 10-second, 1-minute and 1-hour window."""
    return traffic_profile.estimate_active_keys(
        read_table(spark, data_dir, "keyed_events")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that make up at least 1% of either join input, with approximate counts."""
    return traffic_profile.estimate_hot_keys(
        read_table(spark, data_dir, "keyed_events"),
        read_table(spark, data_dir, "city_events"),
    )
