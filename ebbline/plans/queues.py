"""Backlog metrics for the work queues."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import queues
from ebbline.plans.common import floor_sql, create_run
from ebbline.sources.tables import (
    LIVE_PORTION_BYTES_PER_CORE,
    read_table,
    stream_table_unordered,
)


def pending_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the number of pending jobs per queue every 3 seconds."""
    return queues.gauge_pending(read_table(spark, data_dir, "queue_log"))


PENDING_GAUGE_SQL = f"""
    WITH changes AS (
        SELECT queue_name, {floor_sql("at_ms + 2999", 3000)} AS tick_ms,
            sum(CASE queue_op WHEN 'add' THEN 1 ELSE -1 END) AS change
        FROM (SELECT DISTINCT * FROM queue_log)
        WHERE queue_name IS NOT NULL AND queue_op IN ('add', 'remove') GROUP BY ALL),
    ticks AS (
        SELECT queue_name, unnest(generate_series(min(tick_ms), max(tick_ms), 3000)) AS tick_ms
        FROM changes GROUP BY queue_name)
    SELECT queue_name, tick_ms,
        (sum(change) OVER (PARTITION BY queue_name ORDER BY tick_ms))::BIGINT AS pending
    FROM ticks LEFT JOIN changes USING (queue_name, tick_ms)"""


def live_pending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue log and return the pending-job metrics reported during the run."""
    queue_log_df = stream_table_unordered(
        spark, data_dir, "queue_log", LIVE_PORTION_BYTES_PER_CORE
    )
    return queues.report_pending(queue_log_df, *create_run(spark, "pending-report"))
