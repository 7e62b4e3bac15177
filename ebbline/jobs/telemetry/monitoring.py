"""Tables updated incrementally from a stream of turbine frames. Late frames are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.jobs.telemetry.frames import (
    FRAME_ID,
    TURBINE,
    VIBRATION_TOPIC,
    parse_frames,
    redeliveries,
)
from ebbline.operators.merging import get_latest_per_key
from ebbline.operators.windows import Windows
from ebbline.sinks.tables import KeyedTable
from ebbline.streaming.copies import for_each_deduplicated_batch
from ebbline.streaming.runs import Run, upsert_updates

CHANNEL_WINDOW_KEYS = (*TURBINE, "channel_id", "window_start")


def track_last_speeds(
    records: DataFrame, output: str, run: Run, topic: str = VIBRATION_TOPIC
) -> DataFrame:
    """Upsert each turbine's latest shaft speed by event time, regardless of delivery order."""
    speeds = (
        parse_frames(records, topic)
        .filter(F.isnotnull("rotate_speed"))
        .select(*TURBINE, "time_ms", F.col("rotate_speed").cast("float"), *FRAME_ID)
    )
    latest = get_latest_per_key(speeds, TURBINE, ["time_ms", *FRAME_ID]).drop(*FRAME_ID)
    return upsert_updates(latest, TURBINE, output, run)


def _merge_peak_stats(stats: DataFrame) -> DataFrame:
    n_readings = F.col("n_readings")
    return stats.groupBy(*CHANNEL_WINDOW_KEYS).agg(
        F.sum(n_readings).alias("n_readings"),
        (F.sum(n_readings * F.col("mean_peak")) / F.sum(n_readings)).alias("mean_peak"),
        F.max("max_peak").alias("max_peak"),
    )


def channel_peak_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``track_channel_peaks`` table, whose upserts merge new and existing statistics."""
    return KeyedTable(spark, path, _merge_peak_stats)


def track_channel_peaks(
    records: DataFrame,
    output: str,
    run: Run,
    size_ms: int = 10_000,
    topic: str = VIBRATION_TOPIC,
) -> DataFrame:
    """Maintain the mean and maximum peak per turbine channel and event-time window."""
    table = run.watched(channel_peak_table(records.sparkSession, output))
    messages = records.filter(F.col("topic") == topic)
    peak = F.col("peak")

    def extract_peaks(batch: DataFrame) -> DataFrame:
        peaks = F.transform_values("channel", lambda _, entry: entry["peak"]).alias(
            "peaks"
        )
        return parse_frames(batch, topic).select(*FRAME_ID, *TURBINE, "time_ms", peaks)

    def aggregate_peaks(frames: DataFrame) -> DataFrame:
        readings = frames.select("*", F.explode("peaks").alias("channel_id", "peak"))
        windowed = Windows(size_ms).assign(readings.filter(peak.isNotNull()), "time_ms")
        initial_stats = {"n_readings": F.lit(1), "mean_peak": peak, "max_peak": peak}
        return _merge_peak_stats(windowed.withColumns(initial_stats))

    def upsert_batch(frames: DataFrame, batch_name: str) -> None:
        table.upsert(aggregate_peaks(frames), batch_name)

    for_each_deduplicated_batch(
        messages, redeliveries(), upsert_batch, run, reduce=extract_peaks
    )
    return table.read(aggregate_peaks(extract_peaks(messages)).schema)
