"""Streaming aggregations that use Spark's built-in watermark and state store."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.files import FileSystemDirectory
from ebbline.operators.windows import Windows
from ebbline.streaming.runs import FINISHED_MESSAGE, Mode, Run, append_to_files

# For watermarking, event times are clamped to about 3,000 years on either side of the Unix epoch.
HORIZON_MS = 10**14
# Two micro-batches are needed: one advances the watermark, and the next emits the closed windows.
END_MARKERS = ("advance", "emit")


def aggregate_windows(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregates: Mapping[str, Column],
    output_path: str,
    run: Run,
    size_ms: int,
    delay_ms: int,
) -> DataFrame:
    """Write each tumbling window's aggregates once, dropping late rows.

    Spark only emits a window after the watermark has passed it. To flush the remaining windows
    when finishing, end markers timestamped after any possible event are sent once the input is
    fully consumed. A row arriving after them fails its micro-batch instead of being dropped.
    """
    spark = stream_df.sparkSession
    marker_dir = FileSystemDirectory(spark, f"{run.checkpoint}/end")
    marker_dir.create()
    end_markers_df = spark.readStream.option("maxFilesPerTrigger", 1).text(
        marker_dir.path
    )
    # Spark's watermark starts at the Unix epoch and would drop older rows, so shift the watermark
    # column forward by a whole number of windows.
    offset_ms = (HORIZON_MS // size_ms + 1) * size_ms
    clamped_ms = F.greatest(F.least(time_column, F.lit(HORIZON_MS)), F.lit(-HORIZON_MS))
    end_marker_ts = F.timestamp_millis(F.lit(3 * offset_ms + delay_ms)).alias("_clock")

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return (
            Windows(size_ms)
            .assign(df, time_column)
            .withColumn("_clock", F.timestamp_millis(clamped_ms + offset_ms))
            .unionByName(end_markers_df.select(end_marker_ts), allowMissingColumns=True)
            .withWatermark("_clock", f"{delay_ms} milliseconds")
            .groupBy(
                *keys, "window_start", F.window("_clock", f"{size_ms} milliseconds")
            )
            .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
            .drop("window")
        )

    if not marker_dir.exists(END_MARKERS[0]):
        if run.mode is not Mode.FINISH:
            return append_to_files(aggregate_by_window(stream_df), output_path, run)
        # The end-marker batches will emit the closed windows, so skip no-data micro-batches.
        drain_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **run.settings,
        }
        append_to_files(
            aggregate_by_window(stream_df),
            output_path,
            replace(run, settings=drain_settings),
        )
    for name in END_MARKERS:
        if not marker_dir.exists(name):
            marker_dir.write_text(name, "end\n")
    no_new_rows_check = F.assert_true(F.isnull(time_column), FINISHED_MESSAGE)
    return append_to_files(
        aggregate_by_window(stream_df.filter(no_new_rows_check.isNull())),
        output_path,
        run,
    )
