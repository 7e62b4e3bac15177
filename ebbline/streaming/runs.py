"""Start a streaming query, await termination, and write its output exactly once."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbline.files import FileSystemDirectory
from ebbline.session import cached, default_settings
from ebbline.sinks.outputs import print_rows
from ebbline.sinks.tables import KeyedTable, last_write_wins

QUERY_SETTINGS = {
    # Keep keyed state in RocksDB instead of on the heap, upload only the changelog on commit,
    # and skip the extra lookup per write that row count tracking requires.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Report empty triggers promptly so a run with a trigger interval can detect it has caught up.
    "spark.sql.streaming.noDataProgressEventInterval": "100ms",
}

FINISHED_MESSAGE = "the input of this checkpoint has been declared finished"

BatchHandler = Callable[[DataFrame, str], object]


class ObservableSink(Protocol):
    """A sink that notifies a callback of the rows written to it."""

    def watch(self, watcher: Callable[[DataFrame], None]) -> None:
        """Register ``watcher`` to receive all subsequent rows after they are written."""


class Mode(Enum):
    """How a job behaves after consuming all available input."""

    FINISH = "finish"
    """Treat the input as ended: flush the open windows and stop."""
    PAUSE = "pause"
    """Stop and retain the open windows for the next run."""
    FOLLOW = "follow"
    """Keep waiting for new input until the query is stopped."""


@dataclass(frozen=True)
class Run:
    """Checkpoint location, run mode and trigger configuration for a streaming job.

    Rerunning a job with the same checkpoint and output resumes where it stopped.
    """

    checkpoint: str
    mode: Mode = Mode.FINISH
    interval_ms: int | None = None
    ended_inputs: Sequence[int] = ()
    """Zero-based indices of the window join inputs that will receive no further data."""
    cache_batches: bool = False
    """Cache micro-batches that a job reads repeatedly. Reduces broker load; Parquet needs none."""
    settings: Mapping[str, str] = field(default_factory=dict)
    """Spark settings for this query only. Values set on the session take precedence."""
    printed_rows: int = 0
    """Number of result rows to print per micro-batch. The sink always receives all rows."""

    def ending(self, n_inputs: int) -> Sequence[int]:
        """Return the indices of the inputs that this run marks as ended."""
        return (
            range(n_inputs) if self.mode is Mode.FINISH else sorted(self.ended_inputs)
        )

    def watched[Output: ObservableSink](self, sink: Output) -> Output:
        """Return the sink, set up to print new rows if ``printed_rows`` is nonzero."""
        if self.printed_rows:
            sink.watch(lambda df: print_rows(df, self.printed_rows))
        return sink

    def every(self, interval_ms: int) -> "Run":
        """Return a copy with the given trigger interval, unless one is already set."""
        return replace(self, interval_ms=self.interval_ms or interval_ms)

    def job_id(self, spark: SparkSession) -> str:
        """Get or create a random job ID, stored in the checkpoint and independent of its path."""
        checkpoint_dir = FileSystemDirectory(spark, self.checkpoint)
        if not checkpoint_dir.exists("job-id"):
            checkpoint_dir.write_text("job-id", uuid.uuid4().hex[:12])
        return checkpoint_dir.read_text("job-id")

    def execute(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        """Start the query and block until the run mode's stop condition is met."""
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/query")
        if self.interval_ms is not None:
            writer = writer.trigger(processingTime=f"{self.interval_ms} milliseconds")
        elif self.mode is not Mode.FOLLOW:
            writer = writer.trigger(availableNow=True)
        with default_settings(spark, {**QUERY_SETTINGS, **self.settings}):
            query = writer.start()
        stop_when_caught_up = (
            self.interval_ms is not None and self.mode is not Mode.FOLLOW
        )
        try:
            done = False
            while not done:
                done = query.awaitTermination(0.05 if stop_when_caught_up else 5)
                done = done or (stop_when_caught_up and _has_caught_up(query))
        finally:
            query.stop()

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Run the stream and pass every micro-batch to ``handler``.

        The handler also receives an idempotency key, stable across replays and unique across jobs.
        """
        job_id = self.job_id(stream.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if self.cache_batches else nullcontext():
                handler(batch_df, f"{job_id}-{batch_id}")

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        self.execute(stream.sparkSession, writer)


def _has_caught_up(query: StreamingQuery) -> bool:
    """Return whether the last trigger found no new input, ignoring unbounded rate sources."""
    progress = query.lastProgress
    return progress is not None and all(
        source.startOffset == source.endOffset
        or source.description.startswith("RateStream")
        for source in progress.sources
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null row every second so that an idle stream still triggers micro-batches.

    Use a trigger interval. Without one, Spark processes the whole backlog as one micro-batch.
    """
    heartbeat_df = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    return stream.unionByName(heartbeat_df.select(), allowMissingColumns=True)


@contextmanager
def _print_stream(stream: DataFrame, run: Run) -> Iterator[None]:
    """Print rows from a second query while the context is open, as a file sink has no callback."""
    writer = stream.writeStream.foreachBatch(
        lambda df, _: print_rows(df, run.printed_rows)
    )
    if run.mode is not Mode.FOLLOW:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", f"{run.checkpoint}/printed").start()
    try:
        yield
        if run.mode is not Mode.FOLLOW:
            query.awaitTermination()
    finally:
        query.stop()


def append_to_files(
    stream: DataFrame, output_path: str, run: Run, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream's finalized rows to a Parquet directory and return its contents."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option("path", output_path)
    with _print_stream(stream, run) if run.printed_rows else nullcontext():
        run.execute(spark, writer.partitionBy(*partition_by))
    return spark.read.schema(stream.schema).parquet(output_path).select(*stream.columns)


def upsert_updates(
    stream: DataFrame, keys: Sequence[str], output_path: str, run: Run
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table's contents."""
    table = run.watched(
        KeyedTable(stream.sparkSession, output_path, last_write_wins(keys))
    )

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        if not table.upsert(batch_df, batch_key):
            # A replayed batch is already in the table, but Spark must compute it to update state.
            batch_df.write.format("noop").mode("append").save()

    run.for_each_batch(stream, upsert_batch, "update")
    return table.read(stream.schema)
