"""Pending-job gauges for work queues, computed from a log with the ``queue_log`` schema.

Redelivered log entries are deduplicated.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.time import current_time_ms, ceil_to_period, window_start
from ebbline.operators.blocks import BLOCK_COLUMN, GridBlocks
from ebbline.operators.running import RunningAggregate, with_running
from ebbline.session import materialize, get_shuffle_partitions
from ebbline.sinks.tables import TransactionalTable, KeyedTable
from ebbline.streaming.copies import DeduplicationSpec, for_each_deduplicated_batch
from ebbline.streaming.runs import Run, with_heartbeat

logger = logging.getLogger(__name__)

PERIOD_MS = 3_000
PENDING_METRIC = "pending-job.size"


def _to_size_deltas(log: DataFrame) -> DataFrame:
    """Map each ``add`` entry to +1 and each ``remove`` entry to -1, without deduplicating."""
    operation = F.col("queue_op")
    delta = F.when(operation == "add", 1).otherwise(-1).alias("change")
    valid_df = log.filter(F.isnotnull("queue_name") & operation.isin("add", "remove"))
    return valid_df.select("entry_id", "queue_name", "at_ms", delta)


def gauge_pending(log: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """Sample each queue's pending job count at every tick from its first entry to its last.

    The running sum is computed only over ticks with changes. The gaps between them are
    forward-filled at the end, one bounded block of ticks at a time.
    """
    tick = F.col("tick_ms")
    block = F.col(BLOCK_COLUMN)
    blocks = GridBlocks("tick_ms", period_ms)
    deltas_df = materialize(
        _to_size_deltas(log)
        .distinct()
        .groupBy(
            "queue_name", ceil_to_period(F.col("at_ms"), period_ms).alias("tick_ms")
        )
        .agg(F.sum("change").alias("change"))
    )
    block_starts = F.sequence(
        window_start(F.col("first"), blocks.width), "last", F.lit(blocks.width)
    )
    block_bounds = F.array(
        F.greatest(block, "first"), F.least(block + (blocks.width - period_ms), "last")
    )
    boundary_ticks_df = (
        deltas_df.groupBy("queue_name")
        .agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
        .withColumn(BLOCK_COLUMN, F.explode(block_starts))
        .select(
            "queue_name",
            F.explode(block_bounds).alias("tick_ms"),
            F.lit(0).alias("change"),
        )
    )
    pending_df = with_running(
        deltas_df.unionByName(boundary_ticks_df)
        .groupBy("queue_name", "tick_ms")
        .agg(F.sum("change").alias("change")),
        ["tick_ms"],
        blocks,
        {"pending": RunningAggregate(F.sum, F.col("change"))},
        ["queue_name"],
    )

    next_tick = F.lead(tick).over(Window.partitionBy("queue_name", block).orderBy(tick))
    return (
        blocks.assign(pending_df)
        .repartition(get_shuffle_partitions(log.sparkSession), "queue_name", block)
        .withColumn("until", F.coalesce(next_tick - period_ms, tick))
        .withColumn("tick_ms", F.explode(F.sequence(tick, "until", F.lit(period_ms))))
        .select("queue_name", "tick_ms", "pending")
    )


def log_metric(name: str, value: int) -> None:
    """Report a metric by writing it to this module's logger."""
    logger.info("%s = %d", name, value)


def _sum_deltas_by_queue(changes: DataFrame) -> DataFrame:
    return changes.groupBy("queue_name").agg(F.sum("change").alias("change"))


def report_pending(
    log: DataFrame,
    output: str,
    run: Run,
    metric: str = PENDING_METRIC,
    period_ms: int = PERIOD_MS,
    reporter: Callable[[str, int], object] = log_metric,
) -> DataFrame:
    """Report the number of pending jobs as a named metric while the queue stream runs.

    Every ``period_ms``, even when the stream is idle, each queue's count is appended to the
    ``output`` table. ``reporter`` receives the metric name and the total, to forward to a
    monitoring system. Reports are emitted after each micro-batch, so limit the batch size to what
    can be read within one period.
    """
    reports_table = run.watched(TransactionalTable(log.sparkSession, output))
    totals_table = KeyedTable(
        log.sparkSession, f"{run.checkpoint}/balances", _sum_deltas_by_queue
    )

    def build_report(totals_df: DataFrame) -> DataFrame:
        metadata_cols = [
            F.lit(metric).alias("metric"),
            current_time_ms().alias("reported_ms"),
        ]
        return totals_df.select(
            *metadata_cols, "queue_name", F.col("change").alias("pending")
        )

    def process_batch(changes: DataFrame, name: str) -> None:
        totals_table.upsert(
            _sum_deltas_by_queue(changes.filter(F.isnotnull("entry_id"))), name
        )
        totals_df = totals_table.read()
        reports_table.add_batch(build_report(totals_df), name)
        reporter(metric, totals_df.agg(F.sum("change")).first()[0] or 0)

    dedup_spec = DeduplicationSpec(["entry_id"], F.col("at_ms"))
    for_each_deduplicated_batch(
        with_heartbeat(_to_size_deltas(log)),
        dedup_spec,
        process_batch,
        run.every(period_ms),
    )
    return reports_table.read(
        build_report(_sum_deltas_by_queue(_to_size_deltas(log))).schema
    )
