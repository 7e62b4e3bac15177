"""Consume, archive, audit and rebalance broker topics that use the ``topic_records`` schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.text import decode_utf8
from ebbline.operators.routing import rebalance
from ebbline.sinks.outputs import to_text_lines
from ebbline.sinks.tables import TransactionalTable
from ebbline.sources.topics import MESSAGE_ID_COLUMNS, Consumer, stream_topics
from ebbline.streaming.copies import (
    DeduplicationSpec,
    append_deduplicated,
    for_each_deduplicated_batch,
)
from ebbline.streaming.runs import Run

SPEED_TOPIC = "speed"


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each message as UTF-8, with a ``status`` of ``ok``, ``no_value`` or ``bad_utf8``."""
    text = decode_utf8(F.col("msg_value"))
    status = F.when(F.isnull("msg_value"), "no_value").when(text.isNull(), "bad_utf8")
    return records.select(
        *MESSAGE_ID_COLUMNS,
        F.unix_millis("append_ts").alias("append_ms"),
        status.otherwise("ok").alias("status"),
        text.alias("msg_text"),
    )


def _redelivery_dedup_spec() -> DeduplicationSpec:
    return DeduplicationSpec(MESSAGE_ID_COLUMNS, F.col("append_ms"))


def consume_topics(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    topics: Sequence[str] = (),
    consumer: Consumer = Consumer(),
) -> DataFrame:
    """Decode and deduplicate the topics' messages, resuming from the consumer group's position."""
    decoded = decode_messages(stream_topics(spark, source, topics, consumer))
    return append_deduplicated(
        decoded, _redelivery_dedup_spec(), output, consumer.own_run(run)
    )


def archive_topic(
    records: DataFrame, output: str, run: Run, topic: str = SPEED_TOPIC
) -> DataFrame:
    """Write a streamed topic's valid messages to text files, and count each distinct line."""
    valid_messages = decode_messages(records.filter(F.col("topic") == topic)).filter(
        "status = 'ok'"
    )
    table = run.watched(TransactionalTable(records.sparkSession, output, "text"))

    def archive_batch(messages: DataFrame, batch_name: str) -> None:
        table.append(to_text_lines(messages, "msg_text"), batch_name)

    for_each_deduplicated_batch(
        valid_messages, _redelivery_dedup_spec(), archive_batch, run
    )
    lines = table.read(valid_messages.select("msg_text").schema).toDF("line_text")
    return lines.groupBy("line_text").agg(F.count("*").alias("n_lines"))


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report each topic partition's resume offset and its redelivered and missing counts."""
    first_offset = F.min("msg_offset")
    resume_offset = F.max("msg_offset") + 1
    n_messages = F.count("*")
    return (
        records.groupBy(*MESSAGE_ID_COLUMNS)
        .count()
        .groupBy("topic", "partition_no")
        .agg(
            first_offset.alias("first_offset"),
            resume_offset.alias("resume_offset"),
            n_messages.alias("n_messages"),
            (F.sum("count") - n_messages).alias("n_redelivered"),
            (resume_offset - first_offset - n_messages).alias("n_missing"),
        )
    )


def rebalance_messages(records: DataFrame, tasks: int = 8) -> DataFrame:
    """Rebalance skewed partitions evenly across tasks, and report each message's task."""
    return rebalance(records, tasks).select(
        *MESSAGE_ID_COLUMNS, F.octet_length("msg_value").alias("n_bytes"), "task_no"
    )
