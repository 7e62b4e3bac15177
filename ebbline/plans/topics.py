"""Queries that consume, archive, audit and rebalance the broker topics."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import topics
from ebbline.plans.common import create_run
from ebbline.sources.tables import read_table, stream_table_unordered, table_path


def stream_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all topics and return the deduplicated messages, decoded as UTF-8."""
    source_path = table_path(data_dir, "topic_records")
    return topics.consume_topics(spark, source_path, *create_run(spark, "consume"))


STREAM_TOPIC_CONSUME_SQL = """
    SELECT DISTINCT topic, partition_no, msg_offset, epoch_us(append_ts) // 1000 AS append_ms,
        CASE WHEN msg_value IS NULL THEN 'no_value' WHEN msg_text IS NULL THEN 'bad_utf8'
            ELSE 'ok' END AS status,
        msg_text
    FROM (SELECT *, try(decode(msg_value)) AS msg_text FROM topic_records)"""


def stream_topic_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the speed topic as text and count the occurrences of each line."""
    records_df = stream_table_unordered(spark, data_dir, "topic_records")
    return topics.archive_topic(records_df, *create_run(spark, "archive"))


STREAM_TOPIC_TEXT_ARCHIVE_SQL = rf"""
    SELECT line_text, count(*) AS n_lines
    FROM (
        SELECT unnest(regexp_split_to_array(msg_text || chr(10), '\r\n|\n|\r')[:-2]) AS line_text
        FROM ({STREAM_TOPIC_CONSUME_SQL}) WHERE topic = 'speed' AND status = 'ok')
    GROUP BY ALL"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume offset and the redelivered and missing message counts per topic partition."""
    return topics.audit_offsets(read_table(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
    SELECT topic, partition_no, min(msg_offset) AS first_offset,
        max(msg_offset) + 1 AS resume_offset, count(DISTINCT msg_offset) AS n_messages,
        count(*) - n_messages AS n_redelivered,
        resume_offset - first_offset - n_messages AS n_missing
    FROM topic_records GROUP BY topic, partition_no"""


def topic_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance deliveries evenly across eight tasks and return each with its assigned task."""
    return topics.rebalance_messages(read_table(spark, data_dir, "topic_records"))
