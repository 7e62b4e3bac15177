"""Publish messages to a Kafka topic or to a Parquet directory that emulates one."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.sinks.tables import TransactionalTable
from ebbline.sources.topics import KAFKA_PREFIX

# Producer settings for large telemetry frames: batched, compressed, and up to 3 MB per request.
PRODUCER_DEFAULTS = {
    "acks": "1",
    "retries": "5",
    "linger.ms": "10",
    "compression.type": "snappy",
    "batch.size": "1048576",
    "max.request.size": "3145728",
}


def build_producer_options(
    bootstrap_servers: str, properties: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the options for Spark's Kafka sink; ``properties`` override ``PRODUCER_DEFAULTS``."""
    producer_config = {
        **PRODUCER_DEFAULTS,
        **(properties or {}),
        "bootstrap.servers": bootstrap_servers,
    }
    return {f"kafka.{key}": value for key, value in producer_config.items()}


def to_kafka_messages(
    df: DataFrame, topic: str, value: Column, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each row to a message with a null key, in the schema Spark's Kafka sink expects."""
    return df.select(
        *passthrough_cols,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


class TopicSink:
    """A message sink that writes to ``kafka://host:port`` or to a directory.

    Kafka delivery is at-least-once. Directory writes are exactly-once and keep any extra columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        self._options = build_producer_options(
            destination.removeprefix(KAFKA_PREFIX), properties
        )
        is_kafka = destination.startswith(KAFKA_PREFIX)
        self._table = None if is_kafka else TransactionalTable(spark, destination)
        self._watchers: list[Callable[[DataFrame], None]] = []

    def watch(self, callback: Callable[[DataFrame], None]) -> None:
        """Register ``callback`` to receive each subsequent batch of messages after it is sent."""
        self._watchers.append(callback)

    def send(self, messages_df: DataFrame, batch_name: str) -> None:
        """Send a named batch of messages."""
        if self._table is None:
            messages_df.write.format("kafka").options(**self._options).save()
        else:
            self._table.add_batch(messages_df, batch_name)
        for callback in self._watchers:
            callback(messages_df)

    def sent(self, schema: StructType) -> DataFrame | None:
        """Return the messages written to the directory, or None for a Kafka destination."""
        return None if self._table is None else self._table.read(schema)
