"""Consume topics from a Kafka cluster or from a Parquet directory that emulates one.

Both sources use the ``topic_records`` schema. Kafka requires Spark's ``spark-sql-kafka``
package on the classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.sources.tables import SCHEMAS, stream_parquet
from ebbline.streaming.runs import Run

KAFKA_PREFIX = "kafka://"
MESSAGE_ID_COLUMNS = ("topic", "partition_no", "msg_offset")


@dataclass(frozen=True)
class Consumer:
    """Consumer group configuration.

    ``start`` is the starting offset for a group with no checkpoint. ``batch_limit`` caps the
    micro-batch size, in messages for Kafka and in files for a directory. ``properties`` are passed
    to the Kafka client unchanged.
    """

    group: str = "default"
    start: str = "earliest"
    batch_limit: int | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def own_run(self, run: Run) -> Run:
        """Return ``run`` with a per-group checkpoint, so groups track offsets independently."""
        return replace(
            run, checkpoint=f"{run.checkpoint}/group-{quote(self.group, safe='')}"
        )

    def kafka_options(
        self, bootstrap_servers: str, topics: Sequence[str]
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source, which commits offsets to its checkpoint."""
        options = {f"kafka.{name}": value for name, value in self.properties.items()}
        options |= {
            "kafka.bootstrap.servers": bootstrap_servers,
            "startingOffsets": self.start,
            "groupIdPrefix": self.group,
        }
        options |= (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        if self.batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options


def normalize_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the ``topic_records`` schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("append_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def stream_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    consumer: Consumer = Consumer(),
) -> DataFrame:
    """Stream ``topics`` (all topics if empty) from ``kafka://host:port`` or a Parquet path."""
    if source.startswith(KAFKA_PREFIX):
        options = consumer.kafka_options(source.removeprefix(KAFKA_PREFIX), topics)
        return normalize_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )
    if consumer.start != "earliest":
        raise ValueError("a folder can only be consumed from the earliest offset")
    records_df = stream_parquet(
        spark, source, SCHEMAS["topic_records"], consumer.batch_limit
    )
    return records_df.filter(F.col("topic").isin(*topics)) if topics else records_df
