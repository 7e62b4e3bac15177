from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ebbline.jobs import topics
from ebbline.sinks.topics import to_kafka_messages, build_producer_options
from ebbline.sources.topics import Consumer, normalize_kafka_columns, stream_topics
from tests.support import assert_rows_equal, message, to_sorted_rows


def test_each_consumer_group_resumes_from_its_own_checkpoint(bench):
    source = bench.feed(
        "topic_records",
        [message(0, " é\n"), message(1, None), message(0, "x", "other")],
    )

    def consume(group_id, output_name):
        consumed_df = topics.consume_topics(
            bench.spark,
            str(source.path),
            bench.path(output_name),
            bench.pause,
            ["speed"],
            Consumer(group_id),
        )
        return consumed_df.select("msg_offset", "status", "msg_text")

    initial_rows = [(0, "ok", " é\n"), (1, "no_value", None)]
    new_rows = [(2, "bad_utf8", None)]
    assert_rows_equal(consume("one", "first"), initial_rows)
    source.send([message(0, " é\n"), message(2, b"\xff"), message(2, b"\xff")])
    assert_rows_equal(consume("one", "second"), new_rows)
    assert_rows_equal(consume("another/group", "third"), initial_rows + new_rows)


def test_file_source_rejects_latest_starting_offset(bench):
    with pytest.raises(ValueError, match="earliest"):
        stream_topics(bench.spark, bench.output, consumer=Consumer(start="latest"))


def test_consumer_and_producer_settings_map_to_kafka_options():
    consumer = Consumer("g", "latest", 10, {"session.timeout.ms": "30000"})
    assert consumer.kafka_options("broker:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.session.timeout.ms": "30000",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "groupIdPrefix": "g",
        "maxOffsetsPerTrigger": "10",
    }
    default_options = Consumer().kafka_options("broker:9092", [])
    assert (
        default_options["subscribePattern"],
        default_options["startingOffsets"],
    ) == (".*", "earliest")
    producer_options = build_producer_options("broker:9092", {"acks": "all"})
    assert (
        producer_options["kafka.acks"],
        producer_options["kafka.bootstrap.servers"],
    ) == ("all", "broker:9092")


def test_message_text_round_trips_through_encode_and_decode(bench):
    encoded_df = to_kafka_messages(
        bench.table("text string", [("30.5 min⁻¹",)]), "speed", F.col("text")
    )
    kafka_df = encoded_df.withColumns(
        {
            "partition": F.lit(2),
            "offset": F.lit(7),
            "timestamp": F.timestamp_micros(F.lit(1_999)),
        }
    )
    decoded_df = topics.decode_messages(normalize_kafka_columns(kafka_df))
    assert_rows_equal(decoded_df, [("speed", 2, 7, 1, "ok", "30.5 min⁻¹")])


def test_archive_writes_plain_text_and_is_idempotent_on_replay(bench):
    first_batch = [
        message(0, "1.5"),
        message(1, "a\r\nb"),
        message(2, ""),
        message(3, b"\xff"),
    ]
    source = bench.feed("topic_records", first_batch)
    topics.archive_topic(source.stream, bench.output, bench.pause)
    bench.forget_last_batch()
    source.send([*first_batch, message(4, "1.5")])
    expected = {"1.5": 2, "a": 1, "b": 1, "": 1}
    assert_rows_equal(
        topics.archive_topic(source.stream, bench.output, bench.finish),
        expected.items(),
    )
    files = Path(bench.output).rglob("*.txt")
    assert (
        Counter(line for file in files for line in file.read_text().splitlines())
        == expected
    )


def test_archive_preserves_leading_byte_order_mark(bench):
    source = bench.feed("topic_records", [message(0, "\ufeff1"), message(1, "\ufeff1")])
    assert_rows_equal(
        topics.archive_topic(source.stream, bench.output, bench.finish),
        [("\ufeff1", 2)],
    )


def test_rebalance_evens_out_skewed_partitions(bench):
    rows = [message(0, "same")] * 700 + [
        message(offset, None, partition_no=1) for offset in range(100)
    ]
    rebalanced_rows = to_sorted_rows(
        topics.rebalance_messages(bench.table("topic_records", rows).coalesce(2))
    )
    expected = [("speed", row[2], row[0], row[5] and len(row[5])) for row in rows]
    assert Counter(row[:4] for row in rebalanced_rows) == Counter(expected)
    partition_sizes = Counter(row[4] for row in rebalanced_rows)
    assert sorted(partition_sizes) == list(range(8)) and all(
        abs(size - 100) <= 2 for size in partition_sizes.values()
    )
