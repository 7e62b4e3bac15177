import uuid

import pytest
from pyspark.sql import functions as F

from ebbline.jobs import service_calls
from ebbline.jobs.service_calls import FibonacciClient, call_service
from ebbline.sinks.tables import TransactionalTable
from tests.support import Event, assert_rows_equal


def events(*payloads, key="k"):
    return [
        Event(seq, 0, seq, key, payload, None) for seq, payload in enumerate(payloads)
    ]


def test_fibonacci_client_supports_results_up_to_64_bits():
    client = FibonacciClient()
    assert [client.ask(number) for number in range(7)] == [1, 1, 2, 3, 5, 8, 13]
    assert client.ask(91) == 7_540_113_804_746_346_429
    for number in (-1, 92):
        with pytest.raises(ValueError):
            client.ask(number)


def test_each_task_opens_one_client_deduplicates_requests_and_closes_it(
    spark, tmp_path
):
    class DoublingClient:
        def __init__(self):
            self.log = (tmp_path / uuid.uuid4().hex).open("w")

        def ask(self, number):
            self.log.write("ask ")
            if number == 0:
                raise ValueError
            return 2 * number

        def close(self):
            self.log.write("closed")
            self.log.close()

    numbers = spark.range(0, 40, numPartitions=2).selectExpr(
        "nullif(int(id % 4), 3) AS number"
    )
    responses = numbers.select("number", call_service(F.col("number"), DoublingClient))
    assert_rows_equal(responses, [(0, None), (1, 2), (2, 4), (None, None)] * 10)
    assert [log.read_text() for log in tmp_path.iterdir()] == ["ask ask ask closed"] * 2


def test_transient_errors_are_retried_and_persistent_errors_fail_job(bench):
    class FlakyClient:
        def __init__(self, failures):
            self.failures = failures

        def ask(self, number):
            self.failures -= 1
            if self.failures >= 0:
                raise ConnectionError("unreachable")
            return number

        def close(self):
            pass

    df = bench.table("keyed_events", events("5"))
    assert_rows_equal(
        service_calls.enrich_events(df, lambda: FlakyClient(2)), [(0, 5, "ok", 5)]
    )
    with pytest.raises(Exception, match="unreachable"):
        service_calls.enrich_events(df, lambda: FlakyClient(3))


def test_rejected_requests_are_counted_and_invalid_records_are_quarantined(bench):
    feed = bench.feed(
        "keyed_events", events("6", "92", " 7", None), events("1", key=None)
    )
    errors_path = bench.path("errors")
    service_calls.count_answers(feed.stream, bench.output, errors_path, bench.pause)
    bench.forget_last_batch()
    feed.send(events("+3", "-1") + events("-1", key="refused"))
    counts = service_calls.count_answers(
        feed.stream, bench.output, errors_path, bench.finish
    )
    assert_rows_equal(counts, [("k", 4, 2, 13), ("refused", 1, 0, None)])
    assert_rows_equal(
        TransactionalTable(bench.spark, errors_path).read(),
        zip([" 7", None, "1"]),
        "payload",
    )
