"""Enrich events by calling an external service with their numeric payloads."""

import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MAX, parse_int
from ebbline.operators.joins import lookup_join
from ebbline.operators.resources import map_with_resource
from ebbline.session import materialize
from ebbline.sinks.tables import TransactionalTable, KeyedTable
from ebbline.streaming.runs import Run

RESPONSE_CACHE_SIZE = 100_000
MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 0.5


class ServiceClient(Protocol):
    """A connection to the service. It is created inside a task and never serialized."""

    def ask(self, number: int) -> int:
        """Return the response. Raises ``ValueError`` if rejected, ``OSError`` if retryable."""

    def close(self) -> None:
        """Release the connection."""


class FibonacciClient:
    """A stub service that returns Fibonacci numbers from F(0) = F(1) = 1 up to the 64-bit limit."""

    def __init__(self) -> None:
        self._answers = {}
        current, next_value = 1, 1
        while current <= LONG_MAX:
            self._answers[len(self._answers)] = current
            current, next_value = next_value, current + next_value

    def ask(self, number: int) -> int:
        if number not in self._answers:
            raise ValueError(f"no 64-bit Fibonacci number has the index {number}")
        return self._answers[number]

    def close(self) -> None:
        self._answers.clear()


ClientFactory = Callable[[], ServiceClient]


def _call_with_retries(
    client: ServiceClient, number: int, attempts_left: int = MAX_ATTEMPTS
) -> int | None:
    try:
        return client.ask(number)
    except ValueError:
        return None
    except OSError:
        if attempts_left == 1:
            raise
        time.sleep(RETRY_DELAY_SECONDS)
        return _call_with_retries(client, number, attempts_left - 1)


def call_service(
    number: Column, open_client: ClientFactory = FibonacciClient
) -> Column:
    """Return the service's response for ``number``, or null if the request is rejected.

    Each task opens one client and caches its responses. If the service is still unreachable after
    retries, the task fails rather than treating the error as a rejection.
    """

    @contextmanager
    def open_session() -> Iterator[Callable[[int], int | None]]:
        with closing(open_client()) as client:
            yield lru_cache(RESPONSE_CACHE_SIZE)(
                lambda value: _call_with_retries(client, value)
            )

    def fetch_responses(
        fetch: Callable[[int], int | None], numbers: pa.Array
    ) -> pa.Array:
        encoded = numbers.dictionary_encode()
        responses = pa.array(map(fetch, encoded.dictionary.to_pylist()), pa.int64())
        return responses.take(encoded.indices)

    return map_with_resource(number, open_session, fetch_responses, "bigint")


def enrich_events(
    events: DataFrame, open_client: ClientFactory = FibonacciClient
) -> DataFrame:
    """Add the service's response to every event, with a status explaining any missing response.

    The service is called once per distinct number, and the events themselves stay in the JVM.
    """
    requests_df = events.select("seq", parse_int(F.col("payload")).alias("argument"))
    arguments_df = requests_df.select("argument").distinct()
    responses_df = materialize(
        arguments_df.withColumn("answer", call_service(F.col("argument"), open_client))
    )
    status = F.when(F.isnull("argument"), "not_a_number").when(
        F.isnull("answer"), "refused"
    )
    return lookup_join(requests_df, responses_df, ["argument"]).select(
        "seq", "argument", status.otherwise("ok").alias("status"), "answer"
    )


def _merge_answer_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_key").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_answered").alias("n_answered"),
        F.max("max_answer").alias("max_answer"),
    )


def answer_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by ``count_answers``, which sums counts across micro-batches."""
    return KeyedTable(spark, path, _merge_answer_counts)


def count_answers(
    events: DataFrame,
    output: str,
    errors: str,
    run: Run,
    open_client: ClientFactory = FibonacciClient,
) -> DataFrame:
    """Call the service for streaming events and count records and responses per key.

    Rejected records still count toward ``n_records``. Records with a null key or a non-numeric
    payload are written to the ``errors`` table.
    """
    spark = events.sparkSession
    counts_table = answer_count_table(spark, output)
    errors_table = TransactionalTable(spark, errors)
    argument = parse_int(F.col("payload"))
    is_valid = F.isnotnull("event_key") & argument.isNotNull()

    def count_responses(df: DataFrame) -> DataFrame:
        grouped_requests = df.filter(is_valid).groupBy(
            "event_key", argument.alias("argument")
        )
        responses_df = (
            grouped_requests.agg(F.count("*").alias("n_records"))
            .withColumn("max_answer", call_service(F.col("argument"), open_client))
            .withColumn("n_answered", F.nvl2("max_answer", "n_records", F.lit(0)))
        )
        return _merge_answer_counts(responses_df)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        errors_table.append(batch_df.filter(~is_valid), batch_name)
        counts_table.upsert(count_responses(batch_df), batch_name)

    run.for_each_batch(events, process_batch)
    return counts_table.read(count_responses(events).schema)
