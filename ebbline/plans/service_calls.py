"""Queries that enrich events by calling the stub Fibonacci service."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import service_calls
from ebbline.plans.common import PAYLOAD_NUMBER_SQL, create_run
from ebbline.session import new_scratch_path
from ebbline.sources.tables import read_table, stream_table_unordered

_SERVICE_RESPONSES_SQL = f"""(
    WITH RECURSIVE answers(argument, answer, following) AS (
        SELECT 0, 1::BIGINT, 1::HUGEINT
        UNION ALL
        SELECT argument + 1, following::BIGINT, answer + following FROM answers WHERE argument < 91)
    FROM (SELECT *, {PAYLOAD_NUMBER_SQL} AS argument FROM keyed_events)
        LEFT JOIN answers USING (argument))"""


def service_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the service response for its payload, or with the failure reason."""
    return service_calls.enrich_events(read_table(spark, data_dir, "keyed_events"))


SERVICE_ENRICH_SQL = f"""
    SELECT seq, argument,
        CASE WHEN argument IS NULL THEN 'not_a_number' WHEN answer IS NULL THEN 'refused'
            ELSE 'ok' END AS status,
        answer
    FROM {_SERVICE_RESPONSES_SQL}"""


def stream_service_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed record count, successful call count and maximum response per key."""
    events_df = stream_table_unordered(spark, data_dir, "keyed_events")
    output_path, run = create_run(spark, "service-calls")
    return service_calls.count_answers(
        events_df, output_path, new_scratch_path(spark, "set-aside"), run
    )


STREAM_SERVICE_CALL_COUNT_SQL = f"""
    SELECT event_key, count(*) AS n_records, count(answer) AS n_answered, max(answer) AS max_answer
    FROM {_SERVICE_RESPONSES_SQL} WHERE event_key IS NOT NULL AND argument IS NOT NULL GROUP BY ALL"""
