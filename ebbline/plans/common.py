"""Shared helpers for the predefined queries: scratch directories and reference SQL fragments."""

from pyspark.sql import SparkSession

from ebbline.session import new_scratch_path
from ebbline.streaming.runs import Run


def create_run(spark: SparkSession, label: str) -> tuple[str, Run]:
    """Return a new output path and a run that processes all available input."""
    run_dir = new_scratch_path(spark, label)
    return f"{run_dir}/output", Run(f"{run_dir}/checkpoint")


def floor_sql(value: str, step: int | str) -> str:
    """Build SQL that rounds ``value`` down to a multiple of ``step``."""
    return f"({value} - (({value}) % {step} + {step}) % {step})"


def complete_sql(table: str) -> str:
    """Build SQL that selects events with no null key, payload or time and adds their 10-second window."""
    return f"""(
        SELECT *, {floor_sql("event_ms", 10000)} AS window_start FROM {table}
        WHERE event_key IS NOT NULL AND payload IS NOT NULL AND event_ms IS NOT NULL)"""


PRECEDING_ROWS_SQL = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Valid keyed events with ``newest``, the maximum event time seen before each record.
TRACED_EVENTS_SQL = f"""(
    SELECT *, greatest(0, max(event_ms) OVER (ORDER BY arrival_ms, seq {PRECEDING_ROWS_SQL})) AS newest
    FROM {complete_sql("keyed_events")})"""

PAYLOAD_NUMBER_SQL = "CASE WHEN regexp_full_match(payload, '[+-]?[0-9]+') THEN try_cast(payload AS INTEGER) END"


def merged_inputs_sql(*inputs: str) -> str:
    """Build SQL that merges inputs in arrival order and adds per-input and minimum event-time progress."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, {input_no} AS input_no FROM {relation}"
        for input_no, relation in enumerate(inputs)
    )
    progress_sql = ", ".join(
        f"""CASE WHEN place <= max(place) FILTER (input_no = {input_no}) OVER () THEN greatest(
            0, max(event_ms) FILTER (input_no = {input_no}) OVER (ORDER BY place {PRECEDING_ROWS_SQL}))
        END AS newest_{input_no}"""
        for input_no in range(len(inputs))
    )
    return f"""(
        SELECT *, least({", ".join(f"newest_{input_no}" for input_no in range(len(inputs)))}) AS newest
        FROM (SELECT *, {progress_sql} FROM (
            SELECT *, row_number() OVER (ORDER BY arrival_ms, input_no, seq) AS place
            FROM ({union_sql}))))"""


MERGED_EVENTS_SQL = merged_inputs_sql(
    complete_sql("keyed_events"), complete_sql("city_events")
)
