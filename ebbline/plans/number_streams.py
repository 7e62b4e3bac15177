"""Aggregation, fold and routing queries on the number stream."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import number_streams
from ebbline.plans.common import PAYLOAD_NUMBER_SQL, floor_sql, create_run
from ebbline.session import new_scratch_path
from ebbline.sources.tables import (
    LIVE_PORTION_BYTES_PER_CORE,
    read_table,
    stream_table_unordered,
    stream_table,
)

_HOPPING_SQL = f"""(
    SELECT *, {floor_sql("arrival_ms", 10000)} AS window_start FROM number_ticks
    WHERE num IS NOT NULL AND arrival_ms < window_start + 2000)"""


def _window_sum_sql(relation: str, copies: int = 1) -> str:
    return f"""
        SELECT {floor_sql("arrival_ms", 2000)} AS window_start,
            ({copies} * sum(num))::BIGINT AS total, {copies} * count(*) AS n_numbers
        FROM {relation} WHERE num IS NOT NULL GROUP BY ALL"""


def _stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "number_ticks")


def stream_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all numbers per 2-second tumbling window."""
    return number_streams.sum_windows(
        _stream_ticks(spark, data_dir), *create_run(spark, "window-sum")
    )


STREAM_WINDOW_SUM_SQL = _window_sum_sql("number_ticks")


def stream_even_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the even numbers per 2-second tumbling window."""
    return number_streams.sum_even_windows(
        _stream_ticks(spark, data_dir), *create_run(spark, "even-sum")
    )


STREAM_EVEN_WINDOW_SUM_SQL = _window_sum_sql("(FROM number_ticks WHERE num % 2 = 0)")


def stream_union_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the numbers with the numeric event payloads and sum them per 2-second tumbling window."""
    events_df = stream_table(spark, data_dir, "keyed_events")
    output_path, run = create_run(spark, "union-sum")
    return number_streams.sum_united_windows(
        _stream_ticks(spark, data_dir), events_df, output_path, run
    )


STREAM_UNION_WINDOW_SUM_SQL = _window_sum_sql(
    f"""(SELECT arrival_ms, num FROM number_ticks
        UNION ALL SELECT arrival_ms, {PAYLOAD_NUMBER_SQL} FROM keyed_events)"""
)


def stream_replicated_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each number to four tasks and sum all copies per 2-second tumbling window."""
    output_path, run = create_run(spark, "replicated-sum")
    return number_streams.sum_replicated_windows(
        _stream_ticks(spark, data_dir), output_path, run
    )


STREAM_REPLICATED_WINDOW_SUM_SQL = _window_sum_sql("number_ticks", copies=4)


def live_clock_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the numbers per 2-second processing-time window."""
    ticks_df = stream_table_unordered(
        spark, data_dir, "number_ticks", LIVE_PORTION_BYTES_PER_CORE
    )
    return number_streams.sum_clock_windows(ticks_df, *create_run(spark, "clock-sum"))


def stream_parity_hopping_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold even and odd numbers separately in 2-second windows that start every 10 seconds."""
    return number_streams.fold_by_parity(
        _stream_ticks(spark, data_dir), *create_run(spark, "parity-fold")
    )


STREAM_PARITY_HOPPING_FOLD_SQL = f"""
    SELECT CASE WHEN num % 2 = 0 THEN 'a' ELSE 'b' END AS word, window_start,
        list_reduce(
            list({{'k': 1, 'n': num::HUGEINT}} ORDER BY arrival_ms, seq),
            lambda a, b: {{'k': a.k + 1, 'n': (a.n + b.n) // (a.k + 1)}}).n::BIGINT AS folded,
        count(*) AS n_numbers
    FROM {_HOPPING_SQL} GROUP BY word, window_start"""


def hopping_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per counter in 2-second windows that start every 10 seconds."""
    return number_streams.mean_hopping_windows(
        read_table(spark, data_dir, "number_ticks")
    )


HOPPING_WINDOW_MEAN_SQL = f"""
    SELECT counter_id, window_start, count(*) AS n_numbers, sum(num) / count(*) AS mean
    FROM {_HOPPING_SQL} WHERE counter_id IS NOT NULL GROUP BY ALL"""


def stream_pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the truncated average per counter over tumbling count windows of two numbers."""
    averages_df = number_streams.average_groups(
        _stream_ticks(spark, data_dir), *create_run(spark, "pairs")
    )
    return averages_df.withColumnRenamed("window_no", "pair_no")


STREAM_PAIR_AVERAGE_SQL = """
    SELECT counter_id, (place + 1) // 2 AS pair_no, (sum(num) // 2)::BIGINT AS average
    FROM (
        SELECT *, row_number() OVER (PARTITION BY counter_id ORDER BY arrival_ms, seq) AS place
        FROM number_ticks WHERE counter_id IS NOT NULL AND num IS NOT NULL)
    GROUP BY counter_id, pair_no HAVING count(*) = 2"""


def stream_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment each number by one."""
    ticks_df = stream_table_unordered(spark, data_dir, "number_ticks")
    return number_streams.increment(ticks_df, *create_run(spark, "increment"))


STREAM_INCREMENT_SQL = """
    SELECT seq, try_cast(num::HUGEINT + 1 AS BIGINT) AS incremented FROM number_ticks"""


def stream_connect_two_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the numbers and event payloads into one stream of strings tagged by source."""
    ticks_df = stream_table_unordered(spark, data_dir, "number_ticks")
    events_df = stream_table_unordered(spark, data_dir, "keyed_events")
    output_path, run = create_run(spark, "connect")
    return number_streams.connect_numbers_and_texts(
        ticks_df, events_df, output_path, run
    )


STREAM_CONNECT_TWO_TYPES_SQL = """
    SELECT 'number' AS side, seq, num::VARCHAR AS item FROM number_ticks
    UNION ALL SELECT 'text', seq, 'str_' || payload FROM keyed_events"""


def stream_split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the numbers into three outputs: even, odd and both."""
    ticks_df = stream_table_unordered(spark, data_dir, "number_ticks")
    return number_streams.split_by_parity(ticks_df, *create_run(spark, "split"))


STREAM_SPLIT_SELECT_SQL = """
    SELECT unnest([route, 'both']) AS selection, seq, route, num
    FROM (SELECT *, CASE WHEN num % 2 = 0 THEN 'even' ELSE 'odd' END AS route FROM number_ticks)
    WHERE num IS NOT NULL"""


def stream_parity_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by parity and return each number with its task: 0 for even, 1 for odd."""
    ticks_df = stream_table_unordered(spark, data_dir, "number_ticks")
    return number_streams.route_to_tasks(ticks_df, *create_run(spark, "partition"))


STREAM_PARITY_PARTITION_SQL = """
    SELECT seq, num, abs(num % 2)::INTEGER AS task_no FROM number_ticks WHERE num IS NOT NULL"""


def dispatch_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch ticks by type and read each tick's route and message back from the handler outputs."""
    ticks_df = read_table(spark, data_dir, "number_ticks")
    routed_df = number_streams.dispatch_ticks(
        ticks_df, new_scratch_path(spark, "dispatch")
    )
    return routed_df.select("seq", "route", "message")


DISPATCH_BY_TYPE_SQL = """
    SELECT seq,
        CASE WHEN tick_type IN ('a', 'b') AND num IS NOT NULL THEN tick_type ELSE 'error' END
            AS route,
        CASE WHEN route <> 'error' THEN 'type: ' || route || ', value: ' || num END AS message
    FROM number_ticks"""
