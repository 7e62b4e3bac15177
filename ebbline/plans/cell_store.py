"""Scan, load and compaction queries on a cell store seeded with historical puts."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import cell_store
from ebbline.plans.common import create_run
from ebbline.plans.topics import STREAM_TOPIC_CONSUME_SQL
from ebbline.session import new_scratch_path
from ebbline.sources.tables import read_table, stream_table_unordered, table_path


def _create_store(spark: SparkSession, data_dir: str) -> str:
    store_path = new_scratch_path(spark, "cell-store")
    cell_store.import_puts(
        read_table(spark, data_dir, "store_cells"), store_path, "history"
    )
    return store_path


def store_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest speed for each row key in the range ``[lastSpeed1, lastSpeed4)``."""
    puts_path = table_path(data_dir, "store_cells")
    scan_df = cell_store.scan_range(spark, puts_path, "lastSpeed1", "lastSpeed4")
    return scan_df.withColumnRenamed("cell_value", "speed")


STORE_RANGE_SCAN_SQL = """
    SELECT row_key,
        last(cell_value ORDER BY version_ms, put_seq)
            FILTER (col_family = 'f' AND qualifier = 'slv') AS speed
    FROM store_cells WHERE row_key >= 'lastSpeed1' AND row_key < 'lastSpeed4' GROUP BY ALL"""


def store_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to the three latest versions of each cell and return its contents."""
    return cell_store.compact_store(spark, _create_store(spark, data_dir))


STORE_COMPACT_VERSIONS_SQL = """
    SELECT row_key, col_family, qualifier, version_ms, arg_max(cell_value, put_seq) AS cell_value,
        row_number() OVER (
            PARTITION BY row_key, col_family, qualifier ORDER BY version_ms DESC)::INTEGER
            AS version_rank
    FROM store_cells GROUP BY row_key, col_family, qualifier, version_ms
    QUALIFY version_rank <= 3"""


def store_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load all event times and return the upsert outcome for each device's cell."""
    events_df = read_table(spark, data_dir, "keyed_events")
    return cell_store.load_event_times(
        events_df, _create_store(spark, data_dir), "event-times"
    )


STORE_BULK_LOAD_SQL = """
    WITH puts AS (
        SELECT row_key, cell_value, version_ms, false AS is_new, put_seq
        FROM store_cells WHERE col_family = 'f' AND qualifier = 't'
        UNION ALL
        SELECT event_key, event_ms::VARCHAR, arrival_ms, true, seq
        FROM keyed_events WHERE event_key IS NOT NULL AND event_ms IS NOT NULL)
    SELECT row_key, last(cell_value ORDER BY version_ms, is_new, put_seq) AS cell_value,
        max(version_ms) AS version_ms,
        CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN last(is_new ORDER BY version_ms, is_new) THEN 'updated' ELSE 'kept' END AS outcome
    FROM puts GROUP BY row_key HAVING bool_or(is_new)"""


def stream_topic_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the speed topic into the store and return all of its cells."""
    records_df = stream_table_unordered(spark, data_dir, "topic_records")
    errors_path, run = create_run(spark, "topic-to-store")
    return cell_store.store_speeds(
        records_df, _create_store(spark, data_dir), errors_path, run
    )


STREAM_TOPIC_TO_STORE_SQL = f"""
    SELECT row_key, col_family, qualifier,
        last(cell_value ORDER BY version_ms, is_new, put_seq) AS cell_value,
        max(version_ms) AS version_ms
    FROM (
        SELECT row_key, col_family, qualifier, cell_value, version_ms, false AS is_new, put_seq
        FROM store_cells
        UNION ALL
        SELECT 'lastSpeed' || msg_text, 'f', 'slv', msg_text, append_ms, true, 0
        FROM ({STREAM_TOPIC_CONSUME_SQL}) WHERE topic = 'speed' AND status = 'ok')
    GROUP BY ALL"""
