"""Schemas and batch and streaming readers for the standard tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.files import FileSystemDirectory

PORTION_BYTES_PER_CORE = 2**29
# Micro-batch size for processing-time jobs: roughly what one core processes in 1-2 seconds.
LIVE_PORTION_BYTES_PER_CORE = 2**23

_EVENT_SCHEMA = (
    "seq bigint, source_no int, arrival_ms bigint, event_key string, payload string, "
    "event_ms bigint"
)


def _click_features_schema(*prefixes: str) -> str:
    fields = (
        f"{p}_click: bigint, {p}_reveal: bigint, {p}_rpt: double" for p in prefixes
    )
    return f"struct<{', '.join(fields)}>"


SCHEMAS = {
    "keyed_events": _EVENT_SCHEMA,
    "city_events": _EVENT_SCHEMA,
    "number_ticks": (
        "seq bigint, arrival_ms bigint, counter_id bigint, tick_type string, num bigint"
    ),
    "topic_records": (
        "msg_offset bigint, topic string, partition_no int, append_ts timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "store_cells": (
        "put_seq bigint, row_key string, col_family string, qualifier string, "
        "cell_value string, version_ms bigint"
    ),
    "text_lines": "seq bigint, file_name string, line_text string",
    "user_names": "seq bigint, user_id bigint, user_name string",
    "user_cities": "user_id bigint, city string",
    "name_ages": "seq bigint, user_name string, age int",
    "region": "r_regionkey int, r_name string",
    "feature_updates": (
        f"seq bigint, arrival_ms bigint, user_id bigint, user_info {_click_features_schema('rt_u')}, "
        f"feed_id bigint, feed_info {_click_features_schema('rt_f', 'rt_f_2h', 'rt_f_4h')}"
    ),
    "feed_actions": (
        "action_id bigint, arrival_ms bigint, event_ms bigint, event_key string, user_id bigint, "
        "feed_id bigint, action_type string, tm string, duration string, attrs string"
    ),
    "queue_log": "entry_id bigint, at_ms bigint, queue_name string, job_id bigint, queue_op string",
}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file or a directory of incoming Parquet files.

    By default a micro-batch reads all available files, so file order does not matter.
    If either limit is set, files are read oldest first.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    parent, name = posixpath.split(path.rstrip("/"))
    if FileSystemDirectory(spark, parent or ".").has_file(name):
        # The file stream source only accepts a single file when given as a glob pattern.
        path = posixpath.join(parent, f"{{{name}}}")
    return reader.parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return posixpath.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir`` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a standard table directly from ``data_dir`` in arrival order.

    A large table whose files were written in arrival order is split into micro-batches so that
    jobs can evict state incrementally. Any other table must be read in a single micro-batch.
    """
    path = table_path(data_dir, table)
    directory = FileSystemDirectory(spark, data_dir)
    name = f"{table}.parquet"
    is_large = directory.exists(name) and directory.size(name) > _get_max_batch_bytes(
        spark
    )
    if is_large and _is_written_in_order(read_table(spark, data_dir, table)):
        return stream_table_unordered(spark, data_dir, table)
    return stream_parquet(spark, path, SCHEMAS[table])


def _is_written_in_order(df: DataFrame) -> bool:
    """Check that file modification times strictly increase with row arrival order.

    The first column breaks ties on ``arrival_ms``.
    """
    sort_key = F.struct("arrival_ms", df.columns[0])
    modified_at = F.col("_metadata.file_modification_time").alias("written")
    file_stats_df = df.groupBy("_metadata.file_path", modified_at).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    prev_file = F.lag(F.struct("written", "last")).over(Window.orderBy("written"))
    is_out_of_order = (prev_file["written"] == F.col("written")) | (
        prev_file["last"] > F.col("first")
    )
    return (
        file_stats_df.select(is_out_of_order.alias("is_misplaced"))
        .filter("is_misplaced")
        .isEmpty()
    )


def _get_max_batch_bytes(spark: SparkSession, bytes_per_core: int | None = None) -> int:
    return (
        bytes_per_core or PORTION_BYTES_PER_CORE
    ) * spark.sparkContext.defaultParallelism


def stream_table_unordered(
    spark: SparkSession, data_dir: str, table: str, bytes_per_core: int | None = None
) -> DataFrame:
    """Like ``stream_table``, but for jobs that do not depend on row order.

    A backlog is split into micro-batches of whole files, sized by ``bytes_per_core`` (default
    ``PORTION_BYTES_PER_CORE``), so a failure reprocesses only one micro-batch.
    """
    path = table_path(data_dir, table)
    max_batch_bytes = _get_max_batch_bytes(spark, bytes_per_core)
    return stream_parquet(spark, path, SCHEMAS[table], bytes_per_batch=max_batch_bytes)
