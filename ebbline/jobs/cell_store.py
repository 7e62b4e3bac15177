"""Load, scan and compact a keyed store of versioned cells.

Puts use the schema of the ``store_cells`` table. Within a cell, the put with the highest
``version_ms`` wins; ties are broken by the latest commit, then by the highest ``put_seq``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.functions.text import decode_utf8
from ebbline.functions.time import SECOND_MS
from ebbline.jobs.topics import SPEED_TOPIC
from ebbline.operators.merging import get_latest_per_key
from ebbline.operators.ranking import top_n_rows_per_group
from ebbline.sinks.tables import COMMIT_NO, TransactionalTable
from ebbline.sources.tables import SCHEMAS
from ebbline.streaming.runs import Run

logger = logging.getLogger(__name__)

CELL_KEY = ("row_key", "col_family", "qualifier")
VERSION_ORDER = ("version_ms", COMMIT_NO, "put_seq")
MAX_VERSIONS = 3

# Cell coordinates for shaft speeds and each device's last event time.
COLUMN_FAMILY = "f"
SPEED_ROW_PREFIX = "lastSpeed"
SPEED_QUALIFIER = "slv"
TIME_QUALIFIER = "t"


def get_latest_versions(puts: DataFrame, versions: int = MAX_VERSIONS) -> DataFrame:
    """Return each cell's latest versions, one put per version, with a 1-based ``version_rank``."""
    deduplicated_df = get_latest_per_key(
        puts, [*CELL_KEY, "version_ms"], VERSION_ORDER[1:]
    )
    ranked_df = top_n_rows_per_group(
        deduplicated_df, CELL_KEY, [F.desc("version_ms")], versions
    )
    return ranked_df.withColumnRenamed("place", "version_rank")


class CellStore:
    """A persistent merge-on-read cell store: puts are appended and reads resolve the latest."""

    def __init__(
        self, spark: SparkSession, path: str, versions: int = MAX_VERSIONS
    ) -> None:
        self._table = TransactionalTable(spark, path)
        self._versions = versions
        self._schema = StructType.fromDDL(
            f"{SCHEMAS['store_cells']}, {COMMIT_NO} bigint"
        )

    @property
    def exists(self) -> bool:
        """Whether the store has at least one commit."""
        return self._table.next_number > 0

    def watch(self, listener: Callable[[DataFrame], None]) -> None:
        """Register ``listener`` to be called with each subsequent batch of puts once written."""
        self._table.watch(listener)

    def put(self, puts: DataFrame, commit_name: str) -> int:
        """Write a batch of puts and return its commit number. Idempotent per ``commit_name``."""
        if self._table.number_of(commit_name) is None:
            self._table.consolidate(self._compacted)
            commit_df = puts.withColumn(COMMIT_NO, F.lit(self._table.next_number))
            self._table.append(
                commit_df.to(self._schema).sortWithinPartitions("row_key"), commit_name
            )
        else:
            logger.warning(
                "The store already has a write named %r, so this one is skipped.",
                commit_name,
            )
        return self._table.number_of(commit_name)

    def puts(self) -> DataFrame:
        """Return all puts not removed by compaction, with their ``commit_no``."""
        return self._table.read(self._schema)

    def cells(self) -> DataFrame:
        """Return the current value and version of every cell."""
        return get_latest_per_key(self.puts(), CELL_KEY, VERSION_ORDER).select(
            *CELL_KEY, "cell_value", "version_ms"
        )

    def versions(self) -> DataFrame:
        """Return the retained versions of every cell."""
        retained_df = get_latest_versions(self.puts(), self._versions)
        return retained_df.select(*CELL_KEY, "version_ms", "cell_value", "version_rank")

    def compact(self) -> None:
        """Rewrite the store in row-key order with only the retained versions.

        Readers see the old files until the new ones are committed.
        """
        self._table.replace(self._compacted(self.puts()))

    def _compacted(self, puts: DataFrame) -> DataFrame:
        retained_df = get_latest_versions(puts, self._versions).select(
            *self._schema.names
        )
        return retained_df.orderBy(*CELL_KEY, F.desc("version_ms"))


def _to_puts(
    df: DataFrame,
    cell: tuple[Column, str, str],
    value: Column,
    version_ms: Column,
    seq: Column,
) -> DataFrame:
    key_columns = [F.lit(part).alias(name) for name, part in zip(CELL_KEY, cell)]
    return df.select(
        seq.alias("put_seq"),
        *key_columns,
        value.alias("cell_value"),
        version_ms.alias("version_ms"),
    )


def _matches_column(family: str, qualifier: str) -> Column:
    return (F.col("col_family") == family) & (F.col("qualifier") == qualifier)


def import_puts(puts: DataFrame, table: str, load_name: str) -> DataFrame:
    """Write a log of puts to a cell store and return its cells. Idempotent per ``load_name``."""
    store = CellStore(puts.sparkSession, table)
    store.put(puts, load_name)
    return store.cells()


def scan_range(
    spark: SparkSession,
    table: str,
    start_key: str,
    stop_key: str,
    family: str = COLUMN_FAMILY,
    qualifier: str = SPEED_QUALIFIER,
) -> DataFrame:
    """Read one cell of every row from ``start_key`` (inclusive) to ``stop_key`` (exclusive).

    ``table`` is a cell store or a plain Parquet log of puts. Keys are compared as UTF-8 bytes. The
    range predicate is pushed down to the scan, which skips row groups outside the range. Rows
    without the cell have a null ``cell_value``.
    """
    store = CellStore(spark, table)
    if store.exists:
        puts = store.puts()
    else:
        log_df = spark.read.schema(SCHEMAS["store_cells"]).parquet(table)
        puts = log_df.withColumn(COMMIT_NO, F.lit(0))
    version_key = F.when(_matches_column(family, qualifier), F.struct(*VERSION_ORDER))
    return (
        puts.filter((F.col("row_key") >= start_key) & (F.col("row_key") < stop_key))
        .groupBy("row_key")
        .agg(F.max_by("cell_value", version_key).alias("cell_value"))
    )


def compact_store(
    spark: SparkSession, table: str, versions: int = MAX_VERSIONS
) -> DataFrame:
    """Compact a cell store to the latest versions of every cell and return those versions."""
    store = CellStore(spark, table, versions)
    store.compact()
    return store.versions()


def load_event_times(
    events: DataFrame, table: str, load_name: str, family: str = COLUMN_FAMILY
) -> DataFrame:
    """Bulk-load each device's event times, versioned by arrival time, and return affected cells.

    ``outcome`` is ``inserted`` for a new cell, ``updated`` if a put from this load became the
    latest version, and ``kept`` otherwise. The load is idempotent per ``load_name``.
    """
    store = CellStore(events.sparkSession, table)
    puts = _to_puts(
        events.filter(F.isnotnull("event_key") & F.isnotnull("event_ms")),
        cell=(F.col("event_key"), family, TIME_QUALIFIER),
        value=F.col("event_ms").cast("string"),
        version_ms=F.col("arrival_ms"),
        seq=F.col("seq"),
    )
    load_commit_no = store.put(puts, load_name)

    commit_no = F.col(COMMIT_NO)
    latest_put = F.max(F.struct(*VERSION_ORDER, "cell_value"))
    outcome = F.when(F.min(commit_no) == load_commit_no, "inserted").when(
        latest_put[COMMIT_NO] == load_commit_no, "updated"
    )
    return (
        store.puts()
        .filter(_matches_column(family, TIME_QUALIFIER) & (commit_no <= load_commit_no))
        .groupBy("row_key")
        .agg(
            latest_put["cell_value"].alias("cell_value"),
            latest_put["version_ms"].alias("version_ms"),
            outcome.otherwise("kept").alias("outcome"),
            (F.max(commit_no) == load_commit_no).alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )


def store_speeds(
    records: DataFrame,
    table: str,
    errors: str,
    run: Run,
    topic: str = SPEED_TOPIC,
    family: str = COLUMN_FAMILY,
) -> DataFrame:
    """Upsert every message of a streamed speed topic into a cell store and return its cells.

    Puts are versioned by broker timestamp, so redeliveries and retried writes are idempotent.
    Messages that cannot be decoded go to the ``errors`` dead-letter table. Progress is
    checkpointed every second unless ``run`` sets another trigger interval.
    """
    spark = records.sparkSession
    store = run.watched(CellStore(spark, table))
    dead_letter_table = TransactionalTable(spark, errors)
    speed = decode_utf8(F.col("msg_value"))

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        dead_letter_table.add_batch(batch_df.filter(speed.isNull()), commit_name)
        puts = _to_puts(
            batch_df.filter(speed.isNotNull()),
            cell=(F.concat(F.lit(SPEED_ROW_PREFIX), speed), family, SPEED_QUALIFIER),
            value=speed,
            version_ms=F.unix_millis("append_ts"),
            seq=F.col("msg_offset"),
        )
        store.put(puts, commit_name)

    run.every(SECOND_MS).for_each_batch(
        records.filter(F.col("topic") == topic), process_batch
    )
    return store.cells()
