"""Helpers for building small inputs, feeding streams and comparing results."""

import math
import threading
import time
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.sinks.tables import TransactionalTable
from ebbline.sources.tables import SCHEMAS, stream_parquet
from ebbline.streaming.runs import Mode, Run


class Event(NamedTuple):
    seq: int
    source_no: int
    arrival_ms: int
    event_key: str | None
    payload: str | None
    event_ms: int | None


def tick(seq, arrival_ms, num, counter_id=1, tick_type="a"):
    return seq, arrival_ms, counter_id, tick_type, num


def message(offset, value, topic="speed", partition_no=0, append_ms=None):
    append_ms = 1_000 * offset if append_ms is None else append_ms
    append_time = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=append_ms
    )
    value_bytes = value.encode() if isinstance(value, str) else value
    return offset, topic, partition_no, append_time, None, value_bytes


def make_arrow_table(schema_spec: str, rows) -> pa.Table:
    """Build an Arrow table. ``schema_spec`` is a table name in ``SCHEMAS`` or a DDL string."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema_spec, schema_spec)))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, path: Path, schema_spec: str):
        path.mkdir()
        self.path = path
        self._layout = schema_spec
        self._numbers = count()
        self.stream = stream_parquet(
            spark, str(path), SCHEMAS.get(schema_spec, schema_spec), 1
        )

    def send(self, *batches):
        for batch in batches:
            file = self.path / f"{next(self._numbers):04d}.parquet"
            pq.write_table(make_arrow_table(self._layout, batch), file)
            # Spark processes files in modification time order, so keep the timestamps distinct.
            time.sleep(0.01)
        return self


class JobHarness:
    """Manages the inputs, output and checkpoint of a job under test."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self._numbers = count()
        self.output = self.path("output")
        self.pause = Run(self.path("checkpoint"), Mode.PAUSE)
        self.finish = Run(self.path("checkpoint"), Mode.FINISH)
        self.follow = Run(self.path("checkpoint"), Mode.FOLLOW)

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def table(self, schema_spec: str, rows) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(schema_spec, rows))

    def feed(self, schema_spec: str, *batches) -> FileStreamSource:
        return FileStreamSource(
            self.spark, self.folder / f"feed-{next(self._numbers)}", schema_spec
        ).send(*batches)

    def rows_written(self) -> int:
        table = TransactionalTable(self.spark, self.output)
        return table.read().count() if table.next_number else 0

    def forget_last_batch(self):
        """Simulate a crash just before the last micro-batch was committed to the checkpoint."""
        commits_dir = next((self.folder / "checkpoint").rglob("commits"))
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    @contextmanager
    def following(self, job):
        """Run a follow-mode streaming job in a background thread until the context exits."""
        thread = threading.Thread(target=job)
        thread.start()
        try:
            wait_until(lambda: self.spark.streams.active)
            yield self.spark.streams.active[0]
        finally:
            for query in self.spark.streams.active:
                query.stop()
            thread.join()


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.02)


def _sort_key(row):
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), repr(row)


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by content."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(result: DataFrame | pa.Table, expected, *columns: str):
    """Assert that the rows match ``expected``, including duplicates and ignoring order."""
    actual = to_sorted_rows(result, *columns)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
