"""Parquet tables with atomic writes, stored as immutable commit directories.

Plain Parquet cannot be updated in place, and overwriting a directory deletes the old data before
the new data is written. Each write (a *commit*) therefore goes to a new subdirectory and becomes
visible once Spark writes its ``_SUCCESS`` marker. Partial writes are never visible. A table
supports only one writer at a time.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.files import FileSystemDirectory
from ebbline.operators.merging import get_latest_per_key
from ebbline.session import create_empty_df

COMMIT_NO = "commit_no"
MAX_COMMITS = 24
# Appended commits of at least this size do not benefit from compaction.
LARGE_FOLDER_BYTES = 64 * 2**20
# Spark assigns files to tasks by size, but repetitive rows, such as a hot key's join output,
# compress to almost nothing. Without a row limit, one task would read most of a table's rows.
ROWS_PER_FILE = 500_000
_MAX_RECORDS_PER_FILE_CONF = "spark.sql.files.maxRecordsPerFile"
_METADATA_FILE = "_details.json"

MergeFunction = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A completed write that supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    name: str
    attempt: str

    @classmethod
    def of_folder(cls, dir_name: str) -> "Commit":
        number, since, name, attempt = dir_name.split(".")
        return cls(int(number), int(since), name, attempt)

    @property
    def folder(self) -> str:
        return f"{self.number:010d}.{self.since}.{self.name}.{self.attempt}"


class TransactionalTable:
    """A table that supports atomic appends and overwrites.

    A write's optional name, such as a micro-batch ID, is its idempotency key: each name is
    committed at most once.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._format = file_format
        self._watchers: list[Callable[[DataFrame], None]] = []
        self._folder = FileSystemDirectory(spark, path)
        self._commits = list(
            map(Commit.of_folder, self._folder.subfolders_with("_SUCCESS"))
        )

    @property
    def next_number(self) -> int:
        """The next commit number, or 0 if the table has no commits."""
        return self._commits[-1].number + 1 if self._commits else 0

    def number_of(self, name: str | None) -> int | None:
        """Return the number of the commit with this name, or None if there is none."""
        return next((c.number for c in reversed(self._commits) if c.name == name), None)

    def live_commits(self) -> list[Commit]:
        """Return the commits in the table's current snapshot, oldest first."""
        active_commits: list[Commit] = []
        for commit in reversed(self._commits):
            if not active_commits or commit.number < active_commits[-1].since:
                active_commits.append(commit)
        return active_commits[::-1]

    def replaced_paths(self) -> list[str]:
        """Return the paths of superseded commits, which can be deleted once readers finish."""
        superseded_commits = sorted(set(self._commits) - set(self.live_commits()))
        return [f"{self._folder.path}/{commit.folder}" for commit in superseded_commits]

    def append(
        self, df: DataFrame, name: str | None = None, notes: Mapping | None = None
    ) -> bool:
        """Append ``df``. Returns False without writing if ``name`` is already committed."""
        committed = self._commit(df, self.next_number, name, notes)
        for callback in self._watchers if committed else ():
            callback(self._read(self._commits[-1:]).drop(COMMIT_NO))
        return committed

    def add_batch(self, df: DataFrame, name: str, notes: Mapping | None = None) -> bool:
        """Append a micro-batch, first compacting small commits so they do not accumulate."""
        if self.number_of(name) is None:
            self.consolidate(lambda recent_df: recent_df, LARGE_FOLDER_BYTES)
        return self.append(df, name, notes)

    def watch(self, callback: Callable[[DataFrame], None]) -> None:
        """Register ``callback`` to receive the rows of each subsequent append after it commits."""
        self._watchers.append(callback)

    def replace(
        self, df: DataFrame, name: str | None = None, notes: Mapping | None = None
    ) -> bool:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._commit(df, 0, name, notes)

    def consolidate(
        self, merge: MergeFunction, size_threshold_bytes: float = math.inf
    ) -> None:
        """Compact recent commits using ``merge`` once there are ``MAX_COMMITS`` of them.

        To limit write amplification, the oldest commits are skipped while they are larger than
        all later ones combined. Only commits after the latest one of ``size_threshold_bytes`` or
        more are considered.
        """
        candidates = self.live_commits()
        if len(candidates) < MAX_COMMITS:
            return
        sizes_newest_first = (
            self._folder.size(commit.folder) for commit in reversed(candidates)
        )
        sizes = list(
            takewhile(lambda size: size < size_threshold_bytes, sizes_newest_first)
        )[::-1]
        if len(sizes) < MAX_COMMITS:
            return
        candidates = candidates[-len(sizes) :]
        while len(candidates) > 2 and sizes[0] > sum(sizes[1:]):
            del candidates[0], sizes[0]
        self._commit(
            merge(self._read(candidates)), candidates[0].since, notes=self.notes()
        )

    def notes(self) -> dict:
        """Return the custom JSON metadata stored with the latest commit."""
        return self._details()["notes"] if self._commits else {}

    def read(self, fallback_schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. ``fallback_schema`` is required if there are no commits."""
        if self._commits:
            return self._read(self.live_commits())
        if fallback_schema is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return create_empty_df(self._spark, fallback_schema)

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        paths = [f"{self._folder.path}/{commit.folder}" for commit in commits]
        schema = StructType.fromJson(self._details()["schema"])
        return self._spark.read.load(paths, self._format, schema)

    def _details(self) -> dict:
        return json.loads(
            self._folder.read_text(f"{self._commits[-1].folder}/{_METADATA_FILE}")
        )

    def _commit(
        self,
        df: DataFrame,
        since: int,
        name: str | None = None,
        notes: Mapping | None = None,
    ) -> bool:
        if name is not None and not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a commit name holds only letters, digits, - and _, not {name!r}"
            )
        if self.number_of(name) is not None:
            return False
        commit = Commit(self.next_number, since, name or "", uuid.uuid4().hex[:12])
        if since < commit.number:
            self._remove_replaced()
        metadata = {"schema": df.schema.jsonValue(), "notes": notes or {}}
        self._folder.add_subfolder(commit.folder)
        self._folder.write_text(
            f"{commit.folder}/{_METADATA_FILE}", json.dumps(metadata)
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if self._spark.conf.get(_MAX_RECORDS_PER_FILE_CONF, None) is None:
            writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.save(f"{self._folder.path}/{commit.folder}", self._format, "append")
        self._commits.append(commit)
        return True

    def _remove_replaced(self) -> None:
        """Delete the superseded commit directories that this instance wrote.

        Deletion is deferred until the next overwrite or compaction to give readers time to finish.
        """
        for commit in set(self._commits) - set(self.live_commits()):
            if self._folder.remove_if_own(commit.folder):
                self._commits.remove(commit)


def last_write_wins(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the most recently committed row per key."""
    return lambda changes_df: get_latest_per_key(changes_df, keys, [COMMIT_NO])


class KeyedTable:
    """A persistent merge-on-read table whose upsert cost scales with the change, not the table.

    An upsert only appends its rows, tagged with ``commit_no``. Reads reduce them to one row per
    key using ``merge``, which must be associative because it may be applied in stages.
    """

    def __init__(self, spark: SparkSession, path: str, merge: MergeFunction) -> None:
        self.commits = TransactionalTable(spark, path)
        self._merge = merge

    def upsert(
        self, df: DataFrame, name: str | None = None, notes: Mapping | None = None
    ) -> bool:
        """Upsert ``df`` (at most one row per key). Returns False if ``name`` is already committed."""
        if self.commits.number_of(name) is not None:
            return False
        self.commits.consolidate(
            lambda changes_df: self._numbered(self._merged(changes_df))
        )
        return self.commits.append(self._numbered(df), name, notes)

    def watch(self, callback: Callable[[DataFrame], None]) -> None:
        """Register ``callback`` to receive the rows of each subsequent upsert after it commits."""
        self.commits.watch(callback)

    def read(self, fallback_schema: StructType | None = None) -> DataFrame:
        """Return the current row for each key."""
        changes_df = self.commits.read(fallback_schema)
        if len(self.commits.live_commits()) <= 1:
            return changes_df.drop(COMMIT_NO)
        return self._merged(changes_df)

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        return self._merge(changes_df).select(*changes_df.drop(COMMIT_NO).columns)

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(COMMIT_NO, F.lit(self.commits.next_number).cast("bigint"))
