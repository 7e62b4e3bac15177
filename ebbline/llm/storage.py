"""Helpers for intermediate tables in shared scratch storage and direct file I/O from tasks."""

import os
import uuid
from itertools import count
from typing import Self
from urllib.parse import urlparse

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ebbline.session import scratch_folder, new_scratch_path


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so that it survives executor loss."""
    return _materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))


class TempWorkspace:
    """Context manager for a temporary directory in shared scratch storage, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = scratch_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> Self:
        self._path = self._folder.__enter__()
        return self

    def __exit__(self, *error) -> None:
        self._folder.__exit__(*error)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the workspace. The result is valid only in the ``with`` block."""
        return _materialize_to_parquet(df, f"{self._path}/{next(self._numbers)}")


def qualify_path(path: str) -> str:
    """Return ``path`` with a URI scheme so Spark and all tasks resolve it to the same location."""
    return (
        path.rstrip("/") if urlparse(path).scheme else f"file://{os.path.abspath(path)}"
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a qualified path, and the path within that filesystem."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create_output_folder(path: str) -> str:
    """Create a directory and return its qualified path. Raise if the path already exists."""
    filesystem, fs_path = resolve_filesystem(qualify_path(path))
    if filesystem.get_file_info(fs_path).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    filesystem.create_dir(fs_path)
    return qualify_path(path)


def attempt_file_name(suffix: str) -> str:
    """Return a file name unique to this task attempt, so retries never reuse a partial file."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
