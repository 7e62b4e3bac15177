"""Spark session configuration and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.files import FileSystemDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SETTINGS_LOCK = threading.RLock()

# Streaming jobs re-plan and recompile the same few small jobs for every micro-batch. These
# settings reuse generated code, reduce the overhead of building plans from Python, and split even
# small batches across several tasks. A batch's checkpoints are cleaned up once unreferenced.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``, overridden by ``settings``.

    This helper is optional; jobs also run on any other session.
    """
    builder = SparkSession.builder.appName("ebbline")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder that lasts as long as this
    process. A cluster has to name one, because its machines share no temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ebbline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary subdirectory of the shared directory and delete it on exit."""
    shared_dir = FileSystemDirectory(spark, get_shared_dir(spark))
    name = f"{label}-{uuid.uuid4().hex}"
    shared_dir.add_subfolder(name)
    try:
        yield f"{shared_dir.path}/{name}"
    finally:
        shared_dir.remove_if_own(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if unquote(urlparse(shared_dir).path) not in unquote(
        spark.sparkContext.getCheckpointDir() or ""
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block; lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Holds a lock so that one thread's defaults are not mistaken for explicit session settings by
    another. Keep the ``with`` block short.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(F.lit(False))
