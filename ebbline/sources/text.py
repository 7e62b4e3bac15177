"""Batch and streaming readers for line-delimited text files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

SAMPLE_LINES = (
    "The tide comes in, the tide goes out.",
    "What comes after the window has closed is late;",
    "what comes before is counted.",
)


def read_lines(spark: SparkSession, path: str | None = None) -> DataFrame:
    """One ``line_text`` per line of the UTF-8 files at ``path``, or of a built-in sample.

    A line ends at CR LF, a lone LF or a lone CR.
    """
    if path is None:
        logger.warning(
            "No input path was given, so the built-in sample lines are used."
        )
        return spark.range(1).select(
            F.explode(F.lit(list(SAMPLE_LINES))).alias("line_text")
        )
    return spark.read.text(path).toDF("line_text")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the text files that arrive in a directory as ``file_name`` and ``line_text``."""
    lines_df = spark.readStream.text(path)
    return lines_df.select(
        F.col("_metadata.file_name"), F.col("value").alias("line_text")
    )
