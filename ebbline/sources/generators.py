"""Synthetic data sources for trying out and load-testing jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.routing import replicate


def number_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Return the integers from ``start`` to ``end``, inclusive, in the column ``num``."""
    return spark.range(start, end + 1).toDF("num")


def stream_counter(
    spark: SparkSession, per_second: int = 1, copies: int = 1
) -> DataFrame:
    """Stream an incrementing counter (1, 2, 3, ...) with the ``number_ticks`` schema.

    Each of the parallel ``copies`` emits the full sequence under its own ``counter_id``.
    """
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return replicate(rate_df, copies).select(
        (F.col("value") * copies + F.col("copy_no")).alias("seq"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        F.col("copy_no").cast("bigint").alias("counter_id"),
        F.lit("a").alias("tick_type"),
        (F.col("value") + 1).alias("num"),
    )


def stream_text_counter(
    spark: SparkSession, prefix: str = "test1,test2,", per_second: int = 1
) -> DataFrame:
    """Stream a counter as text, where ``line_text`` is ``prefix`` followed by the number."""
    line_col = F.concat(F.lit(prefix), F.col("num").cast("string")).alias("line_text")
    return stream_counter(spark, per_second).select("seq", "arrival_ms", line_col)
