"""Top-N queries, globally or per group, and ranking within partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = 2**33 - 1


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked in ``place``. Each task sends at most ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order``, ranked in ``place``.

    Spark also applies the limit before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a hot group shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def rank_within_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort each partition without a shuffle, adding its ID (``task_no``) and row rank (``place``)."""
    row_number = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) + 1
    return df.sortWithinPartitions(*order).withColumns(
        {"task_no": F.spark_partition_id(), "place": row_number}
    )
