"""Tumbling count windows: a fixed number of consecutive rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MIN, integer_divide, widen_to_decimal
from ebbline.operators.blocks import sample_blocks
from ebbline.operators.running import RunningAggregate, with_running


@dataclass(frozen=True)
class CountWindows:
    """Groups each key's non-null values into windows of ``size`` consecutive rows."""

    key: str
    order: Sequence[str]
    value: str
    size: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a window holds at least one row")

    def totals(
        self, df: DataFrame, remainders_df: DataFrame | None = None
    ) -> DataFrame:
        """Sum each window of ``df``, resuming from the earlier state in ``remainders_df``."""
        weighted_df = df.select(
            self.key,
            *self.order,
            F.lit(1).cast("bigint").alias("n_seen"),
            widen_to_decimal(F.col(self.value)).alias("total"),
            F.lit(True).alias("is_new"),
        )
        if remainders_df is not None:
            # Represent all earlier rows of a key as one pre-aggregated row that sorts first.
            min_sort_values = {name: F.lit(LONG_MIN) for name in self.order}
            weighted_df = weighted_df.unionByName(
                remainders_df.withColumns({**min_sort_values, "is_new": F.lit(False)})
            )
        blocks = sample_blocks(weighted_df, self.order, [self.key])
        running_count = {"n_seen": RunningAggregate(F.sum, F.col("n_seen"))}
        window_no = integer_divide(F.col("n_seen") - 1, self.size) + 1
        return (
            with_running(weighted_df, self.order, blocks, running_count, [self.key])
            .groupBy(self.key, window_no.alias("window_no"))
            .agg(
                F.max("n_seen").alias("n_seen"),
                F.sum("total").alias("total"),
                F.max("is_new").alias("is_new"),
            )
            .filter("is_new")
            .withColumn("is_full", F.col("n_seen") % self.size == 0)
        )

    def averages(self, totals_df: DataFrame) -> DataFrame:
        """Return the average of each full window, truncated toward zero."""
        average = integer_divide(F.col("total"), self.size).alias("average")
        return totals_df.filter("is_full").select(self.key, "window_no", average)

    def remainders(self, totals_df: DataFrame) -> DataFrame:
        """Return each key's row count so far and the sum of its incomplete window."""
        return totals_df.groupBy(self.key).agg(
            F.max("n_seen").alias("n_seen"),
            F.sum(F.when(~F.col("is_full"), F.col("total"))).alias("total"),
        )
