"""Tumbling, sliding and gapped time windows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.time import window_start


@dataclass(frozen=True)
class Windows:
    """Time windows ``[start, start + size_ms)`` that start every ``slide_ms``.

    Omitting the slide gives tumbling windows. A slide shorter than the size gives overlapping
    windows. A longer slide, which Spark's built-in ``window`` rejects, leaves gaps between windows.
    """

    size_ms: int
    slide_ms: int | None = None
    offset_ms: int = 0

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.step_ms <= 0:
            raise ValueError("window size and slide must be positive")

    @property
    def step_ms(self) -> int:
        """The interval between consecutive window starts."""
        return self.size_ms if self.slide_ms is None else self.slide_ms

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain the same timestamp."""
        return (self.size_ms - 1) // self.step_ms + 1

    def latest_start(self, time_ms: Column) -> Column:
        """Return the latest window start at or before ``time_ms``."""
        return window_start(time_ms, self.step_ms, self.offset_ms)

    def latest_closed(self, watermark_ms: Column) -> Column:
        """Return the start of the latest window whose last millisecond the watermark has reached."""
        return self.latest_start(watermark_ms - (self.size_ms - 1))

    def is_closed(self, start_ms: Column, watermark_ms: Column) -> Column:
        """Check whether the watermark has reached the last millisecond of the window at ``start_ms``."""
        return start_ms + (self.size_ms - 1) <= watermark_ms

    def overlapping_starts(self, start_ms: Column) -> Column:
        """Return an array of window starts: every earlier window containing ``start_ms``, then its own."""
        lookback_ms = (self.overlap - 1) * self.step_ms
        return F.sequence(
            start_ms - lookback_ms, start_ms, F.lit(self.step_ms).cast("bigint")
        )

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add ``window_start``, emitting each input row once for every window that contains it."""
        time_ms = F.col(time_col)
        start_ms = self.latest_start(time_ms)
        if self.size_ms > self.step_ms:
            start_ms = F.explode(self.overlapping_starts(start_ms))
        windowed_df = df.withColumn("window_start", start_ms)
        if self.size_ms % self.step_ms == 0:
            return windowed_df
        return windowed_df.filter(time_ms < F.col("window_start") + self.size_ms)
