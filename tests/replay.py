"""Replay historical data as a stream of micro-batches, in arrival order."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.files import FileSystemDirectory
from ebbline.functions.numbers import LONG_MAX, LONG_MIN


def split_by_arrival_time(
    df: DataFrame, slices: int, time_column: str = "arrival_ms"
) -> list[DataFrame]:
    """Split a DataFrame into consecutive time ranges with roughly equal row counts."""
    probabilities = [index / slices for index in range(1, slices)]
    quantiles = (
        df.approxQuantile(time_column, probabilities, 0.001) if probabilities else []
    )
    # An empty DataFrame has no quantiles but must still produce the same number of slices.
    boundaries = [int(quantile) for quantile in quantiles] or [LONG_MIN] * len(
        probabilities
    )
    time_ms = F.col(time_column)
    return [
        df.filter((time_ms > start) & (time_ms <= end))
        for start, end in pairwise([LONG_MIN, *boundaries, LONG_MAX])
    ]


class StreamReplayer:
    """Writes tables, one time slice at a time, to the source directories of ``streams``.

    Each iteration appends the next slice of every table and yields whether it was the last. This
    lets a job run on historical data as if it were live, including stops, restarts and open windows.
    """

    def __init__(
        self,
        tables: Sequence[DataFrame],
        base_dir: str,
        slices: int,
        time_column: str = "arrival_ms",
    ) -> None:
        self._paths = [f"{base_dir}/input-{i}" for i in range(len(tables))]
        self._deliveries = list(
            zip(*[split_by_arrival_time(df, slices, time_column) for df in tables])
        )
        self.streams = []
        for df, path in zip(tables, self._paths):
            FileSystemDirectory(df.sparkSession, path).create()
            self.streams.append(
                df.sparkSession.readStream.schema(df.schema).parquet(path)
            )

    def __iter__(self) -> Iterator[bool]:
        for batch_number, batch_dfs in enumerate(self._deliveries, start=1):
            for df, path in zip(batch_dfs, self._paths):
                df.write.parquet(path, mode="append")
            yield batch_number == len(self._deliveries)
