"""Arrival ordering of records across one or more inputs.

Records are ordered by arrival time, then input index, then sequence number.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MAX


class ArrivalPosition(NamedTuple):
    """A record's position in the arrival order."""

    arrival_ms: int
    input_no: int
    seq: int

    def column(self) -> Column:
        """Return this position as a struct literal comparable with ``position_column()``."""
        fields = self._asdict().items()
        return F.struct(
            *[F.lit(value).cast("bigint").alias(name) for name, value in fields]
        )


ARRIVAL_ORDER = ("arrival_ms", "seq")
MERGED_ORDER = ArrivalPosition._fields
MAX_POSITION = ArrivalPosition(LONG_MAX, LONG_MAX, LONG_MAX)


def position_column() -> Column:
    """Return the arrival position struct for records produced by ``interleave_inputs``."""
    return F.struct(*MERGED_ORDER)


def interleave_inputs(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union tables or streams with the same schema, tagging each with a 0-based ``input_no``."""
    tagged_inputs = [
        df.withColumn("input_no", F.lit(input_no).cast("bigint"))
        for input_no, df in enumerate(inputs)
    ]
    return reduce(DataFrame.unionByName, tagged_inputs)


class ArrivalStats(NamedTuple):
    """The record count, earliest arrival time and last position of each input."""

    n_records: int
    first_ms: int | None
    last: dict[int, ArrivalPosition]


def compute_arrival_stats(records: DataFrame, n_inputs: int) -> ArrivalStats:
    """Summarize interleaved records in one pass. Empty inputs are omitted from ``last``."""
    last_position_aggs = [
        F.max(F.when(F.col("input_no") == i, position_column()))
        for i in range(n_inputs)
    ]
    n_records, first_ms, *last_positions = records.agg(
        F.count("*"), F.min("arrival_ms"), *last_position_aggs
    ).first()
    return ArrivalStats(
        n_records,
        first_ms,
        {i: ArrivalPosition(*row) for i, row in enumerate(last_positions) if row},
    )
