"""Reject micro-batches that violate arrival order before anything is written."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.arrivals import MERGED_ORDER, ArrivalPosition, position_column
from ebbline.sinks.tables import TransactionalTable
from ebbline.streaming.runs import Run


class ArrivalOrderValidator:
    """Distinguishes harmless redeliveries from out-of-order records.

    The positions of all accepted records are stored in the checkpoint directory. They are read
    only if a batch has records at or before a high-water mark, and only for that time range.
    """

    def __init__(self, spark: SparkSession, run: Run) -> None:
        self._positions = TransactionalTable(spark, f"{run.checkpoint}/positions")

    def admit(
        self,
        batch_df: DataFrame,
        high_water_marks: Mapping[int, ArrivalPosition],
        batch_name: str,
    ) -> DataFrame:
        """Return the interleaved records past their input's high-water mark and log their positions.

        All other records must be redeliveries. Otherwise the batch fails, as does every retry.
        """
        is_behind = F.lit(False)
        for input_no, high_water_mark in high_water_marks.items():
            is_behind |= (F.col("input_no") == input_no) & (
                position_column() <= high_water_mark.column()
            )
        if high_water_marks and not self._are_known(
            batch_df.filter(is_behind).select(*MERGED_ORDER)
        ):
            raise ValueError(
                "a record arrived before an earlier batch: the input is out of order"
            )
        new_records_df = batch_df.filter(~is_behind)
        self._positions.add_batch(new_records_df.select(*MERGED_ORDER), batch_name)
        return new_records_df

    def _are_known(self, positions_df: DataFrame) -> bool:
        first_ms, last_ms = positions_df.agg(
            F.min("arrival_ms"), F.max("arrival_ms")
        ).first()
        if first_ms is None:
            return True
        seen_positions_df = self._positions.read(positions_df.schema)
        seen_positions_df = seen_positions_df.filter(
            F.col("arrival_ms").between(first_ms, last_ms)
        )
        return positions_df.subtract(seen_positions_df).isEmpty()
