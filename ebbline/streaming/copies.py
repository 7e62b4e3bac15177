"""Deduplicate a stream with no limit on how many duplicates arrive or how far apart they are.

Without a time bound, every deduplication key must be retained indefinitely. A streaming
``dropDuplicates`` would hold all keys in the state store, look them up one at a time, and send all
duplicates of a row to a single task. Here duplicates are combined before the shuffle, and the keys
are stored in a Parquet table in the checkpoint directory. Each micro-batch reads only the
one-minute buckets that it touches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.time import MINUTE_MS, window_start
from ebbline.operators.merging import get_earliest_per_key
from ebbline.sinks.tables import TransactionalTable
from ebbline.streaming.runs import BatchHandler, Run

MAX_LISTED_MINUTES = 1_000
_MINUTE_COLUMN = "_minute"


@dataclass(frozen=True)
class DeduplicationSpec:
    """Defines duplicates as rows with equal values in the non-null ``identity`` columns.

    Duplicates must have the same ``time_ms``. If they can differ in other columns, the first row
    by ``order`` is kept.
    """

    identity: Sequence[str]
    time_ms: Column
    order: Sequence[str] = ()

    def first_of_each(self, df: DataFrame) -> DataFrame:
        """Return one row per deduplication key."""
        if self.order:
            return get_earliest_per_key(df, self.identity, self.order)
        return df.dropDuplicates(self.identity)


def for_each_deduplicated_batch(
    stream_df: DataFrame,
    copies: DeduplicationSpec,
    handler: BatchHandler,
    run: Run,
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Run the stream and pass each micro-batch's previously unseen rows to ``handler``.

    After a failure, ``handler`` may receive the same rows again under the same batch name.
    ``reduce`` can shrink or filter rows before the shuffle, but must preserve the key columns.
    """
    seen_keys_table = TransactionalTable(
        stream_df.sparkSession, f"{run.checkpoint}/seen"
    )
    key_columns = list(copies.identity)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # The keys are committed last, so their commit means the batch was fully processed.
        if seen_keys_table.number_of(batch_name) is not None:
            return
        batch_keys_df = batch_df.select(
            *key_columns, window_start(copies.time_ms, MINUTE_MS).alias(_MINUTE_COLUMN)
        )
        reduced_df = reduce(batch_df)
        deduplicated_df = copies.first_of_each(reduced_df)
        if seen_keys_table.next_number:
            seen_keys_df = seen_keys_table.read()
            minutes = [
                row[0]
                for row in batch_keys_df.select(_MINUTE_COLUMN)
                .distinct()
                .take(MAX_LISTED_MINUTES)
            ]
            if len(minutes) < MAX_LISTED_MINUTES:
                seen_keys_df = seen_keys_df.filter(F.col(_MINUTE_COLUMN).isin(minutes))
            deduplicated_df = deduplicated_df.join(
                seen_keys_df.select(key_columns).distinct(), key_columns, "anti"
            )
        handler(deduplicated_df.select(*reduced_df.columns), batch_name)
        seen_keys_table.consolidate(
            lambda keys_df: keys_df.distinct().orderBy(_MINUTE_COLUMN, *key_columns)
        )
        seen_keys_table.append(batch_keys_df, batch_name)

    run.for_each_batch(stream_df, process_batch)


def append_deduplicated(
    stream_df: DataFrame, copies: DeduplicationSpec, output: str, run: Run
) -> DataFrame:
    """Append the first occurrence of each row to a table, and return the table's contents."""
    output_table = run.watched(TransactionalTable(stream_df.sparkSession, output))
    for_each_deduplicated_batch(stream_df, copies, output_table.add_batch, run)
    return output_table.read(stream_df.schema)
