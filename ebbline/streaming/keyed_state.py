"""Stateful stream processing that keeps one small state row per key across micro-batches.

Stateful operators such as ``transformWithState`` process all rows of a key in a single task. Here
the state is a keyed table instead, so each micro-batch is a regular batch job that can split hot
keys. The table is sorted by the key's hash bucket, and a batch reads only the buckets it touches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.arrivals import (
    ArrivalPosition,
    interleave_inputs,
    compute_arrival_stats,
)
from ebbline.session import cached, create_empty_df
from ebbline.sinks.tables import TransactionalTable, KeyedTable, last_write_wins
from ebbline.streaming.ordering import ArrivalOrderValidator
from ebbline.streaming.runs import Run

# Skip the bucket filter when a batch touches this many buckets, since it would prune little data.
MAX_LISTED_BUCKETS = 2_000
_BUCKET_COLUMN = "_bucket"


def process_with_state(
    stream_df: DataFrame,
    key: str,
    advance: Callable[[DataFrame, DataFrame | None], DataFrame],
    emit: Callable[[DataFrame], DataFrame],
    remember: Callable[[DataFrame], DataFrame],
    output: str,
    run: Run,
) -> DataFrame:
    """Append the results of every micro-batch to a table, and return that table.

    ``advance`` combines a batch with the state of its keys, which is initially ``None``. From its
    result, ``emit`` selects the output rows and ``remember`` selects the new state of changed keys.
    A batch that is out of order by ``arrival_ms`` and ``seq`` fails before any write.
    """
    spark = stream_df.sparkSession
    output_table = run.watched(TransactionalTable(spark, output))
    validator = ArrivalOrderValidator(spark, run)
    get_latest_state = last_write_wins([_BUCKET_COLUMN, key])
    bucket = F.hash(key).alias(_BUCKET_COLUMN)
    state_table = KeyedTable(
        spark,
        f"{run.checkpoint}/state",
        lambda df: get_latest_state(df).orderBy(_BUCKET_COLUMN),
    )

    def load_state(batch_df: DataFrame) -> DataFrame:
        keys_df = batch_df.select(key).distinct()
        state_df = state_table.read()
        buckets = [row[0] for row in keys_df.select(bucket).take(MAX_LISTED_BUCKETS)]
        if len(buckets) < MAX_LISTED_BUCKETS:
            state_df = state_df.filter(F.col(_BUCKET_COLUMN).isin(buckets))
        return state_df.drop(_BUCKET_COLUMN).join(keys_df, key, "semi")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        # The state is committed last, so its commit means the batch was fully processed.
        if state_table.commits.number_of(batch_name) is not None:
            return
        high_water_marks = {
            0: ArrivalPosition(*values)
            for values in state_table.commits.notes().get("last", [])
        }
        new_records_df = validator.admit(
            interleave_inputs([batch_df]), high_water_marks, batch_name
        )
        metadata = {
            "last": list(
                (
                    high_water_marks | compute_arrival_stats(new_records_df, 1).last
                ).values()
            )
        }
        state_df = (
            load_state(new_records_df) if state_table.commits.next_number else None
        )
        with cached(advance(new_records_df.drop("input_no"), state_df)) as result_df:
            output_table.add_batch(emit(result_df), batch_name)
            state_updates_df = remember(result_df).select("*", bucket)
            state_table.upsert(
                state_updates_df.sortWithinPartitions(_BUCKET_COLUMN),
                batch_name,
                metadata,
            )

    run.for_each_batch(stream_df, process_batch)
    if output_table.next_number:
        return output_table.read()
    return emit(advance(create_empty_df(spark, stream_df.schema), None))
