"""Non-windowed counts and deduplication of keyed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.jobs.events import filter_complete_events
from ebbline.operators.arrivals import ARRIVAL_ORDER
from ebbline.operators.blocks import sample_blocks
from ebbline.operators.joins import lookup_join
from ebbline.operators.routing import replicate
from ebbline.operators.running import with_row_number
from ebbline.streaming.copies import DeduplicationSpec, append_deduplicated
from ebbline.streaming.keyed_state import process_with_state
from ebbline.streaming.runs import Run, upsert_updates

EVENT_DEDUP_KEYS = ("event_key", "payload", "event_ms")


def log_running_counts(events: DataFrame) -> DataFrame:
    """Return a changelog of running counts per key, with one row per record with a non-null key."""
    keyed_df = events.filter(F.col("event_key").isNotNull()).select(
        "event_key", *ARRIVAL_ORDER
    )
    blocks = sample_blocks(keyed_df, ARRIVAL_ORDER, ["event_key"])
    counts_df = with_row_number(
        keyed_df, ARRIVAL_ORDER, blocks, "n_so_far", ["event_key"]
    )
    return counts_df.select("seq", "event_key", "n_so_far")


def stream_running_counts(events: DataFrame, output: str, run: Run) -> DataFrame:
    """Emit a key's running count after every streaming record, not just once per micro-batch."""

    def update_counts(batch_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        counts_df = log_running_counts(batch_df)
        if state_df is None:
            return counts_df
        running_count = (F.col("n_so_far") + F.zeroifnull("total")).alias("n_so_far")
        return lookup_join(counts_df, state_df, ["event_key"]).select(
            "seq", "event_key", running_count
        )

    return process_with_state(
        events.select("event_key", *ARRIVAL_ORDER),
        "event_key",
        update_counts,
        emit=lambda df: df,
        remember=lambda df: df.groupBy("event_key").agg(
            F.max("n_so_far").alias("total")
        ),
        output=output,
        run=run,
    )


def count_keys(
    events: DataFrame, output: str, run: Run, source_copies: int = 1
) -> DataFrame:
    """Maintain a running count per key, with the stream replicated ``source_copies`` times."""
    keys_df = events.select("event_key").filter(F.col("event_key").isNotNull())
    replicated_df = replicate(keys_df, source_copies)
    counts_df = replicated_df.groupBy("event_key").agg(F.count("*").alias("n_records"))
    return upsert_updates(counts_df, ["event_key"], output, run)


def drop_resends(events: DataFrame, output: str, run: Run) -> DataFrame:
    """Deduplicate a stream, emitting only the first occurrence however late a duplicate arrives."""
    occurrences_df = filter_complete_events(events).select(
        *EVENT_DEDUP_KEYS,
        F.col("seq").alias("first_seq"),
        F.col("arrival_ms").alias("first_arrival_ms"),
    )
    dedup_spec = DeduplicationSpec(
        EVENT_DEDUP_KEYS, F.col("event_ms"), ["first_arrival_ms", "first_seq"]
    )
    return append_deduplicated(occurrences_df, dedup_spec, output, run)
