"""Shared constants and helpers for jobs over events with the ``keyed_events`` table schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.arrivals import ARRIVAL_ORDER
from ebbline.operators.blocks import sample_blocks
from ebbline.operators.watermarks import with_max_event_time, with_min_input_progress

WINDOW_MS = 10_000
WATERMARK_DELAY_MS = 5_000
WINDOW_KEYS = ("event_key", "window_start")
LEFT, RIGHT, THIRD = range(3)


def is_complete() -> Column:
    """Return whether an event's key, payload and event time are all non-null."""
    return F.isnotnull("event_key") & F.isnotnull("payload") & F.isnotnull("event_ms")


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Filter to complete events and drop the ``source_no`` column."""
    return events.filter(is_complete()).drop("source_no")


def traced(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return complete events with ``newest_ms``, the max event time seen before each one.

    Blocks are sampled before filtering so that sampling does not read keys or payloads.
    """
    blocks = sample_blocks(events, ARRIVAL_ORDER, keys)
    return with_max_event_time(events.filter(is_complete()), blocks, keys)


def trace_combined_progress(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return both inputs' complete events with the combined event-time progress before each."""
    return with_min_input_progress(
        [filter_complete_events(left), filter_complete_events(right)]
    )
