"""Tests that a single scan of a micro-batch finds both window closing positions and hot keys."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from ebbline.jobs import window_joins
from ebbline.jobs.events import filter_complete_events
from ebbline.operators import joins, lateness
from ebbline.operators.arrivals import interleave_inputs
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.windows import Windows
from tests.event_cases import (
    split_into_batches,
    group_on_time_records,
    generate_messy_events,
)
from tests.support import Event, assert_rows_equal, to_sorted_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 4)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)


def outer_join(bench, left_batches, right_batches):
    streams = (
        bench.feed("keyed_events", *left_batches).stream,
        bench.feed("city_events", *right_batches).stream,
    )
    joined = window_joins.outer_join_event_windows(*streams, bench.output, bench.finish)
    return joined.select("left_seq", "right_seq")


@pytest.mark.parametrize(
    "join",
    [window_joins.outer_join_event_windows, window_joins.join_despite_idle_input],
)
def test_hot_key_detection_needs_no_extra_scan(bench, small_tasks, join):
    rows_read = bench.spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    events = [Event(seq, 0, seq, str(seq), "p", 1_000 * seq) for seq in range(60)]
    left, right = (bench.feed("keyed_events", events).stream for _ in range(2))
    instrumented_left = left.filter(F.udf(count_row, "boolean").asNondeterministic()())
    assert join(instrumented_left, right, bench.output, bench.finish).count() == len(
        events
    )
    assert rows_read.value == 5 * len(events)


@pytest.mark.parametrize("slide_ms", [None, 4_000, 25_000])
def test_summary_timeline_matches_full_timeline(bench, slide_ms):
    policy = WatermarkPolicy(Windows(10_000, slide_ms), 5_100)
    input_dfs = [
        bench.table("keyed_events", generate_messy_events(seed, 900) * 2)
        for seed in (1, 2)
    ]
    records = interleave_inputs([filter_complete_events(df) for df in input_dfs])
    full_timeline = policy.timeline(records)
    summary_timeline = policy.timeline(
        policy.outline(records, ["event_key"]), weight=F.col("weight")
    )
    assert (summary_timeline.last, summary_timeline.most_records) == (
        full_timeline.last,
        full_timeline.most_records,
    )
    windowed = policy.windows.assign(records, "event_ms")
    expected = to_sorted_rows(
        policy.classify(windowed, full_timeline, full_timeline.last)
    )
    assert_rows_equal(
        policy.classify(windowed, summary_timeline, full_timeline.last), expected
    )


@pytest.mark.parametrize("max_windows", [500_000, 2])
def test_hot_key_is_salted_only_if_its_records_are_on_time(
    bench, small_tasks, monkeypatch, max_windows
):
    find_hot_keys = window_joins.find_hot_keys
    detected_keys = []

    def spy_find_hot_keys(*args, **kwargs):
        hot_keys = find_hot_keys(*args, **kwargs)
        detected_keys.extend(
            to_sorted_rows(hot_keys.table, "_hot_event_key") if hot_keys.table else []
        )
        return hot_keys

    monkeypatch.setattr(window_joins, "find_hot_keys", spy_find_hot_keys)
    monkeypatch.setattr(lateness, "MAX_BROADCAST_WINDOWS", max_windows)
    # Two synthetic hot-key bursts; the second arrives after its window has closed.
    closing_event = Event(200, 0, 2, "closer", "p", 60_000)
    on_time = [Event(seq, 0, 1, "timely", "p", 1) for seq in range(100)]
    late = [Event(seq, 0, 3, "late", "p", 1) for seq in range(100, 200)]
    right_events = [
        Event(1, 0, 1, "timely", "p", 1),
        Event(2, 0, 1, "late", "p", 1),
        closing_event,
    ]
    joined = outer_join(bench, [[*on_time, closing_event, *late]], [right_events])
    assert_rows_equal(joined, [*product(range(100), [1]), (None, 2), (200, 200)])
    assert detected_keys == [("timely",)]


def test_outer_join_skips_nulls_and_empty_batches_and_keeps_duplicates(
    bench, small_tasks
):
    left_events = generate_messy_events(3, 300, span_ms=50_000)
    right_events = generate_messy_events(4, 60, span_ms=50_000)
    first, second = split_into_batches(left_events, 150)
    joined = outer_join(bench, [[], first * 2, second], [[], right_events])
    groups = group_on_time_records(
        [first + left_events, right_events], delay_ms=5_100
    ).values()
    seqs_per_group = [
        [[event.seq for event in side] or [None] for side in sides] for sides in groups
    ]
    assert_rows_equal(
        joined, [pair for sides in seqs_per_group for pair in product(*sides)]
    )
