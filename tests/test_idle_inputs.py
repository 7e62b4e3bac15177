"""Test that the idle-aware watermark trigger gives exact results while sorting only a few rows."""

import random

import pytest

from ebbline.functions.numbers import LONG_MAX
from ebbline.jobs.events import filter_complete_events
from ebbline.jobs.window_joins import join_despite_idle_input
from ebbline.operators.arrivals import interleave_inputs
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.windows import Windows
from ebbline.streaming import idle_inputs
from ebbline.streaming.closed_windows import Progress
from tests.event_cases import split_into_batches
from tests.support import Event, assert_rows_equal
from tests.test_keyed_windows import PAIR_COLUMNS, reference_idle_join

# Synthetic traffic: one record every 100 ms, with event time 4 seconds ahead of arrival time.
STEADY_EVENTS = [
    Event(seq, 0, 100 * seq, "k", "p", 100 * seq + 4_000) for seq in range(30, 300)
]


def generate_bursty_events(seed, idle_ms):
    """Generate dense traffic with gaps around the idle timeout, ties, null keys and duplicates."""
    rng = random.Random(seed)
    events = []
    arrival_ms = -20_000
    for seq in range(600):
        idle_gaps_ms = [idle_ms, idle_ms + 1, idle_ms + 23_000]
        arrival_ms += rng.choice(
            idle_gaps_ms if rng.random() < 0.02 else [0, 1, 300, 500]
        )
        event_ms = arrival_ms - rng.choices([0, 7_000, 19_000], [8, 1, 1])[0]
        event = Event(seq, 0, arrival_ms, rng.choice([*"abcdefg", None]), "p", event_ms)
        events += [event] * rng.choices([1, 2], [20, 1])[0]
    return [*events, Event(600, 0, arrival_ms + 1, "a", "p", arrival_ms)]


def join(bench, left_batches, right_batches, **options):
    streams = (
        bench.feed("keyed_events", *left_batches).stream,
        bench.feed("city_events", *right_batches).stream,
    )
    return join_despite_idle_input(*streams, bench.output, bench.finish, **options)


def test_sorted_row_count_does_not_grow_with_input_volume(bench, monkeypatch):
    original_with_running = idle_inputs.with_running
    sorted_row_counts = []

    def spy_with_running(df, *args):
        sorted_row_counts.append(df.count())
        return original_with_running(df, *args)

    monkeypatch.setattr(idle_inputs, "with_running", spy_with_running)
    trigger = idle_inputs.IdleAwareWatermarkTrigger(
        WatermarkPolicy(Windows(10_000), 5_100), 10_000
    )
    for gap_ms in (50, 5):
        events = [Event(ms, 0, ms, "k", "p", ms) for ms in range(2, 30_000, gap_ms)]
        records_df = interleave_inputs(
            [filter_complete_events(bench.table("keyed_events", events))] * 2
        )
        result = trigger.settle(records_df, Progress(repr(trigger), {0, 1}))
        assert result.most_records == 2 * 10_000 // gap_ms
    assert sorted_row_counts[0] == sorted_row_counts[1] < 50


@pytest.mark.parametrize(
    ("idle_ms", "cuts", "is_large"),
    [
        (10_000, (), False),
        (10_000, (210, 420), False),
        (3_000, (), True),
        (0, (300,), False),
    ],
)
def test_dense_inputs_match_per_record_reference_join(
    bench, monkeypatch, idle_ms, cuts, is_large
):
    if is_large:
        monkeypatch.setattr(idle_inputs, "MAX_BROADCAST_SILENCES", 1)
        monkeypatch.setattr(idle_inputs, "MAX_UNCUT_ROWS", 1)
    inputs = [generate_bursty_events(seed + len(cuts), idle_ms) for seed in (10, 20)]
    joined_df = join(
        bench,
        *[split_into_batches(events, *cuts) for events in inputs],
        idle_ms=idle_ms,
    )
    assert_rows_equal(joined_df, reference_idle_join(inputs, idle_ms), *PAIR_COLUMNS)


def test_window_closes_on_first_record_after_idle_timeout(bench):
    sparse_events = [
        Event(1, 0, 3_400, "k", "p", 1),
        Event(2, 0, 40_000, "other", "p", 1),
    ]
    assert_rows_equal(
        join(bench, [STEADY_EVENTS], [sparse_events]),
        [(seq, 1, 13_500) for seq in range(30, 60)],
        *PAIR_COLUMNS,
    )


def test_idle_timeout_for_late_starting_input_counts_from_other_inputs_first_record(
    bench,
):
    trigger = idle_inputs.IdleAwareWatermarkTrigger(
        WatermarkPolicy(Windows(10_000), 5_100), 10_000
    )
    inputs = STEADY_EVENTS, [Event(1, 0, 40_000, "k", "p", 1)]
    records_df = interleave_inputs(
        [
            filter_complete_events(bench.table("keyed_events", events))
            for events in inputs
        ]
    )
    accepted_df = trigger.settle(records_df, Progress(repr(trigger), {0, 1})).kept
    assert_rows_equal(
        accepted_df.filter("window_start = 0"), [(13_100,)] * 30, "closed_at.arrival_ms"
    )


@pytest.mark.parametrize("idle_ms", [10_000, LONG_MAX])
def test_extreme_timestamps_and_timeouts_do_not_overflow(bench, idle_ms):
    # Synthetic timestamps near the limits of the 64-bit range.
    inputs = [
        [*STEADY_EVENTS, Event(300, 0, LONG_MAX - 2, "k", "p", 6_000 - LONG_MAX)],
        [Event(1, 0, 3_400, "k", "p", 1), Event(2, 0, LONG_MAX - 1, "k", "p", 30_000)],
    ]
    joined_df = join(bench, *[[events] for events in inputs], idle_ms=idle_ms)
    assert_rows_equal(joined_df, reference_idle_join(inputs, idle_ms), *PAIR_COLUMNS)


def test_join_is_empty_when_inputs_have_no_valid_records(bench):
    invalid_events = [Event(1, 0, 1, None, "p", 1), Event(2, 0, 2, "k", None, 1)]
    assert_rows_equal(join(bench, [invalid_events], [[]]), [])
