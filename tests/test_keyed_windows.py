"""Tests for keyed window jobs with custom columns, custom functions and idle inputs."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ebbline.jobs import event_windows, window_joins
from ebbline.operators import lateness
from ebbline.sinks.tables import TransactionalTable
from ebbline.streaming.keyed_windows import (
    KeyedStream,
    WindowJoin,
    join_windows,
    reduce_windows,
)
from tests.event_cases import split_into_batches, generate_messy_events
from tests.support import Event, assert_rows_equal

PAIR_COLUMNS = ("left_seq", "right_seq", "closed_at_ms")


def add_idle_gaps(events, seed):
    idle_buckets = random.Random(seed).sample(range(12), 5)
    return [event for event in events if event.arrival_ms // 13_000 not in idle_buckets]


def reference_idle_join(inputs, idle_ms=10_000):
    arrivals = sorted(
        (event.arrival_ms, side, event)
        for side in (0, 1)
        for event in inputs[side]
        if None not in event
    )
    max_event_ms, last_arrival_ms, watermark = [0, 0], [arrivals[0][0]] * 2, -5_100
    open_windows = defaultdict(lambda: ([], []))
    pairs = []
    for index, (now_ms, side, event) in enumerate(arrivals):
        window_start = event.event_ms // 10_000 * 10_000
        if window_start + 9_999 > watermark:
            open_windows[window_start, event.event_key][side].append(event.seq)
        max_event_ms[side], last_arrival_ms[side] = (
            max(max_event_ms[side], event.event_ms),
            now_ms,
        )
        running = {later_side for _, later_side, _ in arrivals[index + 1 :]}
        active = [
            i
            for i in running
            if len(running) < 2 or now_ms - last_arrival_ms[i] <= idle_ms
        ]
        min_progress_ms = min((max_event_ms[i] for i in active), default=float("inf"))
        watermark = max(watermark, min_progress_ms - 5_100)
        for window in [
            window for window in open_windows if window[0] + 9_999 <= watermark
        ]:
            pairs += [(*pair, now_ms) for pair in product(*open_windows.pop(window))]
    return pairs


def test_join_windows_supports_custom_key_time_and_output_columns(bench):
    orders = bench.feed(
        "shop int, item string, at bigint, seen bigint, no int, price int",
        [(1, "a", 10, 1, 1, 5), (1, "b", 10, 2, 2, 6), (None, "a", 10, 3, 3, 7)],
    )
    refunds = bench.feed(
        "store int, article string, paid bigint, seen bigint, no int",
        [(1, "a", 99, 1, 1), (1, "b", 100, 2, 2), (None, "a", 10, 3, 3)],
    )
    join = WindowJoin(
        KeyedStream(orders.stream, ["shop", "item"], "at", ("seen", "no")),
        KeyedStream(refunds.stream, ["store", "article"], "paid", ("seen", "no")),
        lambda order, refund: [
            order["price"],
            (refund["paid"] - order["at"]).alias("wait"),
        ],
    )
    assert_rows_equal(
        join_windows(join, bench.output, bench.finish, size_ms=100, delay_ms=0),
        [(5, 89)],
    )


def test_reduce_windows_supports_custom_reduce_function(bench):
    rows = [
        ("k", 5, 1, 1, "a"),
        ("k", 1, 2, 1, "b"),
        ("k", 1, 2, 1, "b"),
        ("k", 3, 2, 2, "c"),
    ]
    feed = bench.feed(
        "who string, at bigint, seen bigint, no int, word string",
        *split_into_batches(rows, 3),
    )
    source = KeyedStream(feed.stream, ["who"], "at", ("seen", "no"), has_copies=True)
    reduced_df = reduce_windows(
        source,
        F.upper("word"),
        lambda acc, x: F.concat(acc, x),
        bench.output,
        bench.finish,
        10,
        0,
    )
    assert reduced_df.columns == ["who", "window_start", "folded"]
    assert_rows_equal(reduced_df, [("k", 0, "ABC")])


def test_track_levels_ignores_small_changes_and_restores_state_after_restart(bench):
    readings = [
        ("5", 0),
        ("12", 0),
        ("x", 99_000),
        ("19", 0),
        (" 99", 0),
        ("+9", 9_999),
    ]
    readings += [("-1", 14_998), ("29", 1), ("7", 14_999), ("99", 1)]
    events = [
        Event(index, 0, 1, "k", *reading) for index, reading in enumerate(readings)
    ]
    feed = bench.feed("keyed_events", events[:3])
    assert_rows_equal(
        event_windows.track_levels(feed.stream, bench.output, bench.pause), []
    )
    levels_df = event_windows.track_levels(
        feed.send(events[3:]).stream, bench.output, bench.finish
    )
    assert_rows_equal(levels_df, [("k", 0, 19, 1, 5), ("k", 10_000, -1, 0, 2)])


def test_join_reveals_to_clicks_deduplicates_redelivered_actions(bench):
    def action(seq, action_type, event_ms, user_id=1, attrs=None):
        return seq, seq, event_ms, None, user_id, 7, action_type, None, None, attrs

    first_batch = [action(1, "reveal", 900, attrs="{cut"), action(2, "click", 400)] * 2
    new_actions = [
        action(3, "click", 10_000),
        action(4, "click", 5, 2),
        action(5, "click", 9_999),
    ]
    feed = bench.feed("feed_actions", first_batch)
    window_joins.join_reveals_to_clicks(feed.stream, bench.output, bench.pause)
    feed.send(first_batch + new_actions)
    assert_rows_equal(
        window_joins.join_reveals_to_clicks(feed.stream, bench.output, bench.finish),
        [
            (1, 2, 1, 7, 0, 900, 400, -500, "{cut"),
            (1, 5, 1, 7, 0, 900, 9_999, 9_099, "{cut"),
        ],
    )


@pytest.mark.parametrize(
    ("seed", "left_cuts", "right_cuts", "max_windows"),
    [
        (1, (30, 90), (5, 20), 500_000),
        (2, (3, 20, 60), (40, 40, 45), 500_000),
        (3, (70,), (), 2),
    ],
)
def test_idle_join_is_independent_of_batch_boundaries(
    bench, monkeypatch, seed, left_cuts, right_cuts, max_windows
):
    monkeypatch.setattr(lateness, "MAX_BROADCAST_WINDOWS", max_windows)
    inputs = [
        add_idle_gaps(generate_messy_events(seed + n, n), seed + n) for n in (240, 90)
    ]
    left = bench.feed("keyed_events", *split_into_batches(inputs[0], *left_cuts)).stream
    right = bench.feed(
        "city_events", *split_into_batches(inputs[1], *right_cuts)
    ).stream
    pairs_df = window_joins.join_despite_idle_input(
        left, right, bench.output, bench.finish
    )
    expected = reference_idle_join(inputs)
    assert sorted(expected) != sorted(reference_idle_join(inputs, idle_ms=10**9))
    assert_rows_equal(pairs_df, expected, *PAIR_COLUMNS)


class TestASilentInput:
    @pytest.fixture
    def join(self, bench):
        feeds = bench.feed("keyed_events"), bench.feed("city_events")

        def run_join(run, *times_per_input):
            for feed, times in zip(feeds, times_per_input):
                feed.send(
                    [
                        Event(arrival, 0, arrival, "k", "p", event_ms)
                        for arrival, event_ms in times
                    ]
                )
            streams = [feed.stream for feed in feeds]
            return window_joins.join_despite_idle_input(
                *streams, bench.output, run
            ).select(*PAIR_COLUMNS)

        return run_join

    def test_idle_input_does_not_block_watermark(self, bench, join):
        assert_rows_equal(join(bench.pause, [(1, 1), (10_002, 20_000)], [(2, 2)]), [])
        closed_df = join(bench.pause, [(10_003, 0), (10_004, 21_000)])
        assert_rows_equal(closed_df, [(1, 2, 10_003), (10_003, 2, 10_003)])
        resumed_df = join(bench.finish, [], [(10_005, 3), (10_006, 20_001)]).filter(
            "right_seq > 2"
        )
        assert_rows_equal(
            resumed_df, [(10_002, 10_006, 10_006), (10_004, 10_006, 10_006)]
        )

    def test_stays_idle_when_failed_batch_is_replayed_in_final_run(
        self, bench, join, monkeypatch
    ):
        def fail_state_write(*_):
            raise OSError("between the output and the state")

        join(bench.pause, [(1, 1)], [(2, 2)])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TransactionalTable, "replace", fail_state_write)
            join(bench.pause, [(20_000, 20_000), (20_001, 20_001)])
        assert_rows_equal(join(bench.finish), [(1, 2, 20_000)])

    def test_rejects_out_of_order_arrivals_from_idle_period(self, bench, join):
        join(bench.pause, [(1, 1), (50_000, 50_000)], [(2, 2)])
        with pytest.raises(StreamingQueryException, match="out of order"):
            join(bench.pause, [], [(3, 3)])

    def test_ended_input_stays_ended_across_runs(self, bench, join):
        assert_rows_equal(
            join(replace(bench.pause, ended_inputs=[1]), [(1, 1)], [(2, 2)]), []
        )
        assert_rows_equal(join(bench.pause, [(3, 20_000), (4, 5)]), [(1, 2, 3)])
