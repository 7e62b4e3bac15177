"""Test that event-time streaming results are independent of batch boundaries and restarts."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from ebbline.jobs import event_windows, window_joins
from ebbline.jobs.events import filter_complete_events
from ebbline.operators import joins, lateness
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.windows import Windows
from ebbline.sinks import tables
from ebbline.sinks.tables import TransactionalTable
from ebbline.streaming.closed_windows import WatermarkTrigger, process_closed_windows
from tests.event_cases import (
    BOUNDARY_EVENTS,
    T0,
    CITY_EVENTS,
    TWO_LATE_EVENTS,
    split_into_batches,
    expected_folds,
    classify_sequentially,
    group_on_time_records,
    generate_messy_events,
)
from tests.replay import StreamReplayer
from tests.support import Event, assert_rows_equal, to_sorted_rows, wait_until

LEFT = generate_messy_events(11, 240)
RIGHT = generate_messy_events(12, 60, span_ms=100_000)
JOIN_GROUPS = group_on_time_records([LEFT, RIGHT], delay_ms=5_100)


def read_pending_records(bench):
    return TransactionalTable(bench.spark, f"{bench.pause.checkpoint}/waiting").read()


def test_window_is_emitted_once_after_closing(bench):
    source = bench.feed("keyed_events")

    def run_fold(run, *events):
        source.send(*[[event] for event in events])
        return event_windows.fold_windows(source.stream, bench.output, run).select(
            "folded", "mark"
        )

    assert_rows_equal(run_fold(bench.pause), [])
    assert_rows_equal(run_fold(bench.pause, *TWO_LATE_EVENTS[:2]), [])
    assert_rows_equal(run_fold(bench.pause, TWO_LATE_EVENTS[2]), [("[1,2]", 1)])
    closed_windows = [("[1,2]", 1), ("3", T0 + 79_900)]
    assert_rows_equal(run_fold(bench.pause, *TWO_LATE_EVENTS[3:]), closed_windows)
    assert_rows_equal(read_pending_records(bench), [("4",)], "payload")
    for _ in range(2):
        assert_rows_equal(
            run_fold(bench.finish), [*closed_windows, ("4", T0 + 120_000)]
        )
    with pytest.raises(StreamingQueryException, match="declared finished"):
        run_fold(bench.finish, TWO_LATE_EVENTS[0])


@pytest.mark.parametrize(
    ("delay_ms", "max_windows"), [(5_000, 500_000), (0, 500_000), (5_000, 2)]
)
def test_fold_is_independent_of_batch_boundaries(
    bench, monkeypatch, delay_ms, max_windows
):
    monkeypatch.setattr(lateness, "MAX_BROADCAST_WINDOWS", max_windows)
    source = bench.feed(
        "keyed_events",
        *[batch[::-1] for batch in split_into_batches(LEFT, 70, 70, 171)],
    )
    folded_df = event_windows.fold_windows(
        source.stream, bench.output, bench.finish, delay_ms=delay_ms
    )
    assert_rows_equal(folded_df, expected_folds(LEFT, delay_ms=delay_ms))


def test_window_stays_open_across_many_batches(bench, monkeypatch):
    monkeypatch.setattr(tables, "MAX_COMMITS", 2)
    events = [Event(i, 0, i, "k", str(i), 9_000 - i) for i in range(5)]
    source = bench.feed("keyed_events", *zip(events))
    folded_df = event_windows.fold_windows(source.stream, bench.output, bench.finish)
    assert_rows_equal(folded_df, [("k", 0, "[[[[0,1],2],3],4]", 1)])


@pytest.mark.parametrize("slide_ms", [4_000, 25_000], ids=["overlapping", "gapped"])
def test_all_records_advance_watermark_even_between_windows(bench, slide_ms):
    source = bench.feed("keyed_events", *split_into_batches(LEFT, 55, 140))
    trigger = WatermarkTrigger(WatermarkPolicy(Windows(10_000, slide_ms), 5_000))
    on_time_df = process_closed_windows(
        [filter_complete_events(source.stream)],
        trigger,
        lambda df, _: df,
        bench.output,
        bench.finish,
    )
    classified = classify_sequentially([LEFT], slide_ms=slide_ms)
    expected = [(r.event.seq, r.window_start) for r in classified if not r.is_late]
    assert_rows_equal(on_time_df, expected, "seq", "window_start")


def test_resuming_with_different_window_size_raises(bench):
    source = bench.feed("keyed_events", TWO_LATE_EVENTS)
    event_windows.fold_windows(source.stream, bench.output, bench.pause)
    with pytest.raises(ValueError, match="other settings"):
        event_windows.fold_windows(
            source.stream, bench.output, bench.finish, size_ms=7_000
        )


def test_history_can_be_replayed_in_slices(bench):
    replayer = StreamReplayer(
        [bench.table("keyed_events", LEFT[::-1])], bench.path("replay"), slices=3
    )
    row_counts = []
    for is_last in replayer:
        run = bench.finish if is_last else bench.pause
        folded_df = event_windows.fold_windows(*replayer.streams, bench.output, run)
        row_counts.append(folded_df.count())
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2]
    assert_rows_equal(folded_df, expected_folds(LEFT))


def test_join_result_is_unchanged_by_restart_after_each_slice(bench):
    history_dfs = [
        bench.table("keyed_events", BOUNDARY_EVENTS),
        bench.table("city_events", CITY_EVENTS),
    ]
    replayer = StreamReplayer(history_dfs, bench.path("replay"), slices=3)
    for is_last in replayer:
        run = bench.finish if is_last else bench.pause
        joined_df = window_joins.join_event_windows(
            *replayer.streams, bench.output, run
        )
    assert_rows_equal(
        joined_df, [(1, 1), (2, 1), (5, 2), (6, 2)], "left_seq", "right_seq"
    )


def test_out_of_order_batches_fail_before_writing_on_every_retry(bench):
    source = bench.feed("keyed_events", TWO_LATE_EVENTS[3:], TWO_LATE_EVENTS[:3])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="out of order"):
            event_windows.fold_windows(source.stream, bench.output, bench.finish)
        assert bench.rows_written() == 0


def test_redelivered_records_are_accepted_and_deduplicated(bench):
    source = bench.feed("keyed_events", TWO_LATE_EVENTS[:3], TWO_LATE_EVENTS)
    folded_df = event_windows.fold_windows(source.stream, bench.output, bench.finish)
    assert_rows_equal(folded_df, expected_folds(TWO_LATE_EVENTS))


def test_long_run_bounds_commit_count_without_rewriting_backlog(bench, monkeypatch):
    monkeypatch.setattr(tables, "MAX_COMMITS", 4)
    backlog = [Event(i, 0, 100 * i, "k", str(i), 100 * i) for i in range(5_000)]
    city_batches = [
        [Event(i, 0, 10_000 * i, "k", "city", 10_000 * i)] for i in range(8)
    ]
    streams = (
        bench.feed("keyed_events", backlog).stream,
        bench.feed("city_events", *city_batches).stream,
    )
    assert (
        window_joins.join_event_windows(*streams, bench.output, bench.pause).count()
        == 600
    )
    state_commits = TransactionalTable(
        bench.spark, f"{bench.pause.checkpoint}/waiting"
    ).live_commits()
    assert state_commits[0].number == 0 and len(state_commits) <= 4
    assert len(TransactionalTable(bench.spark, bench.output).live_commits()) <= 4


def test_output_is_exactly_once_after_mid_batch_crash(bench, monkeypatch):
    first_batch, second_batch = split_into_batches(LEFT, 120)
    source = bench.feed("keyed_events", first_batch)
    event_windows.fold_windows(source.stream, bench.output, bench.pause)
    bench.forget_last_batch()
    source.send(second_batch)

    def simulate_crash(*_):
        raise OSError("between the output and the state")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between"
    ):
        patch.setattr(TransactionalTable, "replace", simulate_crash)
        event_windows.fold_windows(source.stream, bench.output, bench.finish)
    recovered_df = event_windows.fold_windows(source.stream, bench.output, bench.finish)
    assert_rows_equal(recovered_df, expected_folds(LEFT))


@pytest.mark.parametrize(
    ("delay_ms", "rescued"),
    [(5_100, [("5", "beijing"), ("6", "beijing")]), (5_000, [])],
)
def test_ended_input_does_not_hold_back_watermark(bench, delay_ms, rescued):
    left = bench.feed("keyed_events", BOUNDARY_EVENTS)
    right = bench.feed("city_events", CITY_EVENTS)
    joined_df = window_joins.join_event_windows(
        left.stream, right.stream, bench.output, bench.finish, delay_ms=delay_ms
    )
    expected = [("1", "hangzhou"), ("2", "hangzhou"), *rescued]
    assert_rows_equal(joined_df, expected, "left_payload", "right_payload")


@pytest.mark.parametrize(
    ("left_cuts", "right_cuts"),
    [
        ((200, 230), (0, 25)),
        ((20, 90), (60, 60)),
    ],
    ids=["left", "right"],
)
def test_join_is_independent_of_which_input_is_ahead(bench, left_cuts, right_cuts):
    left = bench.feed("keyed_events")
    right = bench.feed("city_events")
    runs = [bench.pause, bench.pause, bench.finish]
    for left_batch, right_batch, run in zip(
        split_into_batches(LEFT, *left_cuts),
        split_into_batches(RIGHT, *right_cuts),
        runs,
    ):
        streams = left.send(left_batch).stream, right.send(right_batch).stream
        joined_df = window_joins.join_event_windows(*streams, bench.output, run)
    expected = [
        (a.seq, b.seq) for sides in JOIN_GROUPS.values() for a, b in product(*sides)
    ]
    assert_rows_equal(joined_df, expected, "left_seq", "right_seq")
    assert read_pending_records(bench).isEmpty()


def test_marking_one_input_ended_lets_other_input_close_windows(bench):
    first_batch, second_batch, third_batch = split_into_batches(LEFT, 100, 220)
    left = bench.feed("keyed_events", first_batch)
    right = bench.feed("city_events", RIGHT)
    streams = left.stream, right.stream
    window_joins.join_event_windows(
        *streams, bench.output, replace(bench.pause, ended_inputs=[1])
    )
    left.send(second_batch, third_batch)
    joined_df = window_joins.join_event_windows(*streams, bench.output, bench.pause)
    expected = [
        (a.seq, b.seq) for sides in JOIN_GROUPS.values() for a, b in product(*sides)
    ]
    assert_rows_equal(joined_df, expected, "left_seq", "right_seq")
    assert read_pending_records(bench).filter("event_ms < 140000").isEmpty()


def test_outer_join_salts_skewed_windows_without_spurious_unmatched_rows(
    bench, monkeypatch
):
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 4)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)
    left = bench.feed("keyed_events", LEFT)
    right = bench.feed("city_events", RIGHT)
    streams = left.stream, right.stream
    joined_df = window_joins.outer_join_event_windows(
        *streams, bench.output, bench.finish
    )
    expected = [
        pair
        for sides in JOIN_GROUPS.values()
        for pair in product(
            *[[event.seq for event in side] or [None] for side in sides]
        )
    ]
    assert_rows_equal(joined_df, expected, "left_seq", "right_seq")


def test_unmatched_record_is_buffered_until_window_closes(bench):
    left = bench.feed(
        "keyed_events", [Event(1, 0, 1, "a", "x", 100), Event(2, 0, 2, "b", "y", 100)]
    )
    right = bench.feed("city_events", [Event(1, 0, 3, "c", "z", 100)])

    def run_join(run):
        joined_df = window_joins.outer_join_event_windows(
            left.stream, right.stream, bench.output, run
        )
        return joined_df.select("left_payload", "right_payload")

    assert_rows_equal(run_join(bench.pause), [])
    right.send([Event(2, 0, 4, "a", "partner", 9_999)])
    assert_rows_equal(
        run_join(bench.finish), [("x", "partner"), ("y", "null"), ("null", "z")]
    )


def test_minute_is_aggregated_once_when_its_windows_close_in_different_batches(bench):
    left = bench.feed("keyed_events", *split_into_batches(LEFT, 60, 150))
    right = bench.feed("city_events", *split_into_batches(RIGHT, 25, 55))
    pair_counts = Counter()
    distinct_keys = defaultdict(set)
    for (key, start), sides in JOIN_GROUPS.items():
        for _, city_event in product(*sides):
            pair_counts[city_event.payload, start // 60_000 * 60_000] += 1
            distinct_keys[city_event.payload, start // 60_000 * 60_000].add(key)
    assert_rows_equal(
        window_joins.total_pairs_per_city(
            left.stream, right.stream, bench.output, bench.finish
        ),
        [
            (*group, n_pairs, len(distinct_keys[group]))
            for group, n_pairs in pair_counts.items()
        ],
    )


def test_three_way_join_deduplicates_actions_across_batches(bench):
    click_events = [
        event._replace(payload="click") for event in generate_messy_events(13, 50)
    ]
    actions = [
        (e.seq, e.arrival_ms, e.event_ms, e.event_key, 1, 1, e.payload)
        for e in click_events
    ]
    sources = [
        bench.feed("keyed_events", *split_into_batches(LEFT, 100)),
        bench.feed("city_events", RIGHT),
        bench.feed("feed_actions", actions[:30], actions),
    ]
    joined_df = window_joins.join_three_streams(
        *[source.stream for source in sources], bench.output, bench.finish
    )
    groups = group_on_time_records([LEFT, RIGHT, click_events], delay_ms=5_100).values()
    expected = [
        [event.seq for event in triple]
        for sides in groups
        for triple in product(*sides)
    ]
    assert_rows_equal(joined_df, expected, "left_seq", "right_seq", "action_id")


def test_three_way_join_salts_skewed_input_and_replicates_only_other_inputs(
    bench, monkeypatch
):
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 100)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    apply_salt = joins._deal_to_lanes
    shuffled_row_counts = []

    def apply_salt_and_count(*args):
        salted_df = apply_salt(*args)
        shuffled_row_counts.append(salted_df.count())
        return salted_df

    monkeypatch.setattr(joins, "_deal_to_lanes", apply_salt_and_count)
    hot_key_events = [Event(i, 0, 1, "k", "p", 1) for i in range(400)]
    streams = [
        bench.feed("keyed_events", hot_key_events).stream,
        bench.feed("city_events", hot_key_events[:1]).stream,
        bench.feed("feed_actions", [(1, 1, 1, "k")]).stream,
    ]
    assert (
        window_joins.join_three_streams(*streams, bench.output, bench.finish).count()
        == 400
    )
    n_events, n_city_events, n_actions = shuffled_row_counts[-3:]
    assert n_events == 400 and 1 < n_city_events == n_actions < 20


def test_arrival_time_join_drops_no_matches(bench):
    left = bench.feed("keyed_events", *split_into_batches(LEFT, 200))
    right = bench.feed("city_events", *split_into_batches(RIGHT, 10, 31))
    joined_df = window_joins.join_arrival_windows(
        left.stream, right.stream, bench.output, bench.finish
    )
    expected = [
        (a.seq, b.seq)
        for a, b in product(LEFT, RIGHT)
        if None not in a + b
        and (a.event_key, a.arrival_ms // 5_000) == (b.event_key, b.arrival_ms // 5_000)
    ]
    assert_rows_equal(joined_df, expected, "left_seq", "right_seq")


def test_arrival_time_join_raises_on_out_of_order_records(bench):
    left = bench.feed("keyed_events", *split_into_batches(LEFT, 50)[::-1])
    right = bench.feed("city_events", RIGHT)
    with pytest.raises(StreamingQueryException, match="out of order"):
        window_joins.join_arrival_windows(
            left.stream, right.stream, bench.output, bench.finish
        )


def test_processing_time_join_closes_window_while_inputs_are_idle(bench):
    left = bench.feed("keyed_events", BOUNDARY_EVENTS)
    right = bench.feed("city_events", CITY_EVENTS)

    def run_join(run):
        return window_joins.join_clock_windows(
            left.stream, right.stream, bench.output, run, 1_000
        )

    with bench.following(lambda: run_join(bench.follow)):
        wait_until(lambda: bench.rows_written() > 0)
    joined_df = run_join(bench.finish)
    assert_rows_equal(
        joined_df, zip(range(1, 7), [1, 1, 1, 1, 2, 2]), "left_seq", "right_seq"
    )


def test_processing_time_join_spreads_file_backlog_across_windows(bench):
    def make_batches(payload):
        return [
            [Event(i, 0, None, "k", payload, 10 * i + len(payload))] for i in range(4)
        ]

    sources = bench.feed("keyed_events", *make_batches("l")), bench.feed(
        "city_events", *make_batches("rr")
    )
    streams = [source.stream for source in sources]
    joined_df = window_joins.join_clock_windows(
        *streams, bench.output, bench.finish, size_ms=20
    )
    expected = [(i, i, "k", "l", "rr", 10 * i + 1, 10 * i + 2) for i in range(4)]
    assert_rows_equal(joined_df.drop("window_start"), expected)
    assert joined_df.select("window_start").distinct().count() == 4


def test_last_window_is_emitted_with_no_data_micro_batches_disabled(bench):
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    source = bench.feed("keyed_events", TWO_LATE_EVENTS[:2])
    run = replace(bench.finish, settings=settings)
    counts_df = event_windows.count_windows_leniently(source.stream, bench.output, run)
    assert_rows_equal(counts_df, [("a", T0 + 50_000, 2)])


def test_finished_lenient_count_rejects_new_records_on_every_retry(bench):
    source = bench.feed("keyed_events", TWO_LATE_EVENTS[:2])
    for _ in range(2):
        counts_df = event_windows.count_windows_leniently(
            source.stream, bench.output, bench.finish
        )
        assert_rows_equal(counts_df, [("a", T0 + 50_000, 2)])
    source.send(TWO_LATE_EVENTS[2:3])
    for run in (bench.finish, bench.pause):
        with pytest.raises(StreamingQueryException, match="declared finished"):
            event_windows.count_windows_leniently(source.stream, bench.output, run)


def test_lenient_count_is_between_on_time_and_total_counts(bench):
    extreme_events = [
        Event(-999, 0, -1, "early", "p", -1),
        Event(9_999, 0, 10**6, "far", "p", 10**18),
    ]
    events = [extreme_events[0], *LEFT, extreme_events[1]]
    first_batch, *remaining_batches = split_into_batches(events, 60, 120, 180)
    source = bench.feed("keyed_events", first_batch)
    partial_df = event_windows.count_windows_leniently(
        source.stream, bench.output, bench.pause
    )
    assert 0 < partial_df.count()
    final_df = event_windows.count_windows_leniently(
        source.send(*remaining_batches).stream, bench.output, bench.finish
    )

    rows = to_sorted_rows(final_df)
    counts = Counter({(key, start): n_records for key, start, n_records in rows})
    classified = classify_sequentially([events])
    on_time_counts = Counter(
        (r.event.event_key, r.window_start) for r in classified if not r.is_late
    )
    total_counts = Counter((r.event.event_key, r.window_start) for r in classified)
    assert len(counts) == len(rows)
    assert on_time_counts <= counts < total_counts
