"""Small hand-computed test cases covering boundary conditions and tie-breaking in jobs."""

from ebbline.functions.numbers import LONG_MAX
from ebbline.functions.time import HOUR_MS
from ebbline.jobs import (
    delay_tuning,
    event_windows,
    features,
    number_streams,
    topics,
    users,
    window_joins,
)
from ebbline.jobs.telemetry import waveforms
from tests.event_cases import BOUNDARY_EVENTS, CITY_EVENTS
from tests.odd_tables import channel, make_frame_json
from tests.support import Event, assert_rows_equal, message, tick


def events(bench, *rows):
    """Build an events DataFrame from (source, arrival time, key, payload, event time) tuples."""
    return bench.table(
        "keyed_events", [Event(seq, *row) for seq, row in enumerate(rows)]
    )


def make_boundary_streams(bench):
    """Return join inputs where event 4 raises max event time to 115,000 after the right ends."""
    return bench.table("keyed_events", BOUNDARY_EVENTS), bench.table(
        "city_events", CITY_EVENTS
    )


def test_record_is_buffered_until_watermark_reaches_last_millisecond_of_window(bench):
    events_df = events(
        bench,
        (0, 0, "a", "p", 1),
        (0, 1, "a", "p", 9_999),
        (0, 2_999, "A", "p", 2),
        (0, 3_000, "a", "p", 14_998),
        (0, 6_000, "a", "p", 14_999),
        (0, 12_000, "a", "late", 3),
        (0, 15_000, None, "p", 99_000),
    )
    expected = [(0, 3, 2), (3_000, 4, 3), (6_000, 2, 1), (12_000, 2, 1)]
    assert_rows_equal(event_windows.gauge_open_windows(events_df), expected)


def test_join_delay_sweep_changes_at_exact_millisecond_boundary(bench):
    sweep_df = delay_tuning.sweep_join_delays(
        *make_boundary_streams(bench), delays_ms=[5_001, 5_002]
    )
    assert_rows_equal(sweep_df, [(5_001, 2, 0, 2, 2), (5_002, 0, 0, 4, 0)])


def test_left_input_precedes_right_on_arrival_time_tie(bench):
    left_df = events(
        bench, (0, 1, "k", "p", 50_000), (0, 2, "k", "p", 0), (0, 3, "k", "p", 0)
    )
    right_df = events(bench, (0, 2, "k", "p", 50_000), (0, 3, "k", "p", 0))
    assert_rows_equal(
        delay_tuning.sweep_join_delays(left_df, right_df, delays_ms=[0]),
        [(0, 1, 1, 1, 2)],
    )


def test_backfill_overwrites_previous_output(bench):
    history_dfs = make_boundary_streams(bench)
    for delay_ms, missed in ((5_001, True), (5_002, False)):
        joined_df = window_joins.backfill_window_join(
            *history_dfs, bench.output, delay_ms=delay_ms
        )
        expected = [(1, 1, False), (2, 1, False), (5, 2, missed), (6, 2, missed)]
        assert_rows_equal(joined_df, expected, "left_seq", "right_seq", "missed")


def test_hot_spots_break_ties_by_window_then_key(bench):
    keys_and_times = [("A", 10_000), ("A", 10_001), ("a", 0), ("a", 1), ("B", 9_999)]
    keys_and_times += [("z", 15_099), ("a", 2)]
    left_df = events(
        bench, *[(0, 1, key, "é", event_ms) for key, event_ms in keys_and_times]
    )
    right_df = events(bench, (0, 0, "B", "abc", 0))
    assert_rows_equal(
        window_joins.find_buffer_hot_spots(left_df, right_df, top=3),
        [
            ("B", 0, 1, 1, 1, 1, 5),
            ("a", 0, 2, 2, 0, 0, 4),
            ("A", 10_000, 3, 2, 0, 0, 4),
        ],
    )


def test_learned_delay_allows_exactly_one_percent_late_records(bench):
    def make_source_rows(source_no, n_on_time):
        """Build a source's rows; the last two training rows need delays of 10,002 and 20,002 ms."""
        training_rows = [(source_no, 0, "k", "p", 50_000)] * n_on_time
        training_rows += [
            (source_no, 1, "k", "p", 30_000),
            (source_no, 50, "k", "p", 20_000),
        ]
        return [
            *training_rows,
            (source_no, 51, "k", "p", 39_999),
            (source_no, 101, "k", "p", 29_999),
        ]

    events_df = events(
        bench, *make_source_rows(0, 98), *make_source_rows(1, 97), (2, 51, "k", "p", 1)
    )
    expected = [(0, 10_002, 100, 2, 1), (1, 20_002, 99, 2, 0)]
    assert_rows_equal(delay_tuning.learn_source_delays(events_df), expected)


def test_feed_feature_lookback_windows_have_inclusive_start(bench):
    times_and_types = [
        (HOUR_MS - 1, "reveal"),
        (HOUR_MS, "click"),
        (3 * HOUR_MS, "reveal"),
    ]
    times_and_types += [(5 * HOUR_MS - 1, "reveal"), (0, "Click"), (None, "click")]
    actions = [
        (i, 0, time_ms, None, None, 7, action_type)
        for i, (time_ms, action_type) in enumerate(times_and_types)
    ]
    assert_rows_equal(
        features.build_hourly_feed_features(bench.table("feed_actions", actions * 2)),
        [
            (7, 1 * HOUR_MS, 0, 1, 0.0, 0, 1, 0.0, 0, 1, 0.0),
            (7, 2 * HOUR_MS, 1, 1, 1.0, 1, 1, 1.0, 1, 1, 1.0),
            (7, 4 * HOUR_MS, 1, 2, 0.5, 0, 1, 0.0, 1, 2, 0.5),
            (7, 5 * HOUR_MS, 1, 3, 1 / 3, 0, 2, 0.0, 1, 2, 0.5),
        ],
    )


def test_city_profile_uses_latest_name_and_age_even_if_null(bench):
    names = [
        (2, 1, "zs"),
        (1, 1, "ls"),
        (3, 2, "zs"),
        (4, 2, None),
        (5, 3, "ls"),
        (6, 4, "ww"),
    ]
    ages = [(2, "zs", 18), (1, "zs", 99), (3, "ls", 21)]
    ages += [(4, "ww", 5), (5, "ww", None), (6, None, 7)]
    cities = [(user_id, "x") for user_id in (1, 1, 2, 3, 4, 5, None)] + [
        (4, "X"),
        (1, None),
    ]
    tables = zip(("user_names", "user_cities", "name_ages"), (names, cities, ages))
    profile_df = users.profile_cities(*[bench.table(*table) for table in tables])
    assert_rows_equal(profile_df, [("x", 5, 3, 2, 19.5), ("X", 1, 1, 0, None)])


def test_offset_audit_counts_gaps_and_redeliveries_per_partition(bench):
    messages = [message(offset, None) for offset in (3, 3, 3, 4, 7)]
    messages += [message(3, "v", partition_no=1), message(0, "v", "Speed")]
    assert_rows_equal(
        topics.audit_offsets(bench.table("topic_records", messages)),
        [
            ("speed", 0, 3, 8, 3, 2, 2),
            ("speed", 1, 3, 4, 1, 0, 0),
            ("Speed", 0, 0, 1, 1, 0, 0),
        ],
    )


def test_play_progress_is_uncapped_and_null_for_invalid_input(bench):
    cases = [
        ("1.5", "6", 0.25),
        ("9", "04.0", 2.25),
        ("0", "1", 0.0),
        ("1", "0.0", None),
    ]
    cases += [
        (play_time, "1", None)
        for play_time in ("-1.0", "NaN", "1.", ".5", "1e3", "1\n", "", None)
    ]
    plays = [
        (i, 0, None, None, None, 7, "play", *case[:2]) for i, case in enumerate(cases)
    ]
    actions_df = bench.table(
        "feed_actions", plays * 2 + [(99, 0, 0, None, 1, 7, "Play", "1", "1")]
    )
    expected = [(i, None, 7, case[2]) for i, case in enumerate(cases)]
    assert_rows_equal(features.measure_play_progress(actions_df), expected)


def test_hopping_window_mean_is_exact_and_excludes_records_between_windows(bench):
    readings = [(0, 1), (1_999, 2), (2_000, 90), (9_999, 90), (-8_001, -3), (5, None)]
    readings += [(10_000, LONG_MAX), (10_001, LONG_MAX)]
    ticks = [tick(seq, *reading) for seq, reading in enumerate(readings)] + [
        tick(99, 0, 5, None)
    ]
    assert_rows_equal(
        number_streams.mean_hopping_windows(bench.table("number_ticks", ticks)),
        [(1, 0, 2, 1.5), (1, -10_000, 1, -3.0), (1, 10_000, 2, float(LONG_MAX))],
    )


def test_only_int32_sample_arrays_are_exploded(bench):
    samples_by_channel = {
        "01": [2**31 - 1, -(2**31), 0],
        "2": [2**31],
        "3": [],
        "4": [1, None],
        "5": [1.5],
    }
    frame = make_frame_json(
        {name: channel(1, samples) for name, samples in samples_by_channel.items()}
    )
    messages = [message(4, frame, "vibration")] * 2 + [message(5, frame)]
    expected = [
        (0, 4, "01", 1, 2**31 - 1),
        (0, 4, "01", 2, -(2**31)),
        (0, 4, "01", 3, 0),
    ]
    assert_rows_equal(
        waveforms.unfold_samples(bench.table("topic_records", messages)), expected
    )


def test_connected_streams_preserve_all_rows_and_nulls(bench):
    number_source = bench.feed(
        "number_ticks", [tick(1, 0, -LONG_MAX), tick(2, 0, None)]
    )
    text_events = [
        Event(seq, 0, 0, None, text, None) for seq, text in enumerate(["", " 7", None])
    ]
    streams = number_source.stream, bench.feed("keyed_events", text_events).stream
    expected = [("number", 1, "-9223372036854775807"), ("number", 2, None)]
    expected += [("text", 0, "str_"), ("text", 1, "str_ 7"), ("text", 2, None)]
    combined_df = number_streams.connect_numbers_and_texts(
        *streams, bench.output, bench.finish
    )
    assert_rows_equal(combined_df, expected)
