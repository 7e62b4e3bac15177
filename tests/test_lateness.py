import pytest

from ebbline.jobs import event_windows, window_joins
from ebbline.jobs.events import filter_complete_events
from ebbline.operators import lateness
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.windows import Windows
from tests.event_cases import (
    BOUNDARY_EVENTS,
    ONE_LATE_EVENTS,
    T0,
    TWO_LATE_EVENTS,
    classify_sequentially,
    generate_messy_events,
)
from tests.support import Event, assert_rows_equal, get_physical_plan, to_sorted_rows


@pytest.mark.parametrize(
    ("windows", "time_ms", "starts"),
    [
        (Windows(10), 19, [10]),
        (Windows(10, offset_ms=3), 2, [-7]),
        (Windows(2, 10), 11, [10]),
        (Windows(2, 10), 12, []),
        (Windows(6, 2), 5, [0, 2, 4]),
        (Windows(5, 2), 4, [0, 2, 4]),
        (Windows(5, 2), 5, [2, 4]),
    ],
)
def test_window_assignment(bench, windows, time_ms, starts):
    assigned = windows.assign(bench.table("t bigint", [(time_ms,)]), "t")
    assert_rows_equal(assigned, zip(starts), "window_start")


def test_invalid_settings_raise_value_error():
    for build in (
        lambda: Windows(0),
        lambda: Windows(5, 0),
        lambda: WatermarkPolicy(Windows(5), -1),
    ):
        with pytest.raises(ValueError):
            build()


@pytest.mark.parametrize(
    ("events", "delay_ms", "late"),
    [
        (ONE_LATE_EVENTS, 5_000, [6]),
        (TWO_LATE_EVENTS, 5_000, [5, 6]),
        (BOUNDARY_EVENTS, 5_000, [5, 6]),
        (BOUNDARY_EVENTS, 5_001, [5, 6]),
        (BOUNDARY_EVENTS, 5_002, []),
        (BOUNDARY_EVENTS, 5_100, []),
    ],
)
def test_record_is_late_once_watermark_reaches_window_end(
    bench, events, delay_ms, late
):
    marked = WatermarkPolicy(Windows(10_000), delay_ms).mark(
        [bench.table("keyed_events", events)]
    )
    assert_rows_equal(marked.filter("is_late"), zip(late), "seq")


@pytest.mark.parametrize("max_windows", [500_000, 3], ids=["broadcast", "distributed"])
@pytest.mark.parametrize(
    ("sizes", "slide_ms", "delay_ms"),
    [
        ([200], None, 0),
        ([200], 3_000, 5_000),
        ([150, 40], None, 5_100),
        ([90, 0, 30, 3], None, 1),
    ],
)
def test_late_marking_matches_sequential_reference(
    bench, monkeypatch, max_windows, sizes, slide_ms, delay_ms
):
    monkeypatch.setattr(lateness, "MAX_BROADCAST_WINDOWS", max_windows)
    inputs = [
        generate_messy_events(i, size, 150_000 // (i + 1))
        for i, size in enumerate(sizes)
    ]
    input_dfs = [
        filter_complete_events(bench.table("keyed_events", events[::-1]))
        for events in inputs
    ]
    marked = WatermarkPolicy(Windows(10_000, slide_ms), delay_ms).mark(input_dfs)
    reference = classify_sequentially(inputs, delay_ms=delay_ms, slide_ms=slide_ms)
    expected = [
        (row.input_no, row.event.seq, row.window_start, row.is_late)
        for row in reference
    ]
    assert {row.is_late for row in reference} == {True, False}
    assert_rows_equal(marked, expected, "input_no", "seq", "window_start", "is_late")


def test_late_marking_does_not_sort_or_shuffle_records(bench, capsys):
    marked = WatermarkPolicy(Windows(10_000), 5_000).mark(
        [bench.table("keyed_events", ONE_LATE_EVENTS)]
    )
    plan = get_physical_plan(marked, capsys)
    assert "Sort" not in plan and "partitioning" not in plan


def test_trace_shows_watermark_after_each_record(bench):
    trace = event_windows.trace_watermark(bench.table("keyed_events", ONE_LATE_EVENTS))
    watermarks = [45_000, 49_000, 74_900, 115_000, 115_000, 115_000]
    window_starts = [50_000, 50_000, 70_000, 120_000, 110_000, 80_000]
    expected = [(i + 1, T0 + watermarks[i], T0 + window_starts[i]) for i in range(6)]
    assert_rows_equal(trace, expected, "seq", "watermark_ms", "window_start")


def test_slower_input_holds_back_watermark_until_it_ends(bench):
    inputs = [generate_messy_events(5, 200), generate_messy_events(6, 40, 80_000)]
    trace = window_joins.trace_join_watermarks(
        *[bench.table("keyed_events", events) for events in inputs]
    )
    expected = [
        (["left", "right"][row.input_no], row.event.seq, row.watermark_ms, row.is_late)
        for row in classify_sequentially(inputs, delay_ms=5_100)
    ]
    assert_rows_equal(trace, expected, "side", "seq", "watermark_ms", "is_late")


def test_stalled_source_holds_back_global_watermark(bench):
    source_times = [
        (0, 20_000),
        (1, 30_000),
        (0, 90_000),
        (0, 26_000),
        (1, 31_000),
        (0, 27_000),
    ]
    events = [
        Event(seq, source, seq, "k", "p", time_ms)
        for seq, (source, time_ms) in enumerate(source_times)
    ]
    trace = event_windows.trace_parallel_sources(bench.table("keyed_events", events))
    watermarks = [-5_000, -5_000, 15_000, 25_000, 25_000, 85_000]
    expected = [(seq, watermark, seq == 5) for seq, watermark in enumerate(watermarks)]
    assert_rows_equal(trace, expected, "seq", "watermark_ms", "is_late")


def test_kept_late_and_invalid_records_are_written_to_separate_partitions(bench):
    events = [*ONE_LATE_EVENTS, Event(7, 0, 0, None, "7", T0 + 10**9)]
    classified = event_windows.split_late(
        bench.table("keyed_events", events), bench.output
    )
    statuses = ["on_time"] * 4 + ["behind", "late", "invalid"]
    assert_rows_equal(classified, enumerate(statuses, start=1), "seq", "status")
    for partition_value, payloads in {
        "kept": "12345",
        "late": "6",
        "invalid": "7",
    }.items():
        partition_df = bench.spark.read.parquet(
            f"{bench.output}/fate={partition_value}"
        )
        assert_rows_equal(partition_df, zip(payloads), "payload")


def test_windows_fire_in_order_and_flush_at_end_of_input(bench):
    assert_rows_equal(
        event_windows.log_firings(bench.table("keyed_events", ONE_LATE_EVENTS)),
        [
            (T0 + 50_000, 1, 2, 3, 3_000),
            (T0 + 70_000, 2, 1, 4, 4_000),
            (T0 + 110_000, 3, 1, None, None),
            (T0 + 120_000, 4, 1, None, None),
        ],
    )


def test_longer_watermark_delay_recovers_boundary_records(bench):
    recomputed = event_windows.refold_windows(
        bench.table("keyed_events", BOUNDARY_EVENTS)
    )
    assert_rows_equal(
        recomputed,
        [("[1,2]", 0), ("3", 0), ("4", 0), ("[5,6]", 2)],
        "folded",
        "n_rescued",
    )


def test_repair_window_counts_is_idempotent(bench):
    events = bench.table(
        "keyed_events", [*ONE_LATE_EVENTS, Event(7, 0, 7_000, "a", "7", T0 + 50_000)]
    )
    paths = bench.output, bench.path("late")
    published = event_windows.publish_window_counts(events, *paths)
    assert (
        sum(n_on_time for (n_on_time,) in to_sorted_rows(published, "n_on_time")) == 5
    )
    expected = [(3, 1, "updated"), (1, 1, "inserted"), *[(1, 0, "unchanged")] * 3]
    for _ in range(2):
        repaired = event_windows.repair_window_counts(bench.spark, *paths)
        assert_rows_equal(repaired, expected, "n_records", "n_late", "outcome")
