"""Property-based tests for window assignment and watermark invariants."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.jobs import delay_tuning
from ebbline.jobs.events import filter_complete_events
from ebbline.operators.lateness import WatermarkPolicy
from ebbline.operators.windows import Windows
from tests.support import Event, make_arrow_table, to_sorted_rows

FAST_SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, database=None)

sizes = st.integers(1, 40)
EVENT_LIST_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 9), st.sampled_from(["a", "b", None]), st.integers(-60, 200)
    ),
    min_size=12,
    max_size=60,
).map(
    lambda rows: [
        Event(seq, 0, arrival_ms, key, "p", event_ms)
        for seq, (arrival_ms, key, event_ms) in enumerate(rows)
    ]
)


@FAST_SETTINGS
@given(
    st.sets(st.integers(-(2**60), 2**60), min_size=9),
    sizes,
    sizes,
    st.integers(-50, 50),
)
def test_timestamp_is_assigned_to_exactly_the_windows_containing_it(
    spark, times, size, slide, offset
):
    df = spark.createDataFrame(make_arrow_table("t bigint", zip(times)))
    assigned = to_sorted_rows(Windows(size, slide, offset).assign(df, "t"))
    candidates = [(t, start) for t in times for start in range(t - size + 1, t + 1)]
    assert sorted(assigned) == sorted(
        pair for pair in candidates if (pair[1] - offset) % slide == 0
    )


@FAST_SETTINGS
@given(EVENT_LIST_STRATEGY, sizes, st.integers(0, 80))
def test_late_marking_and_delay_sweep_agree(spark, events, size, delay):
    df = spark.createDataFrame(make_arrow_table("keyed_events", events))
    is_late_by_seq = dict(
        to_sorted_rows(
            WatermarkPolicy(Windows(size), delay).mark([filter_complete_events(df)]),
            "seq",
            "is_late",
        )
    )
    assert is_late_by_seq.keys() == {event.seq for event in events if None not in event}

    sweep_df = delay_tuning.sweep_window_delays(
        df, [size], [delay, delay + 1, delay + 30]
    )
    late_counts = [
        n_late for _, n_late in sorted(to_sorted_rows(sweep_df, "delay_ms", "n_late"))
    ]
    assert late_counts[0] == sum(is_late_by_seq.values())
    assert late_counts == sorted(late_counts, reverse=True)


@FAST_SETTINGS
@given(EVENT_LIST_STRATEGY, sizes)
def test_lossless_delay_is_smallest_delay_without_late_records(spark, events, size):
    df = spark.createDataFrame(make_arrow_table("keyed_events", events))
    per_key_delays = to_sorted_rows(
        delay_tuning.find_lossless_delays(df, size), "lossless_delay_ms"
    )
    (lossless_delay,) = max(per_key_delays, default=(0,))

    def has_late_records(delay):
        return (
            not WatermarkPolicy(Windows(size), delay)
            .mark([filter_complete_events(df)])
            .filter("is_late")
            .isEmpty()
        )

    assert not has_late_records(lossless_delay)
    assert lossless_delay == 0 or has_late_records(lossless_delay - 1)
