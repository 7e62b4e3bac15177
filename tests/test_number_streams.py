import time

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from ebbline.functions.numbers import LONG_MAX
from ebbline.jobs import number_streams
from ebbline.operators.routing import broadcast_to_tasks, union_inputs
from tests.event_cases import split_into_batches
from tests.support import Event, assert_rows_equal, to_sorted_rows, tick


def ticks(*numbers):
    return [tick(seq, seq, number) for seq, number in enumerate(numbers)]


def test_sum_is_emitted_after_window_closes_and_survives_restarts(bench):
    feed = bench.feed(
        "number_ticks", [tick(1, -1, 5), tick(2, 0, 1), tick(3, 1_999, 2)]
    )
    assert_rows_equal(
        number_streams.sum_windows(feed.stream, bench.output, bench.pause),
        [(-2_000, 5, 1)],
    )
    feed.send([tick(4, 1_999, 4), tick(5, 2_000, None)], [tick(6, 9_000, 2**53 + 1)])
    for _ in range(2):
        assert_rows_equal(
            number_streams.sum_windows(feed.stream, bench.output, bench.finish),
            [(-2_000, 5, 1), (0, 7, 3), (8_000, 2**53 + 1, 1)],
        )


@pytest.mark.parametrize(
    ("last_ms", "error"), [(2_000, StreamingQueryException), (2, SparkRuntimeException)]
)
def test_sum_overflow_fails_job_mid_stream_or_on_final_flush(bench, last_ms, error):
    feed = bench.feed("number_ticks", [*ticks(LONG_MAX, 1), tick(2, last_ms, None)])
    with pytest.raises(error, match="64 bits"):
        number_streams.sum_windows(feed.stream, bench.output, bench.finish)


def test_sum_fails_instead_of_dropping_out_of_order_record(bench):
    timed_numbers = [(1_000, 1), (9_000, 10), (20_000, 100), (1_500, 1_000)]
    feed = bench.feed(
        "number_ticks",
        *[[tick(seq, *fields)] for seq, fields in enumerate(timed_numbers)],
    )
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="out of order"):
            number_streams.sum_windows(feed.stream, bench.output, bench.finish)


def test_average_fails_instead_of_grouping_out_of_order_records(bench):
    feed = bench.feed("number_ticks", *split_into_batches(ticks(2, 4, 100), 2)[::-1])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="out of order"):
            number_streams.average_groups(feed.stream, bench.output, bench.finish)
        assert bench.rows_written() == 0


def test_union_waits_for_slower_stream(bench):
    fast = bench.feed("number_ticks", [tick(1, 0, 1), tick(2, 60_000, 2)])
    slow = bench.feed("keyed_events", [], [], [Event(1, 0, 5, None, "+10", None)])
    assert_rows_equal(
        number_streams.sum_united_windows(
            fast.stream, slow.stream, bench.output, bench.finish
        ),
        [(0, 11, 2), (60_000, 2, 1)],
    )


def test_union_rejects_mismatched_column_types(bench):
    with pytest.raises(TypeError, match="cannot unite"):
        union_inputs([bench.table("num bigint", []), bench.table("num int", [])])


def test_broadcast_sends_all_rows_to_each_task_in_dedicated_partitions(spark):
    replicated = broadcast_to_tasks(spark.range(50), 4).withColumn(
        "partition", F.spark_partition_id()
    )
    rows = to_sorted_rows(replicated)
    assert sorted(row[:2] for row in rows) == [
        (row_id, task) for row_id in range(50) for task in range(4)
    ]
    assert {row[1:] for row in rows} == {
        (partition // 2, partition) for partition in range(8)
    }


def test_processing_time_windows_count_each_number_once_at_current_time(bench):
    feed = bench.feed("number_ticks", ticks(1, None, 2), ticks(4))
    before_ms = time.time() * 1_000
    rows = to_sorted_rows(
        number_streams.sum_clock_windows(feed.stream, bench.output, bench.finish)
    )
    starts, totals, counts = zip(*rows)
    assert (sum(totals), sum(counts)) == (7, 3)
    assert all(
        s % 2_000 == 0 and before_ms - 2_000 < s < time.time() * 1_000 for s in starts
    )


def test_hopping_window_fold_spans_batches_and_skips_gaps(bench):
    rows = [
        tick(3, 0, 2),
        tick(1, 1, 4),
        tick(2, 1_999, 6),
        tick(4, 2_000, 8),
        tick(5, 10_000, -7),
    ]
    feed = bench.feed("number_ticks", rows[:2], rows[2:4])
    folded = number_streams.fold_by_parity(feed.stream, bench.output, bench.pause)
    assert_rows_equal(folded, [("a", 0, 3, 3)])
    folded = number_streams.fold_by_parity(
        feed.send(rows[4:]).stream, bench.output, bench.finish
    )
    assert_rows_equal(folded, [("a", 0, 3, 3), ("b", 10_000, -7, 1)])


def test_incomplete_group_survives_restart(bench):
    first, second, third = split_into_batches(ticks(3, 5, 7, 4, 2, None, -9), 3, 5)
    feed = bench.feed("number_ticks", first)
    assert_rows_equal(
        number_streams.average_groups(feed.stream, bench.output, bench.pause),
        [(1, 1, 4)],
    )
    bench.forget_last_batch()
    assert_rows_equal(
        number_streams.average_groups(
            feed.send(second, third).stream, bench.output, bench.finish
        ),
        [(1, 1, 4), (1, 2, 5), (1, 3, -3)],
    )


def test_average_handles_larger_groups_hot_key_and_values_near_long_max(bench):
    rows = [
        tick(seq, seq // 7, LONG_MAX - seq * seq, counter_id=min(seq % 5, 2))
        for seq in range(200)
    ]
    expected = []
    for counter_id in range(3):
        numbers = [row[4] for row in rows if row[2] == counter_id]
        groups = zip(numbers[::3], numbers[1::3], numbers[2::3])
        expected += [
            (counter_id, group_no, sum(group) // 3)
            for group_no, group in enumerate(groups, start=1)
        ]
    feed = bench.feed("number_ticks", *split_into_batches(rows, 101, 102))
    averages = number_streams.average_groups(
        feed.stream, bench.output, bench.finish, group_size=3
    )
    assert_rows_equal(averages, expected)


def test_increment_returns_null_on_overflow(bench):
    feed = bench.feed("number_ticks", ticks(10, LONG_MAX - 1, LONG_MAX, None))
    incremented = number_streams.increment(feed.stream, bench.output, bench.finish)
    assert_rows_equal(incremented, enumerate([11, LONG_MAX, None, None]))


def test_split_by_parity_writes_one_partition_per_selection(bench):
    feed = bench.feed("number_ticks", ticks(0, -1, None, 2))
    number_streams.split_by_parity(feed.stream, bench.output, bench.finish)
    for selection, numbers in {"even": [0, 2], "odd": [-1], "both": [0, -1, 2]}.items():
        partition_df = bench.spark.read.parquet(f"{bench.output}/selection={selection}")
        assert_rows_equal(partition_df, zip(numbers), "num")


def test_route_to_tasks_accepts_custom_routing_rule(bench):
    feed = bench.feed("number_ticks", ticks(-5, 0, 7, 9))
    routed = number_streams.route_to_tasks(
        feed.stream,
        bench.output,
        bench.finish,
        rule=lambda number: F.signum(number) + 1,
        tasks=3,
    )
    assert_rows_equal(routed, [(-5, 0), (0, 1), (7, 2), (9, 2)], "num", "task_no")


def test_dispatch_writes_separate_partitions_for_handlers_and_errors(bench):
    typed_numbers = [("a", 1), ("c", -12), ("b", 1), ("a", None), (None, 1)]
    rows = [
        tick(seq, 0, number, tick_type=tick_type)
        for seq, (tick_type, number) in enumerate(typed_numbers)
    ]
    handlers = {
        "a": number_streams.make_describe_handler("a"),
        "c": lambda n: F.abs(n).cast("string"),
    }
    number_streams.dispatch_ticks(
        bench.table("number_ticks", rows), bench.output, handlers
    )
    expected = {
        "a": [(0, "type: a, value: 1")],
        "c": [(1, "12")],
        "error": [(2, None), (3, None), (4, None)],
    }
    for route, messages in expected.items():
        partition_df = bench.spark.read.parquet(f"{bench.output}/route={route}")
        assert_rows_equal(partition_df, messages, "seq", "message")
