from collections import defaultdict
from datetime import datetime

from ebbline.jobs import queues
from ebbline.operators import blocks
from ebbline.plans import queues as queue_plans
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, to_sorted_rows, wait_until

QUEUE_LOG_ROWS = [
    (1, -3_500, "q", 1, "add"),
    (1, -3_500, "q", 1, "add"),
    (2, 3_000, "q", 2, "add"),
    (3, 100_001, "q", 1, "remove"),
    (4, 5, "other", 1, "remove"),
    (5, 5, None, 1, "add"),
    (6, 5, "other", 1, "add"),
]


def test_ticks_without_events_are_forward_filled_across_blocks(bench, monkeypatch):
    monkeypatch.setattr(blocks, "STEPS_PER_BLOCK", 4)
    expected = [
        ("q", t, 2 if 3_000 <= t < 102_000 else 1)
        for t in range(-3_000, 102_001, 3_000)
    ]
    assert_rows_equal(
        queues.gauge_pending(bench.table("queue_log", QUEUE_LOG_ROWS)),
        [*expected, ("other", 3_000, 0)],
    )


def test_each_report_lists_all_queues_and_ignores_redeliveries(bench):
    feed = bench.feed("queue_log", QUEUE_LOG_ROWS[:3], QUEUE_LOG_ROWS)
    reports = queues.report_pending(
        feed.stream, bench.output, bench.finish, period_ms=500
    )
    reports_by_time = defaultdict(dict)
    for reported_ms, queue, pending in to_sorted_rows(
        reports, "reported_ms", "queue_name", "pending"
    ):
        reports_by_time[reported_ms][queue] = pending
    first, *later = (reports_by_time[time_ms] for time_ms in sorted(reports_by_time))
    assert (
        first == {"q": 2}
        and later
        and all(report == {"q": 1, "other": 0} for report in later)
    )


def test_reports_are_emitted_while_backlog_is_processed(bench, monkeypatch):
    monkeypatch.setattr(queue_plans, "LIVE_PORTION_BYTES_PER_CORE", 1)
    write_tables(
        bench.folder, {"queue_log": [(i, i, "q", i, "add") for i in range(30)]}
    )
    reports = queue_plans.live_pending_report(bench.spark, str(bench.folder))
    totals = [
        pending
        for _, pending in sorted(to_sorted_rows(reports, "reported_ms", "pending"))
    ]
    assert totals[:3] == [10, 20, 30] and totals[-1] == 30


def test_follow_mode_reports_every_three_seconds_even_when_idle(bench):
    feed = bench.feed("queue_log", QUEUE_LOG_ROWS)
    metrics = []

    def run_report_job():
        queues.report_pending(
            feed.stream,
            bench.output,
            bench.follow,
            reporter=lambda *metric: metrics.append(metric),
        )

    def get_completed_batches():
        return [
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]

    with bench.following(run_report_job) as query:
        wait_until(lambda: len(get_completed_batches()) >= 3)
    assert metrics[:3] == [("pending-job.size", 1)] * 3
    starts = [
        datetime.fromisoformat(progress.timestamp)
        for progress in get_completed_batches()[:3]
    ]
    assert len({start.timestamp() // 3 for start in starts}) == 3
