import pytest

from ebbline.jobs import key_counts
from ebbline.sinks import tables
from ebbline.streaming import copies
from tests.event_cases import BOUNDARY_EVENTS, split_into_batches, generate_messy_events
from tests.support import assert_rows_equal


def test_changelog_has_one_running_count_per_record(bench):
    changelog = key_counts.log_running_counts(
        bench.table("keyed_events", BOUNDARY_EVENTS[::-1])
    )
    assert_rows_equal(changelog, zip(range(1, 7), "aaaabb", [1, 2, 3, 4, 1, 2]))


def test_streaming_changelog_continues_across_batches_and_restarts(bench):
    feed = bench.feed("keyed_events", BOUNDARY_EVENTS[:1], BOUNDARY_EVENTS[1:3])
    key_counts.stream_running_counts(feed.stream, bench.output, bench.pause)
    bench.forget_last_batch()
    feed.send(BOUNDARY_EVENTS[:2:-1])
    changelog = key_counts.stream_running_counts(
        feed.stream, bench.output, bench.finish
    )
    assert_rows_equal(changelog, zip(range(1, 7), "aaaabb", [1, 2, 3, 4, 1, 2]))


def test_counts_are_published_incrementally_and_replay_is_idempotent(bench):
    feed = bench.feed("keyed_events", BOUNDARY_EVENTS[:3])
    assert_rows_equal(
        key_counts.count_keys(feed.stream, bench.output, bench.pause, 3), [("a", 9)]
    )
    bench.forget_last_batch()
    feed.send(BOUNDARY_EVENTS[3:])
    counts = key_counts.count_keys(feed.stream, bench.output, bench.finish, 3)
    assert_rows_equal(counts, [("a", 12), ("b", 6)])


@pytest.mark.parametrize("listed_minutes", [1_000, 1])
def test_resent_events_are_deduplicated_regardless_of_delay(
    bench, monkeypatch, listed_minutes
):
    monkeypatch.setattr(copies, "MAX_LISTED_MINUTES", listed_minutes)
    monkeypatch.setattr(tables, "MAX_COMMITS", 2)
    events = generate_messy_events(21, 150)
    duplicates = [
        event._replace(seq=event.seq + 10**6, arrival_ms=10**9) for event in events
    ]
    feed = bench.feed(
        "keyed_events", *[batch[::-1] for batch in split_into_batches(events, 50, 100)]
    )
    key_counts.drop_resends(feed.stream, bench.output, bench.pause)
    bench.forget_last_batch()

    first_arrivals = {
        event[3:]: (event.seq, event.arrival_ms)
        for event in events[::-1]
        if None not in event
    }
    assert_rows_equal(
        key_counts.drop_resends(
            feed.send(duplicates).stream, bench.output, bench.finish
        ),
        [(*dedup_key, *arrival) for dedup_key, arrival in first_arrivals.items()],
    )
