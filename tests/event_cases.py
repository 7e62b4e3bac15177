"""Synthetic event streams and a sequential reference implementation of late-event detection."""

import random
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from tests.support import Event

T0 = 1_000_000_000_000


def make_six_events(*offsets_ms):
    """Build events with keys a, a, a, a, b, b and payloads 1 to 6, arriving one second apart."""
    return [
        Event(seq, 0, 1_000 * seq, key, str(seq), T0 + offset)
        for seq, (key, offset) in enumerate(zip("aaaabb", offsets_ms), start=1)
    ]


ONE_LATE_EVENTS = make_six_events(50_000, 54_000, 79_900, 120_000, 111_000, 89_000)
TWO_LATE_EVENTS = make_six_events(50_000, 54_000, 79_900, 120_000, 100_001, 109_000)
BOUNDARY_EVENTS = make_six_events(50_000, 54_000, 79_900, 115_000, 100_000, 108_000)
CITY_EVENTS = [
    Event(1, 0, 500, "a", "hangzhou", T0 + 59_000),
    Event(2, 0, 2_500, "b", "beijing", T0 + 105_000),
]


def generate_messy_events(seed, n_events, span_ms=150_000):
    """Generate events in arrival order with ties, nulls, duplicates, and unset or boundary times."""
    rng = random.Random(seed)
    sequence_numbers = rng.sample(range(-n_events, 5 * n_events), n_events)
    events = []
    for seq in sequence_numbers:
        arrival_ms = rng.randrange(0, span_ms, 1_500)
        event_ms = arrival_ms - rng.choice(
            [0, 300, 2_000, 6_000, 11_000, 40_000, -3_000]
        )
        boundary_ms = event_ms // 10_000 * 10_000 + rng.choice(
            [0, 4_998, 4_999, 5_099, 5_100, 9_999]
        )
        event_ms = rng.choices([event_ms, boundary_ms, None, 0, -1], [30, 12, 1, 1, 1])[
            0
        ]
        key = rng.choices(["hot", "a", "A", "a ", "", None], [12, 6, 3, 3, 3, 1])[0]
        payload = rng.choice(
            ["1", "+7", "007", "92", "", "]", "ü🌀", "null", "x,y", None]
        )
        if events and rng.random() < 0.05:
            key, payload, event_ms = rng.choice(events)[3:]
            event_ms = event_ms if event_ms is None else min(event_ms, arrival_ms)
        events.append(Event(seq, rng.randrange(3), arrival_ms, key, payload, event_ms))
    return sorted(events, key=lambda event: (event.arrival_ms, event.seq))


class LatenessResult(NamedTuple):
    input_no: int
    event: Event
    window_start: int
    watermark_ms: int
    is_late: bool


def classify_sequentially(inputs, size_ms=10_000, delay_ms=5_000, slide_ms=None):
    """Classify each record as late or on time in each of its windows, in arrival order."""
    slide_ms = slide_ms or size_ms
    arrivals = sorted(
        (event.arrival_ms, input_no, event)
        for input_no, events in enumerate(inputs)
        for event in events
        if None not in event
    )
    max_event_ms, results = defaultdict(int), []
    for index, (_, input_no, event) in enumerate(arrivals):
        active_inputs = {pending_input for _, pending_input, _ in arrivals[index:]}
        watermark = (
            min(max_event_ms[active_input] for active_input in active_inputs) - delay_ms
        )
        for start in range(
            event.event_ms // slide_ms * slide_ms, event.event_ms - size_ms, -slide_ms
        ):
            results.append(
                LatenessResult(
                    input_no, event, start, watermark, start + size_ms - 1 <= watermark
                )
            )
        max_event_ms[input_no] = max(max_event_ms[input_no], event.event_ms)
    return results


def group_on_time_records(inputs, **rule):
    """Group each input's on-time records by key and window, preserving arrival order."""
    groups = defaultdict(lambda: [[] for _ in inputs])
    for result in classify_sequentially(inputs, **rule):
        if not result.is_late:
            event = result.event
            groups[event.event_key, result.window_start][result.input_no].append(event)
    return groups


def expected_folds(events, **rule):
    return [
        (
            key,
            start,
            reduce(
                lambda acc, payload: f"[{acc},{payload}]", [e.payload for e in on_time]
            ),
            on_time[0].event_ms if len(on_time) == 1 else 1,
        )
        for (key, start), (on_time,) in group_on_time_records([events], **rule).items()
    ]


def split_into_batches(rows, *indices):
    """Split a list into batches at the given indices."""
    return [rows[start:end] for start, end in zip((0, *indices), (*indices, None))]
