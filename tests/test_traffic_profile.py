"""Compare estimates with exact results, using enough rows to make the sketches approximate."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ebbline.jobs import traffic_profile
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def traffic(spark):
    events_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "int(least(id % 5, 2)) AS source_no",
        "id * 3 AS arrival_ms",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 67 = 1 THEN '' WHEN id % 301 = 2 THEN 'warm'
            WHEN id % 97 = 5 THEN NULL ELSE string(id) END AS event_key""",
        """CASE WHEN id % 1009 = 0 THEN -1 WHEN id % 499 = 0 THEN NULL
            ELSE id * 3 - hash(id) % 9000 END AS event_ms""",
    )
    return events_df, events_df.collect()


def test_lag_quantiles_are_observed_values_within_rank_tolerance(traffic):
    events_df, rows = traffic
    lags_by_source = defaultdict(list)
    for row in rows:
        if row.event_ms is not None:
            lags_by_source[row.source_no].append(row.arrival_ms - row.event_ms)
    estimates = to_sorted_rows(traffic_profile.estimate_lag_quantiles(events_df))
    assert {row[:2] for row in estimates} == {
        (s, p) for s in range(3) for p in (50, 90, 95, 99)
    }
    for source_no, percentile, n_records, lag_ms in estimates:
        sorted_lags = sorted(lags_by_source[source_no])
        assert n_records == len(sorted_lags) and lag_ms in sorted_lags
        assert bisect_left(sorted_lags, lag_ms) / n_records <= percentile / 100 + 0.001
        assert bisect_right(sorted_lags, lag_ms) / n_records >= percentile / 100 - 0.001


def test_active_key_estimates_are_within_five_percent(traffic):
    events_df, rows = traffic
    keys_by_window = defaultdict(list)
    for row in rows:
        if row.event_key is not None and row.event_ms is not None:
            for size_ms in (10_000, 60_000, 3_600_000):
                keys_by_window[size_ms, row.event_ms // size_ms * size_ms].append(
                    row.event_key
                )
    estimates = to_sorted_rows(traffic_profile.estimate_active_keys(events_df))
    assert sorted(row[:2] for row in estimates) == sorted(keys_by_window)
    for size_ms, start, n_records, n_keys in estimates:
        assert n_records == len(keys_by_window[size_ms, start])
        assert n_keys == pytest.approx(
            len(set(keys_by_window[size_ms, start])), rel=0.05
        )


def test_empty_string_counts_as_active_key(bench):
    events_df = bench.table("event_key string, event_ms bigint", [("", 1)])
    assert (
        to_sorted_rows(traffic_profile.estimate_active_keys(events_df), "n_keys")
        == [(1,)] * 3
    )


def test_detects_all_hot_keys_and_excludes_keys_below_threshold(traffic):
    events_df, rows = traffic
    counts = Counter(row.event_key for row in rows if row.event_key is not None)
    hot_keys = to_sorted_rows(
        traffic_profile.estimate_hot_keys(
            events_df, events_df.filter("event_key = 'warm'")
        )
    )
    assert {row[:2] for row in hot_keys} == {
        ("left", "hot"),
        ("left", ""),
        ("right", "warm"),
    }
    for side, key, n_total, n_estimate in hot_keys:
        assert n_total == (counts.total() if side == "left" else counts["warm"])
        assert abs(n_estimate - counts[key]) <= 0.002 * n_total
