import cmath
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from ebbline.jobs.telemetry import models, monitoring, waveforms
from tests.odd_tables import VALID_FRAME, channel, make_frame_json
from tests.support import assert_rows_equal, message, get_physical_plan


def vibration(*values):
    return [message(offset, value, "vibration") for offset, value in enumerate(values)]


def test_filters_do_not_reparse_frame_json(bench, capsys):
    records_df = bench.spark.read.parquet(
        str(bench.feed("topic_records", vibration(VALID_FRAME)).path)
    )
    plan = get_physical_plan(waveforms.measure_levels(records_df), capsys)
    assert plan.count("from_json(StructField(header") == 1
    assert "EqualTo(topic,vibration)" in plan


def reference_spectrum(samples, revolutions):
    def amplitude(k):
        n = len(samples)
        total = sum(
            x * cmath.exp(-2j * math.pi * (j * k % n) / n)
            for j, x in enumerate(samples)
        )
        return 0.0 if 2 / n * abs(total) < 1e-6 else 2 / n * abs(total)

    order_amplitudes = [
        amplitude(m * revolutions) if isinstance(revolutions, int) else None
        for m in (1, 2)
    ]
    amplitudes = {k: amplitude(k) for k in range(1, len(samples) // 2 + 1)}
    peak = max(amplitudes.values(), default=0.0)
    peak_bin = (
        min(k for k, value in amplitudes.items() if peak - value <= 1e-6)
        if peak
        else None
    )
    return *order_amplitudes, peak_bin, peak


def test_spectra_match_reference_dft(bench):
    rng = random.Random(2)
    signals = [[5], [3, 3, 3, 3], [0, 0], [1, -1], [9, 0, 0, 0, 0, 0], [1, 2, 3]]
    signals += [
        [rng.randint(-99, 99) for _ in range(length)] for length in (7, 64, 64, 100)
    ]
    cases = [
        (samples, revolutions)
        for samples in signals
        for revolutions in (1, 8, 0, -3, 2**62, None, 2.5)
    ]
    frames = [
        make_frame_json({"1": channel(1, samples)}, sampling_period=revolutions)
        for samples, revolutions in cases
    ]
    invalid_samples_frame = make_frame_json(
        {"1": channel(1, []), "2": channel(1, [1, None]), "3": channel(1, [0.5])}
    )
    records_df = bench.table(
        "topic_records", vibration(*frames, invalid_samples_frame) * 2
    )
    expected = [
        (0, offset, "1", *reference_spectrum(*case))
        for offset, case in enumerate(cases)
    ]
    assert_rows_equal(waveforms.analyze_spectra(records_df), expected)


def test_older_frame_does_not_overwrite_latest_speed(bench):
    readings = [(9, 1.0), (9, 2.0), (5, 3.0), (20, None)]
    tied, latest, *rest = vibration(
        *[make_frame_json({}, time_ms, speed) for time_ms, speed in readings]
    )
    source = bench.feed("topic_records", [latest])
    monitoring.track_last_speeds(source.stream, bench.output, bench.pause)
    speeds_df = monitoring.track_last_speeds(
        source.send([tied, *rest]).stream, bench.output, bench.finish
    )
    assert_rows_equal(speeds_df, [(1, 2, 9, 2.0)])


def test_late_frame_updates_window_and_redelivered_frame_is_ignored(bench):
    readings = [(0, 1), (0, 2), (10**9, 4), (9_999, 9)]
    *on_time, late = vibration(
        *[make_frame_json({"1": channel(peak)}, time_ms) for time_ms, peak in readings]
    )
    source = bench.feed("topic_records", on_time)
    monitoring.track_channel_peaks(source.stream, bench.output, bench.pause)
    source.send([on_time[0], late])
    assert_rows_equal(
        monitoring.track_channel_peaks(source.stream, bench.output, bench.finish),
        [(1, 2, "1", 0, 3, 4.0, 9.0), (1, 2, "1", 10**9, 1, 4.0, 4.0)],
    )


def reference_speed_clusters(speeds, iterations):
    centroids = [min(speeds), (min(speeds) + max(speeds)) / 2, max(speeds)]
    for _ in range(iterations):
        clusters = [[], [], []]
        for speed in speeds:
            clusters[min(range(3), key=lambda i: abs(speed - centroids[i]))].append(
                speed
            )
        centroids = [
            sum(c) / len(c) if c else centroid
            for c, centroid in zip(clusters, centroids)
        ]
    return [
        (i + 1, centroids[i], len(c), min(c), max(c))
        for i, c in enumerate(clusters)
        if c
    ]


SQUARED_SPEEDS = [float(i * i) for i in range(40)] + [0.0] * 20


@pytest.mark.parametrize(
    ("speeds", "iterations"),
    [
        (SQUARED_SPEEDS, 50),
        (SQUARED_SPEEDS, 1),
        (SQUARED_SPEEDS, 2),
        ([0.1] * 3, 50),
        ([0.0, 1.0, 4.0], 50),
    ],
)
def test_speed_modes_match_reference_k_means(bench, speeds, iterations):
    payloads = [*map(str, speeds), "NaN", "-1", " 5", None, b"\xff"]
    messages = [message(offset, payload) for offset, payload in enumerate(payloads)]
    records_df = bench.table("topic_records", messages + messages[:2])
    modes_df = models.find_speed_modes(records_df, max_iterations=iterations)
    assert_rows_equal(modes_df, reference_speed_clusters(speeds, iterations))


def test_baseline_flags_outlier_but_not_perfect_linear_fit(bench):
    def make_channels(speed):
        baseline = 1e6 + 0.1 * speed
        return {
            "perfect": channel(baseline),
            "outlier": channel(baseline + 50 * (speed == 3_010)),
        }

    frames = [
        make_frame_json(make_channels(speed), speed=speed)
        for speed in range(3_000, 3_021)
    ]
    frames += [make_frame_json({"one speed": channel(peak)}) for peak in range(5)]
    baselines_df = models.fit_vibration_baselines(
        bench.table("topic_records", vibration(*frames))
    )
    assert_rows_equal(
        baselines_df.select(
            "channel_id", "n_readings", "slope", F.col("rmse") > 0, "n_alarms"
        ),
        [("perfect", 21, 0.1, False, 0), ("outlier", 21, 0.1, True, 1)],
    )
