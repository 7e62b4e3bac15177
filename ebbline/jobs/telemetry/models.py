"""Models of normal turbine behavior: speed modes and vibration baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import parse_decimal
from ebbline.jobs.telemetry.frames import (
    FRAME_ID,
    TURBINE,
    VIBRATION_TOPIC,
    channel_entries,
    parse_frames,
)
from ebbline.jobs.topics import SPEED_TOPIC
from ebbline.operators.joins import lookup_join
from ebbline.session import materialize

CHANNEL_KEYS = (*TURBINE, "channel_id")
MIN_READINGS = 3
# An RMSE below this is floating-point noise, so the fit is treated as exact.
MIN_ERROR = 1e-6


def _nearest_mode(speed: Column, centroids: Sequence[float]) -> Column:
    """Return the 1-based index of the nearest centroid; ties go to the lower index."""
    distances = F.transform(
        F.lit(list(centroids)), lambda centroid: F.abs(speed - centroid)
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _aggregate_by_mode(histogram: DataFrame, centroids: Sequence[float]) -> DataFrame:
    speed, count = F.col("speed"), F.col("count")
    return histogram.groupBy(_nearest_mode(speed, centroids).alias("mode_no")).agg(
        (F.sum(speed * count) / F.sum(count)).alias("centre"),
        F.sum(count).alias("n_speeds"),
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
    )


def find_speed_modes(
    records: DataFrame,
    modes: int = 3,
    max_iterations: int = 50,
    topic: str = SPEED_TOPIC,
) -> DataFrame:
    """Cluster the reported shaft speeds into operating modes, such as idle, run-up and full speed.

    Uses k-means with initial centroids evenly spaced between the minimum and maximum speed.
    Iterations run on a histogram of distinct speeds rather than on the raw messages.
    """
    speed = parse_decimal(F.col("msg_value").cast("string")).alias("speed")
    messages = (
        records.filter(F.col("topic") == topic).select(*FRAME_ID, speed).distinct()
    )
    histogram = materialize(messages.groupBy("speed").count()).filter(
        F.isnotnull("speed")
    )
    min_speed, max_speed = (
        histogram.agg(F.min("speed"), F.max("speed")).fillna(0.0).first()
    )
    fractions = [index / max(1, modes - 1) for index in range(modes)]
    centroids = [
        min_speed * (1 - fraction) + max_speed * fraction for fraction in fractions
    ]

    clusters = _aggregate_by_mode(histogram, centroids)
    ranges = None
    for _ in range(max_iterations - 1):
        cluster_rows = clusters.collect()
        # Check convergence on the ranges: unchanged ranges imply unchanged centroids, and unlike
        # floating-point sums they can be compared exactly.
        previous_ranges = ranges
        ranges = {
            mode.mode_no: (mode.min_speed, mode.max_speed) for mode in cluster_rows
        }
        if ranges == previous_ranges:
            break
        for mode in cluster_rows:
            centroids[mode.mode_no - 1] = mode.centre
        clusters = _aggregate_by_mode(histogram, centroids)
    return clusters


def fit_vibration_baselines(
    records: DataFrame, alarm_factor: float = 3.0, topic: str = VIBRATION_TOPIC
) -> DataFrame:
    """Fit a linear regression of peak on shaft speed for each channel, and count the outliers.

    A reading is an alarm if its absolute residual exceeds ``alarm_factor`` times the RMSE.
    A channel needs at least three readings and two distinct speeds. The RMSE is computed from the
    residuals, because sums of squares suffer catastrophic cancellation in a near-perfect fit.
    """
    speed, peak = F.col("rotate_speed"), F.col("peak")
    entries = channel_entries(
        parse_frames(records, topic), *FRAME_ID, *TURBINE, "rotate_speed"
    )
    readings = materialize(
        entries.filter(speed.isNotNull() & peak.isNotNull())
        .select(*FRAME_ID, *CHANNEL_KEYS, speed, peak)
        .distinct()
        .drop(*FRAME_ID)
    )
    coefficients = (
        readings.groupBy(*CHANNEL_KEYS)
        .agg(
            F.regr_slope(peak, speed).alias("slope"),
            F.regr_intercept(peak, speed).alias("intercept"),
            ((F.count("*") >= MIN_READINGS) & (F.min(speed) < F.max(speed))).alias(
                "can_fit"
            ),
        )
        .filter("can_fit")
    )

    residual = peak - (F.col("slope") * speed + F.col("intercept"))
    rmse = F.sqrt(F.avg(residual * residual))
    baselines = materialize(
        lookup_join(readings, coefficients, CHANNEL_KEYS, "inner")
        .groupBy(*CHANNEL_KEYS)
        .agg(
            F.any_value("slope").alias("slope"),
            F.any_value("intercept").alias("intercept"),
            F.when(rmse < MIN_ERROR, 0.0).otherwise(rmse).alias("rmse"),
        )
    )
    is_alarm = (F.col("rmse") > 0) & (F.abs(residual) > alarm_factor * F.col("rmse"))
    return (
        lookup_join(readings, baselines, CHANNEL_KEYS, "inner")
        .groupBy(*baselines.columns)
        .agg(F.count("*").alias("n_readings"), F.count_if(is_alarm).alias("n_alarms"))
        .select(*CHANNEL_KEYS, "n_readings", "slope", "intercept", "rmse", "n_alarms")
    )
