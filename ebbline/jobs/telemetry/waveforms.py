"""Waveform samples, levels and spectra. A waveform is a channel's non-empty int32 array."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.jobs.telemetry.frames import (
    FRAME_ID,
    VIBRATION_TOPIC,
    channel_entries,
    delivered_once,
    parse_frames,
)

WAVEFORM_KEYS = (*FRAME_ID, "channel_id")
# Amplitudes and amplitude differences below this are treated as floating-point noise.
MIN_AMPLITUDE = 1e-6
SPECTRUM_SCHEMA = (
    "first_order double, second_order double, top_bin int, top_amplitude double"
)


def _extract_waveforms(
    records: DataFrame, topic: str, *extra_columns: str
) -> DataFrame:
    samples = F.col("waveform_data")
    entries = channel_entries(parse_frames(records, topic), *FRAME_ID, *extra_columns)
    return entries.filter((F.array_size(samples) > 0) & F.forall(samples, F.isnotnull))


def unfold_samples(records: DataFrame, topic: str = VIBRATION_TOPIC) -> DataFrame:
    """Explode each waveform into one row per sample, numbered from 1."""
    return (
        _extract_waveforms(delivered_once(records, topic), topic)
        .select(*WAVEFORM_KEYS, F.posexplode("waveform_data").alias("index", "reading"))
        .select(*WAVEFORM_KEYS, (F.col("index") + 1).alias("point_no"), "reading")
    )


def measure_levels(records: DataFrame, topic: str = VIBRATION_TOPIC) -> DataFrame:
    """Compute each waveform's peak-to-peak amplitude (``swing``), RMS and crest factor."""
    samples = F.col("waveform_data")
    sum_squares = F.aggregate(
        samples, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = _extract_waveforms(records, topic).select(
        *WAVEFORM_KEYS,
        F.size(samples).alias("n_points"),
        F.array_min(samples).cast("bigint").alias("low"),
        F.array_max(samples).cast("bigint").alias("high"),
        F.sqrt(sum_squares / F.size(samples)).alias("rms"),
    )
    low, high = F.col("low"), F.col("high")
    return stats.distinct().select(
        *WAVEFORM_KEYS,
        "n_points",
        (high - low).alias("swing"),
        "rms",
        F.try_divide(F.greatest(high, -low), "rms").alias("crest"),
    )


def _compute_spectra(waveforms: pa.Array, turns: pa.Array) -> pa.Array:
    """Compute spectral features for a batch of waveforms, with one vectorized FFT per length."""
    lengths = waveforms.value_lengths().to_numpy()
    periods = turns.fill_null(0).to_numpy()
    first_order, second_order, top_amplitude = np.zeros((3, len(lengths)))
    top_bin = np.zeros(len(lengths), np.int32)

    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        samples = waveforms.take(rows).flatten().to_numpy().reshape(len(rows), length)
        amplitudes = np.abs(np.fft.rfft(samples)) * (2 / length)
        amplitudes[amplitudes < MIN_AMPLITUDE] = 0
        for harmonic, result in ((1, first_order), (2, second_order)):
            # The spectrum of a real signal is periodic in its length and symmetric about Nyquist.
            bins = harmonic * (periods[rows] % length) % length
            result[rows] = amplitudes[
                np.arange(len(rows)), np.minimum(bins, length - bins)
            ]
        amplitudes[:, 0] = -1
        top_amplitude[rows] = amplitudes.max(axis=1).clip(min=0)
        top_bin[rows] = (
            amplitudes >= top_amplitude[rows, None] - MIN_AMPLITUDE
        ).argmax(axis=1)

    is_period_null = turns.is_null().to_numpy(zero_copy_only=False)
    columns = {
        "first_order": pa.array(first_order, mask=is_period_null),
        "second_order": pa.array(second_order, mask=is_period_null),
        "top_bin": pa.array(top_bin, mask=top_amplitude == 0),
        "top_amplitude": pa.array(top_amplitude),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def analyze_spectra(records: DataFrame, topic: str = VIBRATION_TOPIC) -> DataFrame:
    """Find each waveform's dominant frequency and its amplitudes at 1x and 2x shaft speed.

    A waveform spans ``sampling_period`` shaft revolutions, so that value is the first-order bin.
    ``top_bin`` is null for a constant waveform.
    """
    spectrum = F.arrow_udf(_compute_spectra, SPECTRUM_SCHEMA)(
        "waveform_data", "sampling_period"
    )
    return (
        _extract_waveforms(records, topic, "base_info.sampling_period")
        .select(*WAVEFORM_KEYS, spectrum.alias("spectrum"))
        .select(*WAVEFORM_KEYS, "spectrum.*")
        .dropDuplicates(WAVEFORM_KEYS)
    )
