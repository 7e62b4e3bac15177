"""Generate synthetic, full-size turbine frames for load-testing downstream jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.json import to_json_bytes
from ebbline.jobs.telemetry.frames import VIBRATION_TOPIC
from ebbline.sinks.topics import TopicSink, to_kafka_messages
from ebbline.streaming.runs import Run

# Frame header, channels and waveform of the simulated turbine. The waveform is a sum of sines,
# each given as (amplitude, radians per point).
FRAME_HEADER = "EB90EB90EB90"
DATA_LENGTH = 4999
CHANNEL_IDS = tuple(
    f"{channel_no:012d}"
    for channel_no in (*range(7946, 7962), *range(7966, 7972), 7986, 7987)
)
WAVEFORM_POINTS = 1024
SHAFT_REVOLUTIONS = 8
WAVEFORM_SINES = ((5, 11), (8, 5))

# Sampling ranges for the random values, as (weight, low, high). The last channel's peak is a speed.
SPEED_RANGES = ((1, 2950, 3080), (1, 10, 90), (1, 0, 80))
LAST_PEAK_RANGES = ((8, 2950, 3080), (1, 10, 90), (1, 0, 80))
MEASURE_RANGES = {
    "peak": ((9, 290, 300), (1, 0, 200)),
    "phase_1x": ((1, 0, 500),),
    "amplitude_1x": ((1, -3.14, 3.14),),
    "phase_2x": ((1, 0, 50),),
    "amplitude_2x": ((1, -3.14, 3.14),),
    "half_amplitud": ((1, 0, 50),),
    "voltage": ((1, 0, 5),),
}

WeightedRanges = tuple[tuple[int, float, float], ...]


def _sample_from_ranges(ranges: WeightedRanges, *seed: Column) -> Column:
    """Sample uniformly from one of the weighted ranges. Hashing keeps retries deterministic."""
    choices = [
        [float(low), float(high)] for weight, low, high in ranges for _ in range(weight)
    ]
    bounds = F.lit(choices)[F.pmod(F.hash(*seed), len(choices))]
    fraction = F.shiftrightunsigned(F.xxhash64(*seed), 11) / 2.0**53
    return bounds[0] + fraction * (bounds[1] - bounds[0])


def generate_frame(frame_no: Column, time_ms: Column) -> Column:
    """Build a frame with the vibration topic's schema, with values seeded only by ``frame_no``."""
    waveform = F.transform(
        F.sequence(F.lit(1), F.lit(WAVEFORM_POINTS)),
        lambda point: sum(
            amplitude * F.sin(frequency * point)
            for amplitude, frequency in WAVEFORM_SINES
        ).cast("int"),
    )

    def build_channel(channel_id: Column, samples: Column) -> Column:
        values = {
            name: _sample_from_ranges(ranges, frame_no, channel_id, F.lit(name))
            for name, ranges in MEASURE_RANGES.items()
        }
        last_peak = F.when(
            channel_id == CHANNEL_IDS[-1],
            _sample_from_ranges(LAST_PEAK_RANGES, frame_no, channel_id),
        )
        values["peak"] = last_peak.otherwise(values["peak"])
        measures = [value.cast("float").alias(name) for name, value in values.items()]
        return F.struct(*measures, samples.alias("waveform_data"))

    def build_struct(**fields: object) -> Column:
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    channel_ids = F.lit(list(CHANNEL_IDS))
    channels = F.zip_with(
        channel_ids, F.array_repeat(waveform, len(CHANNEL_IDS)), build_channel
    )
    return build_struct(
        header=build_struct(
            head=FRAME_HEADER,
            plant_code=1,
            set_code=1,
            device_type=1,
            time=time_ms,
            data_length=DATA_LENGTH,
        ),
        base_info=build_struct(
            work_identity=1,
            sample_points_per_cycle=WAVEFORM_POINTS,
            sampling_period=SHAFT_REVOLUTIONS,
            sampling_number=WAVEFORM_POINTS,
            rotate_speed=_sample_from_ranges(SPEED_RANGES, frame_no).cast("float"),
            fast_variable_channels=len(CHANNEL_IDS),
        ),
        channel=F.map_from_arrays(channel_ids, channels),
    )


def publish_synthetic_frames(
    ticks: DataFrame, destination: str, run: Run, topic: str = VIBRATION_TOPIC
) -> DataFrame | None:
    """Publish one synthetic frame of 24 channels and 1,024 points for every tick in the stream."""
    frame = generate_frame(F.col("seq"), F.col("arrival_ms"))
    messages_df = to_kafka_messages(ticks, topic, to_json_bytes(frame), ["seq"])
    sink = TopicSink(ticks.sparkSession, destination)
    run.for_each_batch(messages_df, sink.send)
    return sink.sent(messages_df.schema)
