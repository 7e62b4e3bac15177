"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import (
    cell_store,
    click_model,
    delay_tuning,
    event_windows,
    features,
    key_counts,
    number_streams,
    queues,
    service_calls,
    topics,
    traffic_profile,
    users,
    window_joins,
    words,
)
from ebbline.jobs.telemetry import frames, generator, models, monitoring, waveforms
from ebbline.session import build_session
from ebbline.sources.generators import stream_counter
from ebbline.sources.tables import SCHEMAS, stream_parquet
from ebbline.sources.topics import Consumer, stream_topics
from ebbline.streaming.runs import Mode, Run

JOBS = (
    event_windows.assign_windows,
    event_windows.trace_watermark,
    event_windows.trace_parallel_sources,
    event_windows.split_late,
    event_windows.fold_windows,
    event_windows.track_levels,
    event_windows.refold_windows,
    event_windows.log_firings,
    event_windows.count_sliding_windows,
    event_windows.count_windows_leniently,
    event_windows.gauge_open_windows,
    event_windows.publish_window_counts,
    event_windows.repair_window_counts,
    key_counts.log_running_counts,
    key_counts.stream_running_counts,
    key_counts.count_keys,
    key_counts.drop_resends,
    window_joins.join_event_windows,
    window_joins.join_despite_idle_input,
    window_joins.join_reveals_to_clicks,
    window_joins.outer_join_event_windows,
    window_joins.join_three_streams,
    window_joins.total_pairs_per_city,
    window_joins.join_arrival_windows,
    window_joins.join_clock_windows,
    window_joins.backfill_window_join,
    window_joins.trace_join_watermarks,
    window_joins.find_buffer_hot_spots,
    delay_tuning.sweep_window_delays,
    delay_tuning.sweep_join_delays,
    delay_tuning.find_lossless_delays,
    delay_tuning.learn_source_delays,
    traffic_profile.estimate_lag_quantiles,
    traffic_profile.estimate_active_keys,
    traffic_profile.estimate_hot_keys,
    number_streams.sum_windows,
    number_streams.sum_even_windows,
    number_streams.sum_united_windows,
    number_streams.sum_replicated_windows,
    number_streams.sum_clock_windows,
    number_streams.fold_by_parity,
    number_streams.mean_hopping_windows,
    number_streams.average_groups,
    number_streams.increment,
    number_streams.connect_numbers_and_texts,
    number_streams.split_by_parity,
    number_streams.route_to_tasks,
    number_streams.dispatch_ticks,
    service_calls.enrich_events,
    service_calls.count_answers,
    topics.consume_topics,
    topics.archive_topic,
    topics.audit_offsets,
    topics.rebalance_messages,
    cell_store.import_puts,
    cell_store.scan_range,
    cell_store.compact_store,
    cell_store.load_event_times,
    cell_store.store_speeds,
    queues.gauge_pending,
    queues.report_pending,
    words.count_words,
    words.count_spaced_words,
    words.list_vocabulary,
    words.tokenize_lines,
    words.track_top_words,
    users.pair_names_and_cities,
    users.combine_names_and_regions,
    users.merge_names,
    users.label_with_ages,
    users.profile_cities,
    users.first_names,
    users.first_names_per_user,
    users.smallest_names_per_user,
    users.top_names,
    users.sort_names_in_place,
    features.merge_user_records,
    features.track_feed_records,
    features.track_user_clicks,
    features.build_hourly_feed_features,
    features.refresh_user_features,
    features.measure_play_progress,
    features.export_attributes,
    click_model.score_new_showings,
    frames.validate_frames,
    frames.flatten_channels,
    frames.publish_frames,
    generator.publish_synthetic_frames,
    waveforms.unfold_samples,
    waveforms.measure_levels,
    waveforms.analyze_spectra,
    monitoring.track_last_speeds,
    monitoring.track_channel_peaks,
    models.find_speed_modes,
    models.fit_vibration_baselines,
)

# Maps each DataFrame parameter name to the name of the table schema that jobs expect for it.
INPUT_LAYOUTS = {
    "events": "keyed_events",
    "left": "keyed_events",
    "right": "city_events",
    "ticks": "number_ticks",
    "records": "topic_records",
    "puts": "store_cells",
    "lines": "text_lines",
    "names": "user_names",
    "cities": "user_cities",
    "ages": "name_ages",
    "regions": "region",
    "updates": "feature_updates",
    "actions": "feed_actions",
    "log": "queue_log",
}
COUNTER_PREFIX = "counter://"
# A job in follow mode never returns a final result, so by default it prints each micro-batch.
STREAMING_PRINT_ROWS = 20

# Parameters of any other type, such as functions, keep their default.
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_run_arguments(
    subparser: argparse.ArgumentParser, parameter_names: Collection[str]
) -> None:
    add = subparser.add_argument
    add(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where the job keeps its progress",
    )
    add("--mode", choices=[mode.value for mode in Mode], default=Mode.FINISH.value)
    add("--interval-ms", type=int, help="time between micro-batches")
    add(
        "--batch-limit", type=int, help="most files, or Kafka messages, per micro-batch"
    )
    add(
        "--cache-batches",
        action="store_true",
        help="read the source once per micro-batch",
    )
    add("--print", type=int, metavar="ROWS", help="results to print per micro-batch")
    subparser.set_defaults(ended_inputs=())
    if "right" in parameter_names:
        add(
            "--ended-inputs",
            type=int,
            nargs="+",
            help="inputs that have ended, counted from 0",
        )
    if "records" in parameter_names or "consumer" in parameter_names:
        add(
            "--start",
            default=Consumer.start,
            help="where to start without a checkpoint",
        )
        add(
            "--property",
            type=_setting,
            action="append",
            default=[],
            metavar="KAFKA_SETTING=VALUE",
        )


def _add_job_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    add = subparser.add_argument
    if annotation is DataFrame:
        add(
            flag,
            required=True,
            metavar="PATH",
            help=f"like {INPUT_LAYOUTS[parameter.name]}",
        )
    elif annotation is Consumer:
        add("--group", default=Consumer.group, help="the consumer group")
    elif annotation in _OPTION_TYPES and parameter.default is parameter.empty:
        add(flag, required=True, **_OPTION_TYPES[annotation])
    elif annotation in _OPTION_TYPES:
        add(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **_OPTION_TYPES[annotation],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Event-time analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            _add_job_argument(subparser, parameter)
        if "run" in parameters:
            _add_run_arguments(subparser, parameters)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="SPARK_SETTING=VALUE",
        )
    return parser


def _build_consumer(options: argparse.Namespace) -> Consumer:
    group = getattr(options, "group", Consumer.group)
    return Consumer(group, options.start, options.batch_limit, dict(options.property))


def _build_run_config(options: argparse.Namespace) -> Run:
    mode = Mode(options.mode)
    default_print_rows = STREAMING_PRINT_ROWS if mode is Mode.FOLLOW else 0
    return Run(
        options.checkpoint,
        mode,
        options.interval_ms,
        options.ended_inputs,
        options.cache_batches,
        printed_rows=default_print_rows if options.print is None else options.print,
    )


def _read_input(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> DataFrame:
    """Read an input as a stream if the job has a checkpoint, or as a batch DataFrame otherwise."""
    path = getattr(options, name)
    schema = SCHEMAS[INPUT_LAYOUTS[name]]
    if "checkpoint" not in options:
        return spark.read.schema(schema).parquet(path)
    if name == "records":
        return stream_topics(spark, path, [options.topic], _build_consumer(options))
    if name == "ticks" and path.startswith(COUNTER_PREFIX):
        return stream_counter(spark, per_second=int(path.removeprefix(COUNTER_PREFIX)))
    return stream_parquet(spark, path, schema, options.batch_limit)


def _build_job_arguments(
    spark: SparkSession, job: Callable, options: argparse.Namespace
) -> dict:
    arguments = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = spark
        elif parameter.annotation is DataFrame:
            arguments[name] = _read_input(spark, name, options)
        elif parameter.annotation is Run:
            arguments[name] = _build_run_config(options)
        elif parameter.annotation is Consumer:
            arguments[name] = _build_consumer(options)
        elif name in options:
            arguments[name] = getattr(options, name)
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    spark = build_session(dict(options.conf))
    result_df = options.job(**_build_job_arguments(spark, options.job, options))
    if result_df is None:
        return
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)
