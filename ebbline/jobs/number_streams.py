"""Jobs over number streams emitted by counters, with the ``number_ticks`` table schema.

Windows are based on arrival time, so records are never late. Duplicates are not removed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numbers import (
    label_by_parity,
    exact_sum,
    is_even,
    parse_int,
    widen_to_decimal,
)
from ebbline.operators.arrivals import ARRIVAL_ORDER
from ebbline.operators.count_windows import CountWindows
from ebbline.operators.folds import damped_fold
from ebbline.operators.routing import (
    connect,
    dispatch,
    partition_by_rule,
    validate_matching_types,
    select_routes,
    broadcast_to_tasks,
)
from ebbline.operators.windows import Windows
from ebbline.sinks.outputs import write_routes
from ebbline.streaming.closed_windows import ArrivalTimeTrigger, process_closed_windows
from ebbline.streaming.keyed_state import process_with_state
from ebbline.streaming.runs import Run, append_to_files, upsert_updates

WINDOW_MS = 2_000
SLIDE_MS = 10_000
PARITY_SELECTIONS = {"even": ["even"], "odd": ["odd"], "both": ["even", "odd"]}

Handler = Callable[[Column], Column]


def _numbers(ticks: DataFrame) -> DataFrame:
    return ticks.filter(F.col("num").isNotNull())


def _sum_and_count_columns() -> list[Column]:
    return [exact_sum(F.col("num")).alias("total"), F.count("num").alias("n_numbers")]


def _sum_windows(
    inputs: Sequence[DataFrame],
    output: str,
    run: Run,
    size_ms: int,
    route: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sum ``num`` per window. Rows with a null ``num`` are not summed but still advance time."""

    def aggregate(df: DataFrame, _max_rows: int) -> DataFrame:
        return (
            route(_numbers(df)).groupBy("window_start").agg(*_sum_and_count_columns())
        )

    projected_dfs = [df.select(*ARRIVAL_ORDER, "num") for df in inputs]
    validate_matching_types(projected_dfs)
    return process_closed_windows(
        projected_dfs, ArrivalTimeTrigger(Windows(size_ms)), aggregate, output, run
    )


def sum_windows(
    ticks: DataFrame, output: str, run: Run, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Sum all numbers in a stream per window. The job fails if a sum overflows 64 bits."""
    return _sum_windows([ticks], output, run, size_ms)


def sum_even_windows(
    ticks: DataFrame, output: str, run: Run, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Sum the even numbers of a stream per window."""
    number = F.col("num")
    evens_df = ticks.withColumn("num", F.when(is_even(number), number))
    return _sum_windows([evens_df], output, run, size_ms)


def sum_united_windows(
    ticks: DataFrame, events: DataFrame, output: str, run: Run, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Sum the union of a number stream and an event stream's numeric payloads per window."""
    payloads_df = events.withColumn("num", parse_int(F.col("payload")).cast("bigint"))
    return _sum_windows([ticks, payloads_df], output, run, size_ms)


def sum_replicated_windows(
    ticks: DataFrame, output: str, run: Run, tasks: int = 4, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Broadcast every number to all parallel tasks and sum their combined output per window."""
    return _sum_windows(
        [ticks], output, run, size_ms, lambda df: broadcast_to_tasks(df, tasks)
    )


def sum_clock_windows(
    ticks: DataFrame, output: str, run: Run, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Sum a live number stream per processing-time window.

    Each number is timestamped with the start of its micro-batch. The current window's row is
    updated incrementally, and its state is evicted once processing time has passed the window.
    """
    totals_df = (
        _numbers(ticks)
        .select("num", F.current_timestamp().alias("arrived"))
        .withWatermark("arrived", f"{size_ms} milliseconds")
        .groupBy(F.window("arrived", f"{size_ms} milliseconds"))
        .agg(*_sum_and_count_columns())
        .select(
            F.unix_millis("window.start").alias("window_start"), "total", "n_numbers"
        )
    )
    return upsert_updates(totals_df, ["window_start"], output, run)


def fold_by_parity(
    ticks: DataFrame,
    output: str,
    run: Run,
    size_ms: int = WINDOW_MS,
    slide_ms: int = SLIDE_MS,
) -> DataFrame:
    """Label streaming numbers ``a`` (even) or ``b`` (odd) and fold per label and hopping window.

    The k-th number in a window updates ``folded`` to ``(folded + number) div k``.
    """

    def fold(df: DataFrame, max_rows: int) -> DataFrame:
        folded_df = damped_fold(
            df, ["word", "window_start"], ARRIVAL_ORDER, "num", max_rows
        )
        return folded_df.withColumnRenamed("n_values", "n_numbers")

    parity_label = label_by_parity(F.col("num"), "a", "b").alias("word")
    labeled_df = _numbers(ticks).select(*ARRIVAL_ORDER, "num", parity_label)
    return process_closed_windows(
        [labeled_df], ArrivalTimeTrigger(Windows(size_ms, slide_ms)), fold, output, run
    )


def mean_hopping_windows(
    ticks: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS
) -> DataFrame:
    """Compute the arithmetic mean per counter and hopping window, skipping rows between windows."""
    valid_df = _numbers(ticks).filter(F.col("counter_id").isNotNull())
    mean = F.sum(widen_to_decimal(F.col("num"))).cast("double") / F.count("*")
    return (
        Windows(size_ms, slide_ms)
        .assign(valid_df, "arrival_ms")
        .groupBy("counter_id", "window_start")
        .agg(F.count("*").alias("n_numbers"), mean.alias("mean"))
    )


def average_groups(
    ticks: DataFrame, output: str, run: Run, group_size: int = 2
) -> DataFrame:
    """Emit the truncated average of every ``group_size`` consecutive numbers per counter."""
    valid_df = _numbers(ticks).filter(F.col("counter_id").isNotNull())
    windows = CountWindows("counter_id", ARRIVAL_ORDER, "num", group_size)
    return process_with_state(
        valid_df.drop("tick_type"),
        "counter_id",
        advance=windows.totals,
        emit=windows.averages,
        remember=windows.remainders,
        output=output,
        run=run,
    )


def increment(ticks: DataFrame, output: str, run: Run) -> DataFrame:
    """Add one to every number in the stream; the result is null on 64-bit overflow."""
    incremented_df = ticks.select(
        "seq", F.try_add("num", F.lit(1)).alias("incremented")
    )
    return append_to_files(incremented_df, output, run)


def connect_numbers_and_texts(
    ticks: DataFrame, events: DataFrame, output: str, run: Run
) -> DataFrame:
    """Map a number stream and a text stream separately, then write both to a single output."""
    number_item = F.col("num").cast("string").alias("item")
    text_item = F.concat(F.lit("str_"), "payload").alias("item")
    items_df = connect(
        {"number": (ticks, ["seq", number_item]), "text": (events, ["seq", text_item])}
    )
    return append_to_files(items_df, output, run)


def split_by_parity(
    ticks: DataFrame,
    output: str,
    run: Run,
    selections: Mapping[str, Sequence[str]] = PARITY_SELECTIONS,
) -> DataFrame:
    """Route streaming numbers by parity and write the output partitioned by route selection."""
    route = label_by_parity(F.col("num"), "even", "odd")
    selected_df = select_routes(ticks, route, selections).select(
        "selection", "seq", "route", "num"
    )
    return append_to_files(selected_df, output, run, partition_by=["selection"])


def even_first(number: Column) -> Column:
    """Partitioning rule that sends even numbers to task 0 and odd numbers to task 1."""
    return label_by_parity(number, 0, 1)


def route_to_tasks(
    ticks: DataFrame,
    output: str,
    run: Run,
    rule: Callable[[Column], Column] = even_first,
    tasks: int = 2,
) -> DataFrame:
    """Partition streaming numbers by ``rule`` and record which task processed each one."""
    partitioned_df = partition_by_rule(
        _numbers(ticks).select("seq", "num"), rule(F.col("num")), tasks
    )
    return append_to_files(partitioned_df, output, run)


def make_describe_handler(tick_type: str) -> Handler:
    """Return a handler that formats the tick type and number, as in ``type: b, value: -12``."""
    return lambda number: F.concat(
        F.lit(f"type: {tick_type}, value: "), number.cast("string")
    )


TICK_HANDLERS = {"a": make_describe_handler("a"), "b": make_describe_handler("b")}


def dispatch_ticks(
    ticks: DataFrame, output: str, handlers: Mapping[str, Handler] = TICK_HANDLERS
) -> DataFrame:
    """Dispatch each tick by type and write it to its handler's directory or the error directory."""
    return write_routes(
        dispatch(ticks, F.col("tick_type"), F.col("num"), handlers), "route", output
    )
