"""Click features for users and feed entries.

``updates`` are partial feature records with the ``feature_updates`` schema, where 0 means
"not set". ``actions`` follow the ``feed_actions`` schema; redelivered actions are deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.json import (
    json_to_map,
    last_entries,
    parse_text_map,
    to_json_bytes,
)
from ebbline.functions.numbers import parse_decimal, rate
from ebbline.functions.time import HOUR_MS, window_start
from ebbline.operators.arrivals import ARRIVAL_ORDER
from ebbline.operators.merging import merge_partial_records
from ebbline.sinks.tables import COMMIT_NO, TransactionalTable, KeyedTable
from ebbline.streaming.copies import DeduplicationSpec, for_each_deduplicated_batch
from ebbline.streaming.runs import Run, upsert_updates

USER_FEATURES = ("rt_u_click", "rt_u_reveal", "rt_u_rpt")
# Maps each feed feature group's column prefix to its lookback in hours (None is unbounded).
FEED_HORIZONS = {"rt_f": None, "rt_f_2h": 2, "rt_f_4h": 4}


def filter_clicks_and_impressions(actions: DataFrame, *required_cols: str) -> DataFrame:
    """Return clicks and impressions with non-null ``required_cols``, flagged with ``is_click``.

    Redelivered actions are not deduplicated here.
    """
    action_type = F.col("action_type")
    filtered_df = actions.filter(action_type.isin("click", "reveal"))
    for col_name in required_cols:
        filtered_df = filtered_df.filter(F.isnotnull(col_name))
    return filtered_df.select(
        "action_id", *required_cols, (action_type == "click").alias("is_click")
    )


def _click_features(prefix: str, clicks: Column, impressions: Column) -> list[Column]:
    return [
        clicks.alias(f"{prefix}_click"),
        impressions.alias(f"{prefix}_reveal"),
        rate(clicks, impressions).alias(f"{prefix}_rpt"),
    ]


def _merge_feature_updates(
    updates: DataFrame, key_col: str, struct_col: str
) -> DataFrame:
    fields = updates.schema[struct_col].dataType.names
    flattened_df = updates.filter(F.isnotnull(key_col)).select(
        key_col, *ARRIVAL_ORDER, f"{struct_col}.*"
    )
    return merge_partial_records(flattened_df, [key_col], ARRIVAL_ORDER, fields)


def merge_user_records(updates: DataFrame) -> DataFrame:
    """Merge each user's feature records; later records overwrite only the fields they set."""
    return _merge_feature_updates(updates, "user_id", "user_info")


def track_feed_records(updates: DataFrame, output: str, run: Run) -> DataFrame:
    """Merge streaming feature updates per feed entry and upsert them into the output table."""
    return upsert_updates(
        _merge_feature_updates(updates, "feed_id", "feed_info"),
        ["feed_id"],
        output,
        run,
    )


def _count_clicks_per_user(actions: DataFrame) -> DataFrame:
    counts = F.count_if("is_click"), F.count_if(~F.col("is_click"))
    return actions.groupBy("user_id").agg(*_click_features("rt_u", *counts))


def user_click_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by ``track_user_clicks``, which sums counts across micro-batches."""
    totals = _click_features("rt_u", F.sum("rt_u_click"), F.sum("rt_u_reveal"))
    return KeyedTable(
        spark, path, lambda counts_df: counts_df.groupBy("user_id").agg(*totals)
    )


def track_user_clicks(actions: DataFrame, output: str, run: Run) -> DataFrame:
    """Maintain a table of clicks, impressions and click-through rate per user from a stream."""
    table = run.watched(user_click_table(actions.sparkSession, output))
    filtered_df = filter_clicks_and_impressions(actions, "user_id", "arrival_ms")
    dedup_spec = DeduplicationSpec(["action_id"], F.col("arrival_ms"))
    for_each_deduplicated_batch(
        filtered_df,
        dedup_spec,
        lambda batch_df, batch_name: table.upsert(
            _count_clicks_per_user(batch_df), batch_name
        ),
        run,
    )
    return table.read(_count_clicks_per_user(filtered_df).schema)


def build_hourly_feed_features(actions: DataFrame) -> DataFrame:
    """Compute each feed entry's click features as of the end of every hour in which it was active.

    Actions are pre-aggregated by hour, so even a hot key contributes only one row per hour to the
    window function that sums its history.
    """
    hour_end = (window_start(F.col("event_ms"), HOUR_MS) + HOUR_MS).alias("as_of_ms")
    hourly_df = (
        filter_clicks_and_impressions(actions, "feed_id", "event_ms")
        .distinct()
        .groupBy("feed_id", hour_end)
        .agg(
            F.count_if("is_click").alias("clicks"),
            F.count_if(~F.col("is_click")).alias("reveals"),
        )
    )
    features = []
    for prefix, hours in FEED_HORIZONS.items():
        range_start = (
            Window.unboundedPreceding if hours is None else -(hours - 1) * HOUR_MS
        )
        window_spec = (
            Window.partitionBy("feed_id")
            .orderBy("as_of_ms")
            .rangeBetween(range_start, 0)
        )
        clicks = F.sum("clicks").over(window_spec)
        impressions = F.sum("reveals").over(window_spec)
        features += _click_features(prefix, clicks, impressions)
    return hourly_df.select("feed_id", "as_of_ms", *features)


def user_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the user feature table, where an upsert overwrites only the fields it sets."""
    fields = (*USER_FEATURES, "is_stored", "is_fresh")
    return KeyedTable(
        spark,
        path,
        lambda df: merge_partial_records(df, ["user_id"], [COMMIT_NO], fields),
    )


def refresh_user_features(
    updates: DataFrame, actions: DataFrame, output: str
) -> DataFrame:
    """Upsert the merged user records, then upsert features freshly computed from ``actions``.

    A fresh value of zero does not overwrite the stored value. ``origin`` indicates which records
    exist for a user: ``stored``, ``fresh`` or ``both``.
    """
    table = user_feature_table(updates.sparkSession, output)
    flag_set, flag_unset = F.lit(1), F.lit(0)
    table.upsert(
        merge_user_records(updates).withColumns(
            {"is_stored": flag_set, "is_fresh": flag_unset}
        )
    )
    fresh_df = _count_clicks_per_user(
        filter_clicks_and_impressions(actions, "user_id").distinct()
    )
    table.upsert(fresh_df.withColumns({"is_stored": flag_unset, "is_fresh": flag_set}))
    origin = F.when(F.col("is_fresh") == flag_unset, "stored").when(
        F.col("is_stored") == flag_unset, "fresh"
    )
    return table.read().select(
        "user_id", *USER_FEATURES, origin.otherwise("both").alias("origin")
    )


def measure_play_progress(actions: DataFrame) -> DataFrame:
    """Compute the fraction of the video watched per play; null if either time fails to parse."""
    progress = F.try_divide(
        parse_decimal(F.col("tm")), parse_decimal(F.col("duration"))
    )
    plays_df = actions.filter(F.col("action_type") == "play")
    return plays_df.select(
        "action_id", "user_id", "feed_id", progress.alias("progress")
    ).distinct()


def export_attributes(actions: DataFrame, output: str) -> DataFrame:
    """Write each action's attributes as JSON bytes, then read them back as one row per entry.

    Attributes that are not a single valid JSON object are stored as null and produce no entries.
    For duplicate keys, the last value is kept.
    """
    attributes = F.col("attrs")
    parsed_df = (
        actions.filter(attributes.isNotNull())
        .select("action_id", "attrs")
        .distinct()
        .withColumn("attrs", parse_text_map(attributes))
    )
    table = TransactionalTable(actions.sparkSession, output)
    table.replace(
        parsed_df.withColumn("attrs", to_json_bytes(last_entries(attributes)))
    )
    entries = F.explode(json_to_map(attributes)).alias("attr_name", "attr_value")
    return table.read().select("action_id", entries)
