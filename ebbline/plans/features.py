"""Click feature, play progress and attribute queries for users and feed items."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import features
from ebbline.jobs.click_model import score_new_showings
from ebbline.plans.common import floor_sql, create_run
from ebbline.session import new_scratch_path
from ebbline.sources.tables import read_table, stream_table_unordered

_ACTIONS_SQL = "(SELECT DISTINCT * FROM feed_actions)"


def _merged_records_sql(key_col: str, struct_col: str, *prefixes: str) -> str:
    fields_sql = ", ".join(
        f"""coalesce(last({struct_col}.{prefix}_{metric} ORDER BY arrival_ms, seq)
            FILTER ({struct_col}.{prefix}_{metric} <> 0), 0) AS {prefix}_{metric}"""
        for prefix in prefixes
        for metric in ("click", "reveal", "rpt")
    )
    return f"SELECT {key_col}, {fields_sql} FROM feature_updates WHERE {key_col} IS NOT NULL GROUP BY ALL"


def _click_features_sql(prefix: str, condition: str = "true") -> str:
    return f"""
        count(*) FILTER (action_type = 'click' AND {condition}) AS {prefix}_click,
        count(*) FILTER (action_type = 'reveal' AND {condition}) AS {prefix}_reveal,
        coalesce({prefix}_click / nullif({prefix}_reveal, 0), 0) AS {prefix}_rpt"""


def _parse_decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+([.][0-9]+)?') THEN {expr}::DOUBLE END"


def merge_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feature updates into one record per user."""
    return features.merge_user_records(read_table(spark, data_dir, "feature_updates"))


MERGE_USER_FEATURES_SQL = _merged_records_sql("user_id", "user_info", "rt_u")


def stream_merge_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streamed updates into the feed feature table and return its final state."""
    updates_df = stream_table_unordered(spark, data_dir, "feature_updates")
    return features.track_feed_records(updates_df, *create_run(spark, "feed-features"))


STREAM_MERGE_FEED_FEATURES_SQL = _merged_records_sql(
    "feed_id", "feed_info", "rt_f", "rt_f_2h", "rt_f_4h"
)


def stream_user_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all actions and return each user's clicks, impressions and click-through rate."""
    actions_df = stream_table_unordered(spark, data_dir, "feed_actions")
    return features.track_user_clicks(actions_df, *create_run(spark, "user-clicks"))


STREAM_USER_CLICK_FEATURES_SQL = f"""
    SELECT user_id, {_click_features_sql("rt_u")} FROM {_ACTIONS_SQL}
    WHERE user_id IS NOT NULL AND action_type IN ('click', 'reveal') GROUP BY user_id"""


def feed_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly click features per feed item: cumulative, trailing 2-hour and trailing 4-hour."""
    return features.build_hourly_feed_features(
        read_table(spark, data_dir, "feed_actions")
    )


FEED_CLICK_FEATURES_SQL = f"""
    WITH used AS (FROM {_ACTIONS_SQL} WHERE action_type IN ('click', 'reveal')),
    hours AS (
        SELECT DISTINCT feed_id, {floor_sql("event_ms", 3600000)} + 3600000 AS as_of_ms FROM used)
    SELECT feed_id, as_of_ms, {_click_features_sql("rt_f")},
        {_click_features_sql("rt_f_2h", "event_ms >= as_of_ms - 7200000")},
        {_click_features_sql("rt_f_4h", "event_ms >= as_of_ms - 14400000")}
    FROM hours JOIN used USING (feed_id) WHERE event_ms < as_of_ms GROUP BY feed_id, as_of_ms"""


def user_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed click features into the stored user features and return the result."""
    updates_df = read_table(spark, data_dir, "feature_updates")
    actions_df = read_table(spark, data_dir, "feed_actions")
    return features.refresh_user_features(
        updates_df, actions_df, new_scratch_path(spark, "user-features")
    )


USER_FEATURE_REFRESH_SQL = f"""
    SELECT user_id,
        coalesce(nullif(fresh.rt_u_click, 0), kept.rt_u_click, 0) AS rt_u_click,
        coalesce(nullif(fresh.rt_u_reveal, 0), kept.rt_u_reveal, 0) AS rt_u_reveal,
        coalesce(nullif(fresh.rt_u_rpt, 0), kept.rt_u_rpt, 0) AS rt_u_rpt,
        CASE WHEN fresh.user_id IS NULL THEN 'stored' WHEN kept.user_id IS NULL THEN 'fresh'
            ELSE 'both' END AS origin
    FROM ({MERGE_USER_FEATURES_SQL}) kept
        FULL JOIN ({STREAM_USER_CLICK_FEATURES_SQL}) fresh USING (user_id)"""


def play_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the video watched for each play action."""
    return features.measure_play_progress(read_table(spark, data_dir, "feed_actions"))


PLAY_PROGRESS_SQL = f"""
    SELECT action_id, user_id, feed_id,
        {_parse_decimal_sql("tm")} / nullif({_parse_decimal_sql("duration")}, 0) AS progress
    FROM {_ACTIONS_SQL} WHERE action_type = 'play'"""


def json_map_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each action's attributes to JSON bytes and read them back."""
    actions_df = read_table(spark, data_dir, "feed_actions")
    return features.export_attributes(actions_df, new_scratch_path(spark, "attributes"))


JSON_MAP_ROUNDTRIP_SQL = f"""
    SELECT action_id, entry.key AS attr_name, entry.value ->> '$' AS attr_value
    FROM (
        SELECT action_id, CASE WHEN try(json_type(attrs)) = 'OBJECT' THEN attrs END AS attrs
        FROM {_ACTIONS_SQL}), json_each(attrs) entry
    QUALIFY row_number() OVER (PARTITION BY action_id, entry.key ORDER BY entry.id DESC) = 1"""


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted click probability and actual outcome for the last quarter's new impressions."""
    return score_new_showings(read_table(spark, data_dir, "feed_actions"))
