"""Joins, lookups and rankings over the user tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import users
from ebbline.sources.tables import read_table

_AGES_SQL = (
    "(SELECT user_name, last(age ORDER BY seq) AS age FROM name_ages GROUP BY ALL)"
)


def _read_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_names")


def _join_names_and_cities(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    cities_df = read_table(spark, data_dir, "user_cities")
    return users.pair_names_and_cities(
        _read_user_names(spark, data_dir), cities_df, how
    )


def _join_names_and_cities_sql(how: str) -> str:
    return f"""
        SELECT user_id, CASE WHEN seq IS NULL THEN 'null' ELSE user_name END AS user_name,
            CASE WHEN has_city THEN city ELSE 'null' END AS city
        FROM user_names {how} JOIN (SELECT *, true AS has_city FROM user_cities) USING (user_id)"""


def user_city_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join user names with cities on ``user_id``."""
    return _join_names_and_cities(spark, data_dir, "inner")


USER_CITY_INNER_JOIN_SQL = _join_names_and_cities_sql("INNER")


def user_city_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join user names with cities, keeping names that have no city."""
    return _join_names_and_cities(spark, data_dir, "left")


USER_CITY_LEFT_JOIN_SQL = _join_names_and_cities_sql("LEFT")


def user_city_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join user names with cities, keeping cities that have no matching user."""
    return _join_names_and_cities(spark, data_dir, "right")


USER_CITY_RIGHT_JOIN_SQL = _join_names_and_cities_sql("RIGHT")


def user_city_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join user names with cities, keeping unmatched rows from both tables."""
    return _join_names_and_cities(spark, data_dir, "full")


USER_CITY_FULL_JOIN_SQL = _join_names_and_cities_sql("FULL")


def user_region_cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join user names with regions."""
    regions_df = read_table(spark, data_dir, "region")
    return users.combine_names_and_regions(
        _read_user_names(spark, data_dir), regions_df
    )


USER_REGION_CROSS_JOIN_SQL = (
    "SELECT seq, r_regionkey, user_name FROM user_names, region"
)


def name_age_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user name with its age from the lookup table."""
    return users.label_with_ages(
        _read_user_names(spark, data_dir), read_table(spark, data_dir, "name_ages")
    )


NAME_AGE_LOOKUP_SQL = f"""
    SELECT seq, coalesce(user_name, 'null') || ',' || coalesce(age::VARCHAR, 'null') AS labelled
    FROM user_names LEFT JOIN {_AGES_SQL} USING (user_name)"""


def merge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name and the number of name records for each user."""
    return users.merge_names(_read_user_names(spark, data_dir))


MERGE_LOOKUP_SQL = """
    SELECT user_id, last(user_name ORDER BY seq) AS user_name, count(*) AS n_entries
    FROM user_names WHERE user_id IS NOT NULL GROUP BY ALL"""


def city_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and mean age per city."""
    cities_df = read_table(spark, data_dir, "user_cities")
    ages_df = read_table(spark, data_dir, "name_ages")
    return users.profile_cities(_read_user_names(spark, data_dir), cities_df, ages_df)


CITY_AGE_PROFILE_SQL = f"""
    SELECT city, count(*) AS n_users, count(user_name) AS n_named, count(age) AS n_aged,
        avg(age) AS mean_age
    FROM (SELECT DISTINCT * FROM user_cities WHERE user_id IS NOT NULL AND city IS NOT NULL)
        LEFT JOIN ({MERGE_LOOKUP_SQL}) USING (user_id) LEFT JOIN {_AGES_SQL} USING (user_name)
    GROUP BY ALL"""


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three names, ordered by ``seq``."""
    return users.first_names(_read_user_names(spark, data_dir))


FIRST_N_SQL = "SELECT seq, user_id, user_name FROM user_names ORDER BY seq LIMIT 3"


def group_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two names per user, ordered by ``seq``."""
    return users.first_names_per_user(_read_user_names(spark, data_dir))


GROUP_FIRST_N_SQL = """
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq)::INTEGER AS place,
        seq, user_name
    FROM user_names WHERE user_id IS NOT NULL QUALIFY place <= 2"""


def group_sorted_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two names per user, ordered by name."""
    return users.smallest_names_per_user(_read_user_names(spark, data_dir))


GROUP_SORTED_FIRST_N_SQL = """
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY user_name, seq)::INTEGER AS place,
        seq, user_name
    FROM user_names WHERE user_id IS NOT NULL AND user_name IS NOT NULL QUALIFY place <= 2"""


def global_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rows by user ID ascending and name descending."""
    return users.top_names(_read_user_names(spark, data_dir))


GLOBAL_TOP_N_SQL = """
    SELECT row_number() OVER (ORDER BY user_id, user_name DESC, seq)::INTEGER AS place,
        seq, user_id, user_name
    FROM user_names WHERE user_id IS NOT NULL AND user_name IS NOT NULL QUALIFY place <= 3"""


def sorted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's partition and position in it, by user ID ascending and name descending."""
    return users.sort_names_in_place(_read_user_names(spark, data_dir))
