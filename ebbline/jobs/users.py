"""Joins, lookups and rankings over ``user_names``, ``user_cities`` and ``name_ages``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.text import to_string_or_null_text
from ebbline.operators.joins import cross_join, join_with_null_placeholders, lookup_join
from ebbline.operators.ranking import (
    rank_within_partitions,
    top_n_rows,
    top_n_rows_per_group,
)


def pair_names_and_cities(
    names: DataFrame, cities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join user names to cities on ``user_id`` with an inner, left, right or full join.

    In unmatched rows, the missing name or city is the string ``null``.
    """
    return join_with_null_placeholders(
        names.select("user_id", "user_name"), cities, ["user_id"], how
    )


def combine_names_and_regions(names: DataFrame, regions: DataFrame) -> DataFrame:
    """Cross join registered names with regions."""
    joined = cross_join(names.select("seq", "user_name"), regions.select("r_regionkey"))
    return joined.select("seq", "r_regionkey", "user_name")


def _get_latest_entries(
    entries: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    return (
        entries.filter(F.isnotnull(key_column))
        .groupBy(key_column)
        .agg(
            F.max_by(value_column, "seq").alias(value_column),
            F.count("*").alias("n_entries"),
        )
    )


def merge_names(names: DataFrame) -> DataFrame:
    """Return the latest name for each user, even if that name is null."""
    return _get_latest_entries(names, "user_id", "user_name")


def _with_age(df: DataFrame, ages: DataFrame) -> DataFrame:
    latest_ages = _get_latest_entries(ages, "user_name", "age").drop("n_entries")
    return lookup_join(df, latest_ages, ["user_name"])


def label_with_ages(names: DataFrame, ages: DataFrame) -> DataFrame:
    """Format each name as ``name,age`` using its latest age, or ``null`` if it has none."""
    label = F.concat_ws(
        ",",
        to_string_or_null_text(F.col("user_name")),
        to_string_or_null_text(F.col("age")),
    )
    return _with_age(names.select("seq", "user_name"), ages).select(
        "seq", label.alias("labelled")
    )


def profile_cities(names: DataFrame, cities: DataFrame, ages: DataFrame) -> DataFrame:
    """Count each city's residents and average their ages, looked up by each user's latest name."""
    residents = cities.filter(F.isnotnull("user_id") & F.isnotnull("city")).distinct()
    users = _with_age(merge_names(names).drop("n_entries"), ages)
    return (
        residents.join(users, "user_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_users"),
            F.count("user_name").alias("n_named"),
            F.count("age").alias("n_aged"),
            F.avg("age").alias("mean_age"),
        )
    )


def first_names(names: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows in insertion order."""
    return names.orderBy("seq").limit(n)


def first_names_per_user(names: DataFrame, n: int = 2) -> DataFrame:
    """Return the first ``n`` names that each user registered."""
    ranked = top_n_rows_per_group(
        names.filter(F.isnotnull("user_id")), ["user_id"], ["seq"], n
    )
    return ranked.select("user_id", "place", "seq", "user_name")


def _filter_valid_users(names: DataFrame) -> DataFrame:
    return names.filter(F.isnotnull("user_id") & F.isnotnull("user_name"))


def smallest_names_per_user(names: DataFrame, n: int = 2) -> DataFrame:
    """Return each user's first ``n`` names in code point order."""
    ranked = top_n_rows_per_group(
        _filter_valid_users(names), ["user_id"], ["user_name", "seq"], n
    )
    return ranked.select("user_id", "place", "seq", "user_name")


def top_names(names: DataFrame, n: int = 3) -> DataFrame:
    """Return the global top ``n`` rows, ordered by user ascending and name descending."""
    ranked = top_n_rows(
        _filter_valid_users(names), ["user_id", F.desc("user_name"), "seq"], n
    )
    return ranked.select("place", "seq", "user_id", "user_name")


def sort_names_in_place(names: DataFrame) -> DataFrame:
    """Sort within partitions by user ascending and name descending, without a global sort."""
    order_by = [F.asc_nulls_first("user_id"), F.desc_nulls_last("user_name")]
    return rank_within_partitions(names, order_by)
