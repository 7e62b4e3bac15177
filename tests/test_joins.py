import math
import re

import pytest
from pyspark.sql import functions as F

from ebbline.operators import joins
from ebbline.operators.arrivals import interleave_inputs
from ebbline.session import default_settings, materialize, get_shuffle_partitions
from tests.support import assert_rows_equal, get_physical_plan, to_sorted_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 20)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.5)


def side(bench, value_col, key_counts):
    """Build a join input with the given row count per key, about half of them exact duplicates."""
    rows = [
        (key, max(i, count // 2))
        for key, count in key_counts.items()
        for i in range(count)
    ]
    return bench.table(f"key string, {value_col} int", rows)


@pytest.fixture
def sides(bench):
    return [
        side(
            bench,
            "a",
            {"left": 300, "right": 2, "both": 30, "only-left": 200, None: 150, "x": 1},
        ),
        side(
            bench,
            "b",
            {"left": 3, "right": 200, "both": 25, "only-right": 99, None: 80, "y": 1},
        ),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_plain_join(sides, small_tasks, how):
    assert_rows_equal(
        joins.salted_join(*sides, ["key"], how),
        to_sorted_rows(sides[0].join(sides[1], "key", how)),
    )


def test_salted_multi_join_matches_chained_joins(bench, sides, small_tasks):
    third = side(bench, "c", {"left": 2, "both": 40, "x": 90, None: 3})
    expected = sides[0].join(sides[1], "key").join(third, "key")
    assert_rows_equal(
        joins.salted_multi_join([*sides, third], ["key"]), to_sorted_rows(expected)
    )


def test_multi_join_scans_each_input_once_despite_hot_keys(
    bench, sides, small_tasks, capsys
):
    third = side(bench, "c", {"left": 2, "both": 40, "x": 4, "y": 1, None: 3})
    first, second, third = map(materialize, [*sides, third])
    joined = joins.salted_multi_join([first, second, third.distinct()], ["key"])
    plan = get_physical_plan(joined, capsys)
    assert (
        "_lane" in plan and len(re.findall(r"Scan .*\nOutput \[2\]: \[key#", plan)) == 3
    )
    assert_rows_equal(
        joined, to_sorted_rows(first.join(second, "key").join(third.distinct(), "key"))
    )


def test_multi_join_is_empty_if_one_input_is_empty(bench, sides, small_tasks):
    assert_rows_equal(
        joins.salted_multi_join([*sides, side(bench, "c", {})], ["key"]), []
    )


@pytest.mark.parametrize(
    "spellings",
    [
        ("int(id)", "id", "double(id)"),
        [f"collate('{letter}' || id, 'UTF8_LCASE')" for letter in "kKk"],
    ],
    ids=["types", "collation"],
)
def test_multi_join_respects_key_type_coercion_and_collation(
    spark, small_tasks, spellings
):
    id_dfs = [
        spark.range(start, 9).selectExpr("greatest(id, 0) AS id")
        for start in (-99, 0, 0)
    ]
    sides = [
        df.selectExpr(f"{key_expr} AS key") for df, key_expr in zip(id_dfs, spellings)
    ]
    assert joins.salted_multi_join(sides, ["key"]).count() == 108


def test_hot_and_null_keys_are_spread_across_partitions(sides, small_tasks):
    joined = joins.salted_join(*sides, ["key"], "full").withColumn(
        "task", F.spark_partition_id()
    )
    tasks_per_key = dict(
        to_sorted_rows(joined.groupBy("key").agg(F.count_distinct("task")))
    )
    assert all(tasks_per_key[key] >= 4 for key in ("left", "right", "both", None))


@pytest.mark.parametrize("n_sides", [2, 3])
def test_hot_key_matches_are_balanced_across_partitions(spark, monkeypatch, n_sides):
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 1_000)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    sizes = [8_000, 2, 2][:n_sides]
    sides = [spark.range(n).withColumn("key", F.lit("hot")) for n in sizes]
    sides = [materialize(df.toDF(f"id_{i}", "key")) for i, df in enumerate(sides)]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = joins.salted_multi_join(sides, ["key"])
        partition_sizes = [
            n for _, n in to_sorted_rows(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == math.prod(sizes)
    assert max(partition_sizes) <= 1.2 * sum(partition_sizes) / get_shuffle_partitions(
        spark
    )


def test_all_hot_keys_are_salted_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MATCHES_PER_TASK", 20)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    df = spark.range(60_000).select((F.col("id") % 12_000).alias("key"), "id")
    hot_keys = joins.find_hot_keys(interleave_inputs([df, df]), ["key"])
    assert hot_keys.table.filter("_lanes > 1").count() == 12_000
    joined = joins.salted_join(df, df.toDF("key", "other"), ["key"], hot_keys=hot_keys)
    assert joined.count() == joined.distinct().count() == 12_000 * 25


def test_multi_join_hot_key_detection_ignores_sampling_noise(spark):
    df = spark.range(100_000).select((F.col("id") % 10_000).alias("key"))
    assert (
        joins.find_hot_keys(interleave_inputs([df] * 3), ["key"], n_sides=3).table
        is None
    )


def test_lookup_is_broadcast_only_below_size_limit(bench, monkeypatch, capsys):
    bench.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = bench.table("name string", [("a",), ("b",), (None,)])
        lookup = bench.table("name string, text string", [("a", "x" * 1_000)])
        for limit, is_broadcast in ((2_000, True), (1_000, False)):
            monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
            joined = joins.lookup_join(df, lookup, ["name"])
            assert ("Broadcast" in get_physical_plan(joined, capsys)) == is_broadcast
            assert_rows_equal(joined, [("a", "x" * 1_000), ("b", None), (None, None)])
    finally:
        bench.spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_placeholders_distinguish_unmatched_rows_from_null_values(bench):
    names = bench.table("id int, name string", [(1, "zs"), (2, None), (3, "ww")])
    cities = bench.table(
        "id int, city string", [(1, "beijing"), (2, None), (4, "guangzhou")]
    )
    assert_rows_equal(
        joins.join_with_null_placeholders(names, cities, ["id"], "full"),
        [
            (1, "zs", "beijing"),
            (2, None, None),
            (3, "ww", "null"),
            (4, "null", "guangzhou"),
        ],
    )


@pytest.mark.parametrize("bundle_bytes", [1_000, 40])
@pytest.mark.parametrize("choices", [[], [1, 1, None, *range(9)]])
def test_cross_join_avoids_nested_loop_and_cartesian_plans(
    bench, monkeypatch, capsys, bundle_bytes, choices
):
    monkeypatch.setattr(joins, "BUNDLE_BYTES", bundle_bytes)
    names = ["zs", "zs", None]
    joined = joins.cross_join(
        bench.table("name string", zip(names)), bench.table("choice int", zip(choices))
    )
    plan = get_physical_plan(joined, capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert_rows_equal(joined, [(name, choice) for name in names for choice in choices])
