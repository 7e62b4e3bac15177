from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ebbline.sinks import tables
from ebbline.sinks.tables import TransactionalTable, KeyedTable, last_write_wins
from tests.support import assert_rows_equal, to_sorted_rows


def list_output_dirs(bench):
    return sorted(path.name for path in Path(bench.output).iterdir())


def test_named_commit_is_idempotent_after_reopening(spark, bench):
    assert TransactionalTable(spark, bench.output).append(spark.range(2), "first")
    table = TransactionalTable(spark, bench.output)
    assert not table.append(spark.range(9), "first")
    assert table.append(spark.range(1)) and table.append(spark.range(1))
    assert_rows_equal(table.read(), zip([0, 0, 0, 1]))
    with pytest.raises(ValueError, match="commit name"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_replace_leaves_table_unchanged(spark, bench):
    table = TransactionalTable(spark, bench.output)
    table.replace(spark.range(3), notes={"version": 1})
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "midway").isNull()),
            "v2",
        )
    reopened = TransactionalTable(spark, bench.output)
    assert_rows_equal(reopened.read(), zip(range(3)))
    assert reopened.notes() == {"version": 1}
    reopened.replace(reopened.read().filter("id > 0"), "v2")
    assert_rows_equal(reopened.read(), zip([1, 2]))


def test_cleanup_removes_only_replaced_dirs_from_same_writer(spark, bench):
    TransactionalTable(spark, bench.output).replace(spark.range(1), "foreign")
    table = TransactionalTable(spark, bench.output)
    for name in ("a", "b", "c"):
        table.replace(spark.range(1), name)
    assert [dir_name.split(".")[2] for dir_name in list_output_dirs(bench)] == [
        "foreign",
        "b",
        "c",
    ]
    assert [Path(path).name for path in table.replaced_paths()] == list_output_dirs(
        bench
    )[:2]


def test_reading_unwritten_table_is_empty_with_schema_and_raises_without(spark, bench):
    table = TransactionalTable(spark, bench.output)
    assert table.read(spark.range(1).schema).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upserts_are_compacted_without_rewriting_bulk_load(spark, bench, monkeypatch):
    monkeypatch.setattr(tables, "MAX_COMMITS", 3)
    table = KeyedTable(spark, bench.output, last_write_wins(["id"]))
    table.upsert(spark.range(20_000).withColumn("value", F.col("id")), "bulk")
    changes = [(1, 10), (2, None), (1, 30), (-1, 40), (1, None), (3, 60)]
    for change in changes:
        table.upsert(bench.table("id bigint, value bigint", [change]))

    reopened = KeyedTable(spark, bench.output, last_write_wins(["id"]))
    live_commits = reopened.commits.live_commits()
    assert len(live_commits) <= 3 and live_commits[0].name == "bulk"
    assert_rows_equal(
        reopened.read(), ({i: i for i in range(20_000)} | dict(changes)).items()
    )


def test_highly_compressed_rows_are_read_into_multiple_partitions(spark, bench):
    table = TransactionalTable(spark, bench.output)
    table.append(
        spark.range(0, 2_000_000, numPartitions=1).select(F.lit("hot").alias("key"))
    )
    partition_sizes = [
        n
        for _, n in to_sorted_rows(table.read().groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 2_000_000 and max(partition_sizes) <= 1_000_000


def test_compaction_rewrites_only_small_batches_after_last_large_batch(
    spark, bench, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_COMMITS", 2)
    monkeypatch.setattr(tables, "LARGE_FOLDER_BYTES", 20_000)
    table = TransactionalTable(spark, bench.output)
    batch_sizes = [10_000, 10_000, 10_000, 1, 1, 1]
    for i, size in enumerate(batch_sizes):
        table.add_batch(spark.range(size), f"batch-{i}")
    reopened = TransactionalTable(spark, bench.output)
    commit_names = [commit.name for commit in reopened.live_commits()]
    assert commit_names == ["batch-0", "batch-1", "batch-2", "", "batch-5"]
    assert_rows_equal(
        reopened.read(), [(i,) for size in batch_sizes for i in range(size)]
    )
