from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from ebbline.sources import tables
from ebbline.sources.generators import number_range, stream_counter, stream_text_counter
from ebbline.sources.tables import stream_table_unordered, stream_table
from ebbline.streaming.runs import append_to_files, upsert_updates
from tests.support import FileStreamSource, assert_rows_equal, tick, wait_until


def collect_first_rows(bench, stream, n_rows):
    rows = []

    def run_query():
        bench.follow.for_each_batch(
            stream, lambda batch, _: rows.extend(batch.collect())
        )

    with bench.following(run_query):
        wait_until(lambda: len(rows) >= n_rows)
    return sorted(rows)[:n_rows]


def test_number_range_is_inclusive(spark):
    assert_rows_equal(number_range(spark, 0, 3), zip(range(4)))


def test_each_counter_copy_emits_full_sequence(bench):
    rows = collect_first_rows(
        bench, stream_counter(bench.spark, per_second=10, copies=2), 4
    )
    assert [(row.num, row.counter_id) for row in rows] == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_text_counter_prepends_prefix(bench):
    rows = collect_first_rows(bench, stream_text_counter(bench.spark, per_second=10), 2)
    assert [row.line_text for row in rows] == ["test1,test2,1", "test1,test2,2"]


def test_stream_table_reads_all_files_in_directory(bench):
    rows = [tick(i, i, i) for i in range(20)]
    bench.table("number_ticks", rows).write.parquet(bench.path("number_ticks.parquet"))
    stream = stream_table(bench.spark, str(bench.folder), "number_ticks")
    assert_rows_equal(append_to_files(stream, bench.output, bench.finish), rows)


def test_stream_table_raises_on_missing_table(bench):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(bench.spark, str(bench.folder), "number_ticks")


@pytest.mark.parametrize(("last_seq", "expected"), [(3, [2, 1]), (0, [3])])
def test_large_table_is_split_into_micro_batches_only_if_files_are_ordered(
    bench, monkeypatch, last_seq, expected
):
    monkeypatch.setattr(tables, "PORTION_BYTES_PER_CORE", 1)
    source = FileStreamSource(
        bench.spark, bench.folder / "number_ticks.parquet", "number_ticks"
    )
    source.send([tick(9, 1, 0), tick(2, 5, 0)], [tick(last_seq, 5, 0)])
    stream = stream_table(bench.spark, str(bench.folder), "number_ticks")
    batch_sizes = []
    bench.finish.for_each_batch(
        stream, lambda batch, _: batch_sizes.append(batch.count())
    )
    assert batch_sizes == expected


def test_micro_batch_size_is_configurable(bench):
    df = bench.table("number_ticks", [tick(i, i, i) for i in range(9)])
    df.repartition(3).write.parquet(bench.path("number_ticks.parquet"))
    stream = stream_table_unordered(bench.spark, str(bench.folder), "number_ticks", 1)
    batch_sizes = []
    bench.finish.for_each_batch(
        stream, lambda batch, _: batch_sizes.append(batch.count())
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 9


def test_printed_row_limit_does_not_truncate_output(bench, capsys):
    source = bench.feed("word string", [("ebb",)] * 30)
    run = replace(bench.finish, printed_rows=2)
    assert append_to_files(source.stream, bench.output, run).count() == 30
    stdout = capsys.readouterr().out
    assert "30 rows" in stdout and stdout.count("ebb") == 2


def test_upsert_prints_updated_rows_per_batch(bench, capsys):
    source = bench.feed("word string", [("ebb",), ("flow",)], [("ebb",)])
    run = replace(bench.finish, printed_rows=20)
    upsert_updates(source.stream.groupBy("word").count(), ["word"], bench.output, run)
    stdout = capsys.readouterr().out
    assert (stdout.count("ebb"), stdout.count("flow")) == (2, 1)
