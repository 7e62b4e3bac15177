import uuid
from contextlib import contextmanager

import pyarrow.compute as pc

from ebbline.jobs import words
from ebbline.sources.text import stream_lines
from tests.support import assert_rows_equal, to_sorted_rows


def test_count_words_defaults_to_sample_and_logs_fallback(spark, caplog):
    assert dict(to_sorted_rows(words.count_words(spark)))["tide"] == 2
    assert "built-in sample" in caplog.text


def test_tokenizer_is_opened_and_closed_once_per_partition(spark, tmp_path):
    @contextmanager
    def open_comma_tokenizer():
        with (tmp_path / uuid.uuid4().hex).open("w") as log:
            yield lambda lines: pc.split_pattern(lines, ",")
            log.write("closed")

    lines_df = spark.range(0, 25_000, numPartitions=2).selectExpr(
        "id AS seq", "'a,b' AS line_text"
    )
    tokens_df = words.tokenize_lines(lines_df, open_comma_tokenizer)
    assert_rows_equal(
        tokens_df.groupBy("token_no", "token").count(),
        [(1, "a", 25_000), (2, "b", 25_000)],
    )
    assert [log.read_text() for log in tmp_path.iterdir()] == ["closed"] * 2


def test_top_words_update_incrementally(bench):
    source = bench.feed("text_lines", [(1, "f", "b a B c d"), (2, "empty", "?!")])
    top_words_df = words.track_top_words(source.stream, bench.output, bench.pause)
    assert_rows_equal(
        top_words_df, [("f", 1, "b", 2), ("f", 2, "a", 1), ("f", 3, "c", 1)]
    )
    bench.forget_last_batch()
    top_words_df = words.track_top_words(
        source.send([(3, "f", "d, d")]).stream, bench.output, bench.finish
    )
    assert_rows_equal(
        top_words_df, [("f", 1, "d", 3), ("f", 2, "b", 2), ("f", 3, "a", 1)]
    )


def test_text_files_can_be_streamed_directly(bench):
    input_dir = bench.folder / "texts"
    input_dir.mkdir()
    (input_dir / "greeting.txt").write_bytes(b"hello you\r\nhello me")
    lines_df = stream_lines(bench.spark, str(input_dir))
    top_words_df = words.track_top_words(lines_df, bench.output, bench.finish, top=1)
    assert_rows_equal(top_words_df, [("greeting.txt", 1, "hello", 2)])
