"""Word count and tokenization jobs over the ``line_text`` column."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.text import (
    SEPARATOR_PATTERN,
    normalize_line,
    space_tokens,
    words,
)
from ebbline.operators.ranking import top_n_rows_per_group
from ebbline.operators.resources import map_with_resource
from ebbline.sinks.tables import KeyedTable
from ebbline.sources.text import read_lines
from ebbline.streaming.runs import Run

Tokenizer = Callable[[pa.Array], pa.Array]


def _count_tokens(lines: DataFrame, tokens: Column, *group_keys: str) -> DataFrame:
    exploded = lines.select(*group_keys, F.explode(tokens).alias("word"))
    return exploded.groupBy(*group_keys, "word").agg(
        F.count("*").alias("n_occurrences")
    )


def count_words(spark: SparkSession, input_path: str | None = None) -> DataFrame:
    """Count the words in text files, or in a built-in sample, ignoring case and punctuation."""
    return _count_tokens(read_lines(spark, input_path), words(F.col("line_text")))


def count_spaced_words(lines: DataFrame) -> DataFrame:
    """Count space-separated words without normalization; consecutive spaces yield empty tokens."""
    return _count_tokens(lines, space_tokens(F.col("line_text")))


def list_vocabulary(lines: DataFrame) -> DataFrame:
    """Return the distinct lowercase tokens.

    The result includes the empty token if any line is empty or has a separator before its first
    word.
    """
    tokens = space_tokens(F.col("normalized"))
    normalized = lines.select(normalize_line(F.col("line_text")).alias("normalized"))
    return normalized.select(F.explode(tokens).alias("token")).distinct()


@contextmanager
def open_word_splitter() -> Iterator[Tokenizer]:
    """Yield a case-preserving tokenizer that splits on separators, minus trailing empty tokens."""

    def tokenize(lines: pa.Array) -> pa.Array:
        normalized = pc.ascii_rtrim(
            pc.replace_substring_regex(lines, SEPARATOR_PATTERN, " "), " "
        )
        is_separator_only = pc.and_(pc.equal(normalized, ""), pc.not_equal(lines, ""))
        return pc.split_pattern(pc.if_else(is_separator_only, None, normalized), " ")

    yield tokenize


def tokenize_lines(
    lines: DataFrame,
    open_tokenizer: Callable[
        [], AbstractContextManager[Tokenizer]
    ] = open_word_splitter,
) -> DataFrame:
    """Explode each line into one row per token, opening the tokenizer once per partition.

    A tokenizer maps an Arrow array of lines to an array of token lists, and may hold an expensive
    resource such as a dictionary or a connection.
    """
    tokens = map_with_resource(
        F.col("line_text"),
        open_tokenizer,
        lambda tokenize, batch: tokenize(batch),
        "array<string>",
    )
    return (
        lines.filter(F.isnotnull("line_text"))
        .select("seq", tokens.alias("tokens"))
        .select("seq", F.posexplode("tokens").alias("index", "token"))
        .select("seq", (F.col("index") + 1).alias("token_no"), "token")
    )


def word_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ``track_top_words`` table, which sums the word counts of all micro-batches."""
    total = F.sum("n_occurrences").alias("n_occurrences")
    return KeyedTable(
        spark, path, lambda counts: counts.groupBy("file_name", "word").agg(total)
    )


def track_top_words(lines: DataFrame, output: str, run: Run, top: int = 3) -> DataFrame:
    """Maintain running word counts per file, and return each file's most frequent words."""
    table = word_count_table(lines.sparkSession, output)

    def count_by_file(batch: DataFrame) -> DataFrame:
        return _count_tokens(batch, words(F.col("line_text")), "file_name")

    run.for_each_batch(
        lines, lambda batch, batch_name: table.upsert(count_by_file(batch), batch_name)
    )
    counts = table.read(count_by_file(lines).schema)
    ranked = top_n_rows_per_group(
        counts, ["file_name"], [F.desc("n_occurrences"), "word"], top
    )
    return ranked.select("file_name", "place", "word", "n_occurrences")
