"""Word counts and tokenization over the ``text_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.jobs import words
from ebbline.plans.common import create_run
from ebbline.session import new_scratch_path
from ebbline.sinks.outputs import write_lines
from ebbline.sources.tables import read_table, stream_table_unordered

# DuckDB lowercases the dotted capital I (U+0130) without the combining dot that Unicode requires.
_LOWERED_SQL = "lower(replace(line_text, chr(304), 'i' || chr(775)))"
_WORDS_SQL = rf"""(
    SELECT file_name, unnest(regexp_extract_all({_LOWERED_SQL}, '\w+')) AS word FROM text_lines)"""


def _split_sql(text_expr: str, separator: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({text_expr}, '({separator})+') THEN [] ELSE
            regexp_split_to_array(regexp_replace({text_expr}, '({separator})+$', ''), '{separator}')
        END"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to text files, then count the occurrences of each word in them."""
    text_dir = new_scratch_path(spark, "text-files")
    write_lines(read_table(spark, data_dir, "text_lines"), "line_text", text_dir)
    return words.count_words(spark, text_dir)


WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS n_occurrences FROM {_WORDS_SQL} GROUP BY ALL"
)


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each space-separated word, without normalization."""
    return words.count_spaced_words(read_table(spark, data_dir, "text_lines"))


WORD_COUNT_SPACE_SQL = f"""
    SELECT word, count(*) AS n_occurrences
    FROM (SELECT unnest({_split_sql("line_text", " ")}) AS word FROM text_lines) GROUP BY ALL"""


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lowercase tokens across all lines."""
    return words.list_vocabulary(read_table(spark, data_dir, "text_lines"))


DISTINCT_TOKENS_SQL = f"""
    SELECT DISTINCT unnest({_split_sql(_LOWERED_SQL, "[^[:word:]]+")}) AS token FROM text_lines"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into tokens, initializing the tokenizer once per partition."""
    return words.tokenize_lines(read_table(spark, data_dir, "text_lines"))


LINE_TOKENS_SQL = f"""
    SELECT seq, generate_subscripts(tokens, 1)::INTEGER AS token_no, unnest(tokens) AS token
    FROM (SELECT seq, {_split_sql("line_text", "[^[:word:]]+")} AS tokens FROM text_lines)"""


def stream_top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent words per file, using running counts over the stream."""
    lines_df = stream_table_unordered(spark, data_dir, "text_lines")
    return words.track_top_words(lines_df, *create_run(spark, "top-words"))


STREAM_TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INTEGER AS place,
        word, count(*) AS n_occurrences
    FROM {_WORDS_SQL} GROUP BY file_name, word QUALIFY place <= 3"""
