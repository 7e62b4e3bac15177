"""Tokenizers and text decoding. A word character is an ASCII letter, digit or underscore."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR_PATTERN = r"\W+"
NULL_TEXT = "null"


def decode_utf8(raw: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def to_string_or_null_text(value: Column) -> Column:
    """Cast the value to a string, replacing null with the literal ``"null"``."""
    return F.coalesce(value.cast("string"), F.lit(NULL_TEXT))


def space_tokens(line: Column) -> Column:
    """Split on each single space and drop trailing empty tokens.

    An empty line yields one empty token, whereas a line of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def normalize_line(line: Column) -> Column:
    """Lowercase the line and collapse each run of separators into one space.

    Only two non-ASCII characters have a lowercase form that contains ASCII. Replacing them first
    means ``lower`` receives pure ASCII, which uses its fast path and is locale-independent.
    """
    dotted_i = F.lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")
    line = F.replace(line, dotted_i, F.lit("i\N{COMBINING DOT ABOVE}"))
    line = F.replace(line, F.lit("\N{KELVIN SIGN}"), F.lit("k"))
    return F.lower(F.regexp_replace(line, SEPARATOR_PATTERN, " "))


def words(line: Column) -> Column:
    """Tokenize a line into lowercase words, dropping empty tokens."""
    return F.array_remove(F.split(normalize_line(line), " "), "")
