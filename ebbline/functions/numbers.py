"""Strict number parsing and exact integer arithmetic, independent of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def parse_int(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer.

    Returns null for anything else, including out-of-range values and surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fraction as a double; return null for anything else."""
    return F.when(text.rlike(r"\A[0-9]++(\.[0-9]++)?\z"), text.try_cast("double"))


def is_even(number: Column) -> Column:
    """Return whether ``number`` is divisible by two."""
    return number % 2 == 0


def label_by_parity(number: Column, even_label: object, odd_label: object) -> Column:
    """Return ``even_label`` or ``odd_label`` by parity, or null if ``number`` is null."""
    return F.when(is_even(number), even_label).when(number.isNotNull(), odd_label)


def widen_to_decimal(number: Column) -> Column:
    """Cast a 64-bit integer to decimal so that summing many values cannot overflow."""
    return number.cast("decimal(28,0)")


def exact_sum(number: Column) -> Column:
    """Aggregate function: return the exact sum as a bigint. Fails the job on overflow."""
    total = F.sum(widen_to_decimal(number))
    overflows = ~total.between(LONG_MIN, LONG_MAX)
    return F.when(overflows, F.raise_error("sum exceeds 64 bits")).otherwise(
        total.cast("bigint")
    )


def integer_divide(dividend: Column, divisor: int | Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rate(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
