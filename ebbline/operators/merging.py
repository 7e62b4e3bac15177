"""Deduplicate or merge records into one row per key.

These are plain aggregations, so a hot key is mostly reduced before the shuffle. They work on batch
DataFrames and, in update mode, on streams.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _build_sort_key(order: Sequence[str]) -> Column:
    """Build a single sort key from ``order``; a plain column lets Spark use hash aggregation."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), _build_sort_key(order))
    return (
        df.groupBy(*keys).agg(selected_row.alias("_chosen")).select(*keys, "_chosen.*")
    )


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order``."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order``, preserving any null values in that row."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def last_nonzero_value(field: str, order: Sequence[str]) -> Column:
    """Aggregate to the last non-zero, non-null value of ``field``, or 0 if there is none."""
    nonzero_sort_key = F.when(F.col(field) != 0, _build_sort_key(order))
    return F.coalesce(F.max_by(field, nonzero_sort_key), F.lit(0))


def merge_partial_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Merge partial records field by field, treating both zero and null as unset."""
    return df.groupBy(*keys).agg(
        *[last_nonzero_value(name, order).alias(name) for name in fields]
    )
