"""Reduce interleaved records to a compact summary (outline) so that one scan can be reused.

An outline holds the first and last position of each group of records that close the same windows.
For joins, its ``drawn`` column also holds the sampled records used for hot key detection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.arrivals import MERGED_ORDER
from ebbline.operators.joins import is_sampled


def drawn(keys: Sequence[str]) -> Column:
    """Return a grouping column unique to each sampled record. Samples nothing without ``keys``."""
    in_sample = is_sampled(MERGED_ORDER) if keys else F.lit(False)
    return F.when(in_sample, F.struct(*MERGED_ORDER, "event_ms", *keys)).alias("drawn")


def summarize_group_bounds(groups_df: DataFrame) -> DataFrame:
    """Return each group's ``first`` and ``last`` position, weighting the last by ``n_records``."""
    bounds_df = groups_df.withColumn(
        "edge", F.explode(F.array_distinct(F.array("first", "last")))
    )
    weight = F.when(F.col("edge") == F.col("last"), F.col("n_records")).otherwise(0)
    return bounds_df.select("edge.*", "event_ms", "drawn", weight.alias("weight"))


def get_sampled_records(outline_df: DataFrame) -> DataFrame:
    """Return the positions, event times and keys of the sampled records."""
    return outline_df.filter(F.isnotnull("drawn")).select("drawn.*")
