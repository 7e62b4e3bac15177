"""Equi-joins that salt hot keys and broadcast a table only after measuring its size."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ebbline.functions.numbers import LONG_MAX
from ebbline.functions.text import NULL_TEXT
from ebbline.operators.arrivals import interleave_inputs
from ebbline.session import materialize, get_shuffle_partitions

# Uncompressed sizes: the broadcast limit, an array exploded per row, and the per-field overhead.
BROADCAST_BYTES = 64 * 2**20
BUNDLE_BYTES = 2**20
FIELD_BYTES = 16

# A key is hot if it would produce more output rows than this in a single task.
MATCHES_PER_TASK = 1_000_000
SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows needed to estimate a key's size.
MIN_HITS = 8


class SkewedKeys(NamedTuple):
    """Hot keys with their salt bucket count and largest side; ``table`` is None if there are none."""

    table: DataFrame | None = None


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_value_bytes(F.to_json(value), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + FIELD_BYTES
    return F.lit(FIELD_BYTES)


def measure_size_bytes(rows: DataFrame) -> int:
    """Run a Spark job to compute the uncompressed size of ``rows``."""
    row_bytes = sum(
        _estimate_value_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough; otherwise leave it to shuffle."""
    return F.broadcast(rows) if measure_size_bytes(rows) <= BROADCAST_BYTES else rows


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join with ``lookup_df``, broadcasting it if it is small enough.

    Larger lookup tables fall back to ``salted_join``. Measuring the size takes an extra scan of
    ``lookup_df``, so materialize it first if it is expensive to compute.
    """
    if measure_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def is_sampled(id_columns: Sequence[str]) -> Column:
    """Return whether a row is in the sample for ``find_hot_keys``. Deterministic across retries."""
    return F.pmod(F.xxhash64(*id_columns), LONG_MAX) <= LONG_MAX * SAMPLE_FRACTION


def find_hot_keys(
    records: DataFrame,
    keys: Sequence[str],
    n_sides: int = 2,
    most_rows: int | None = None,
    sample: DataFrame | None = None,
) -> SkewedKeys:
    """Detect hot keys by sampling the interleaved sides of a join, with no limit on their number.

    The job is skipped if ``most_rows``, an upper bound on rows per key across all sides, rules out
    hot keys. ``records`` is not scanned if a ``sample`` from an earlier pass is provided.
    """
    if most_rows is not None and (most_rows / n_sides) ** n_sides <= MATCHES_PER_TASK:
        return SkewedKeys()
    # Add 0.5 to each count to account for rows that the sample may have missed.
    sizes = [
        (F.count_if(F.col("input_no") == i) + 0.5) / SAMPLE_FRACTION
        for i in range(n_sides)
    ]
    n_tasks = F.when(F.count("*") >= MIN_HITS, math.prod(sizes) / MATCHES_PER_TASK)
    largest_side = F.array_position(F.array(*sizes), F.greatest(*sizes)) - 1
    max_salts = F.lit(get_shuffle_partitions(records.sparkSession))
    sample = records.sample(SAMPLE_FRACTION, seed=1) if sample is None else sample
    # Materialize so that all join sides and all retries see the same sample.
    hot_keys_df = materialize(
        sample.groupBy(*[F.col(key).alias(f"_hot_{key}") for key in keys])
        .agg(n_tasks.alias("_tasks"), largest_side.alias("_largest"))
        .filter(F.col("_tasks") > 1)
        .withColumn("_lanes", F.ceil(F.least("_tasks", max_salts)))
    )
    return (
        SkewedKeys()
        if hot_keys_df.isEmpty()
        else SkewedKeys(broadcast_if_small(hot_keys_df))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Perform ``left.join(right, keys, how)`` for inner and outer joins, salting the hot keys.

    Adaptive query execution (AQE) cannot split a full join, the nullable side of an outer join, or
    a key whose small input produces many output rows. Here the larger side of a hot key is spread
    over several salt buckets and the smaller side is replicated to each of them. Sampling decides
    which keys are salted but never affects the result. If the sides are inputs 0 and 1 of one
    interleaved table, pass its ``find_hot_keys`` result so that detection scans it only once.
    """

    def join_sides(sides: Sequence[DataFrame], on: list[str]) -> DataFrame:
        joined_df = sides[0].join(sides[1], on, how)
        if "_lane" not in on:
            return joined_df
        # A row is only replicated if the other side has its key, so a replica with no match in
        # its own salt bucket has one in another and must not be emitted as unmatched.
        left_is_replica = F.col("_copy_0")
        right_is_replica = F.col("_copy_1")
        is_matched = left_is_replica.isNotNull() & right_is_replica.isNotNull()
        return joined_df.filter(
            is_matched | ~F.coalesce(left_is_replica, right_is_replica)
        )

    return _join_hot_keys_separately([left, right], keys, hot_keys, join_sides)


def salted_multi_join(
    sides: Sequence[DataFrame], keys: Sequence[str], hot_keys: SkewedKeys | None = None
) -> DataFrame:
    """Perform an inner ``salted_join`` of any number of sides, shuffling each side once.

    The first side is joined last, so it should be the largest. Hot keys go through the same join
    as all other keys, so that no side is computed twice.
    """

    def join_sides(sides: Sequence[DataFrame], on: list[str]) -> DataFrame:
        return reduce(lambda acc, df: df.join(acc, on), reversed(sides))

    return _join_hot_keys_separately(
        sides,
        keys,
        hot_keys,
        join_sides,
        deal_all=_have_compatible_key_hashes(sides, keys),
    )


def _have_compatible_key_hashes(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> bool:
    """Return whether matching keys hash equally, which mixed types and collations can break."""
    key_schemas = {df.select(*keys).schema.simpleString() for df in sides}
    return len(key_schemas) == 1 and " collate " not in key_schemas.pop()


def _join_hot_keys_separately(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    hot_keys: SkewedKeys | None,
    join_sides: Callable[[Sequence[DataFrame], list[str]], DataFrame],
    deal_all: bool = False,
) -> DataFrame:
    """Join hot keys by salt bucket and leave the remaining keys to AQE.

    With ``deal_all``, the remaining keys get one bucket each instead, which avoids a second join.
    """
    if hot_keys is None:
        keys_df = interleave_inputs([df.select(*keys) for df in sides])
        hot_keys = find_hot_keys(keys_df, keys, len(sides))
    if hot_keys.table is None:
        return join_sides(sides, list(keys))
    salted_sides = [
        _deal_to_lanes(df, hot_keys.table, keys, i, deal_all)
        for i, df in enumerate(sides)
    ]
    replica_flags = [f"_copy_{i}" for i in range(len(sides))]
    salted_df = join_sides(salted_sides, [*keys, "_lane"]).drop("_lane", *replica_flags)
    if deal_all:
        return salted_df
    unsalted_df = join_sides(
        [df.join(hot_keys.table, _hot_key_conditions(keys), "anti") for df in sides],
        list(keys),
    )
    return unsalted_df.union(salted_df)


def _hot_key_conditions(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]


def _deal_to_lanes(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    side_no: int,
    deal_all: bool,
) -> DataFrame:
    """Assign each row a salt, or replicate it to all salts if another side is larger for its key.

    The partition count is fixed because AQE would coalesce small salt buckets again. A key's salts
    map to consecutive partitions because hashing would send several of them to the same task.
    With ``deal_all``, one join replaces two, so it gets twice as many partitions.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession) * (2 if deal_all else 1)
    hash_columns = keys if deal_all else [f"_hot_{key}" for key in keys]
    first_salt = F.pmod(F.xxhash64(*hash_columns), n_partitions)
    n_salts = F.coalesce("_lanes", F.lit(1))
    keys_not_null = reduce(and_, [F.col(key).isNotNull() for key in keys])
    is_replica = (n_salts > 1) & (F.col("_largest") != side_no) & keys_not_null
    # Hashing the input partition ID spreads duplicate rows while staying stable across retries.
    row_salt = first_salt + F.pmod(F.xxhash64(*rows.columns, "_partition"), n_salts)
    all_salts = F.sequence(first_salt, first_salt + n_salts - 1)
    salts = (
        F.when(is_replica, all_salts).otherwise(F.array(row_salt)).cast("array<int>")
    )
    return (
        rows.join(hot_keys, _hot_key_conditions(keys), "left" if deal_all else "inner")
        .withColumn("_partition", F.spark_partition_id())
        .select(
            *rows.columns,
            is_replica.alias(f"_copy_{side_no}"),
            F.explode(salts).alias("_lane"),
        )
        .repartitionById(n_partitions, "_lane")
    )


def join_with_null_placeholders(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Perform a ``salted_join``, filling a missing side's string columns with the text ``null``.

    Nulls in existing rows are preserved, so the two cases can be distinguished.
    """
    sides = {"_has_left": left, "_has_right": right}
    flagged_sides = [df.withColumn(flag, F.lit(True)) for flag, df in sides.items()]
    filled_columns = {
        name: F.when(F.col(flag), F.col(name)).otherwise(NULL_TEXT)
        for flag, df in sides.items()
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keys
    }
    return (
        salted_join(*flagged_sides, keys, how, hot_keys)
        .withColumns(filled_columns)
        .drop(*sides)
    )


def cross_join(rows: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``rows`` and ``choices``.

    ``choices`` is packed into arrays (bundles) by measured size, which are exploded for each row.
    A single bundle needs no shuffle of ``rows``; multiple bundles are equi-joined on bundle number.
    """
    n_bundles = math.ceil(measure_size_bytes(choices) / BUNDLE_BYTES)
    bundle = F.collect_list(F.struct(*choices.columns))
    if n_bundles <= 1:
        packed_df = rows.withColumn("_choices", choices.agg(bundle).scalar())
    else:
        bundle_no = F.pmod(F.hash(*choices.columns), n_bundles).alias("_bundle")
        bundles_df = choices.groupBy(bundle_no).agg(bundle.alias("_choices"))
        replicated_df = rows.withColumn(
            "_bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1)))
        )
        packed_df = lookup_join(replicated_df, bundles_df, ["_bundle"], "inner")
    return packed_df.select(*rows.columns, F.inline("_choices"))
