"""Split ordered data into range blocks of bounded size so it can be processed in parallel."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.time import window_start
from ebbline.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"
STEPS_PER_BLOCK = 65_536

# Target size. Sampled blocks shrink to use all shuffle partitions, or grow to respect MAX_BLOCKS.
ROWS_PER_BLOCK = 1_000_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 50_000
SAMPLES_PER_BLOCK = 16


class RangeBlocks(Protocol):
    """A range partitioning in which block IDs never decrease along the sort order."""

    has_cuts: bool
    """False if every key is small enough to stay in a single block."""

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block ID as ``BLOCK_COLUMN``."""

    def is_split(self) -> Column:
        """Return whether the row's key may span multiple blocks."""

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition evenly by assigned block ID, if that is better than hash partitioning."""


@dataclass(frozen=True)
class GridBlocks:
    """Fixed-width blocks for rows at distinct multiples of ``step``, such as windows or ticks."""

    column: str
    step: int
    has_cuts = True

    @property
    def width(self) -> int:
        """The distance between the starts of consecutive blocks."""
        return self.step * STEPS_PER_BLOCK

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BLOCK_COLUMN, window_start(F.col(self.column), self.width))

    def is_split(self) -> Column:
        return F.lit(True)

    def spread(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class SampledBlocks:
    """Blocks with fixed boundaries (``cuts``), each a key hash followed by sort column values.

    The last sort column is unique, so even rows with the same key and timestamp can be split. The
    boundaries are embedded in the query plan, so retries see the same blocks. They affect load
    balancing only, never results.
    """

    fields: Sequence[str]
    cuts: Sequence[Sequence[int]]
    n_tasks: int = 1

    @property
    def has_cuts(self) -> bool:
        return bool(self.cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign block IDs by binary search, with one projection per level to stay in codegen."""
        input_columns = [f"`{name}`" for name in df.columns]
        sort_key = ", ".join(f"bigint({field})" for field in self.fields)
        search_df = df.selectExpr(
            *input_columns, f"array({sort_key}) AS _point", f"0 AS {BLOCK_COLUMN}"
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = json.dumps(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = (
                f"get(from_json('{pivots}', 'array<array<bigint>>'), {BLOCK_COLUMN})"
            )
            block_expr = (
                f"2 * {BLOCK_COLUMN} + if({pivot} <= _point, 1, 0) AS {BLOCK_COLUMN}"
            )
            search_df = search_df.selectExpr(*input_columns, "_point", block_expr)
        return search_df.drop("_point")

    def is_split(self) -> Column:
        hashes = ", ".join(
            f"{value}L" for value in sorted({boundary[0] for boundary in self.cuts})
        )
        return F.expr(f"{self.fields[0]} IN ({hashes})")

    def spread(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_tasks, BLOCK_COLUMN)


SINGLE_BLOCK = SampledBlocks(fields=["0"], cuts=[])


def sample_blocks(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> SampledBlocks:
    """Sample boundaries for roughly equal blocks along ``order``, a list of non-null integer columns.

    Returns a single block if the sample shows that no key fills a regular-sized block. The sample
    contains about ``SAMPLES_PER_BLOCK`` rows for each of at most ``MAX_BLOCKS`` blocks. Triggers a
    count unless ``n_rows`` is given.
    """
    n_rows = df.count() if n_rows is None else n_rows
    min_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    n_blocks = min(MAX_BLOCKS, max(min_blocks, n_rows // ROWS_PER_BLOCK))

    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0"
    fields = [key_hash, *[f"`{name}`" for name in order]]
    fraction = min(1.0, n_blocks * SAMPLES_PER_BLOCK / max(1, n_rows))
    keys_df = df.selectExpr(
        *[f"bigint({field}) AS _{i}" for i, field in enumerate(fields)]
    )
    sample = np.stack(
        [col.to_numpy() for col in keys_df.sample(fraction, seed=1).toArrow().columns]
    )
    samples_per_key = np.unique(sample[0], return_counts=True)[1]
    if n_blocks < MAX_BLOCKS and samples_per_key.max(initial=0) < SAMPLES_PER_BLOCK:
        return SINGLE_BLOCK
    boundaries = sample.T[
        np.lexsort(sample[::-1])[SAMPLES_PER_BLOCK // 2 :: SAMPLES_PER_BLOCK]
    ].tolist()
    return SampledBlocks(fields, boundaries, n_blocks // BLOCKS_PER_PARTITION)
