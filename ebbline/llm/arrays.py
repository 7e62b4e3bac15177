"""Small NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every position, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=None) -> np.ndarray:
    """The sum of each run, which is 0 for an empty one."""
    filled = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=sums.dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Which positions differ from the one before them in some key."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def run_ranks(*keys: np.ndarray) -> np.ndarray:
    """Every position's place, from 0, in its run of equal keys."""
    bounds = run_offsets(*keys)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger item stands alone."""
    bounds, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, last)
        first = last


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One Arrow list per run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of Arrow lists that hold no null."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more Arrow lists of equal length as the rows of a matrix."""
    values, bounds = from_list_array(lists)
    return values.reshape(len(lists), bounds[1])


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as Arrow lists."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
