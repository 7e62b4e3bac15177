"""Shingle sets, intersection sizes and PartEnum signatures (Arasu et al., VLDB 2006).

Similar sets have a small Hamming distance. For each size band, the shingle domain is hash
partitioned into parts of three cells, and each pair of cells in a part yields a signature: the hash
of their shingles. One differing element leaves one of a part's three signatures unchanged, so it
takes two to invalidate a part. A set is therefore guaranteed to share a signature with a similar
set if it emits more signatures than their differences can invalidate.
"""

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from ebbline.llm.words import tokenize_texts

CELLS_PER_PART = 3
CELL_SUBSETS = np.array(list(combinations(range(CELLS_PER_PART), 2)))
# Overprovision each band's parts by this factor so even its largest sets can choose signatures.
SPARE_PARTS = 1.25
_MAX_MATRIX_CELLS = 2**21


class HashSets(NamedTuple):
    """Sorted sets of 64-bit hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> HashSets:
    """Hash each text's distinct ``width``-word shingles. A shorter text forms a single shingle."""
    words = tokenize_texts(texts)
    n_words = np.diff(words.bounds)
    padded_starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(padded_starts[-1] + width, np.uint64)
    padded[concat_ranges(padded_starts[:-1], n_words)] = words.hashes
    window_hashes = np.zeros(padded_starts[-1], np.uint64)
    for shift in range(width):
        window_hashes = (window_hashes ^ (window_hashes >> 29)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        window_hashes += padded[shift : shift + len(window_hashes)]

    n_shingles = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    hashes = mix64(window_hashes[concat_ranges(padded_starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(offsets_to_segment_ids(offsets), hashes)
    return HashSets(hashes[is_first], lengths_to_offsets(is_first)[offsets])


def part_enum_signatures(
    sets: HashSets, threshold: Fraction, is_rare: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return set indices and their PartEnum signatures.

    Any two sets with a Jaccard similarity of at least ``threshold`` share a signature. A band
    groups set sizes of the same bit length, and a pair is matched in the band of its larger set.
    All sets rank a band's signatures the same way, by descending count of rare shingles, so each
    only needs to emit its top-ranked ones. ``is_rare`` must therefore depend only on the shingle.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def max_hamming_distance(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (denominator - numerator) * (size + other_size) // (denominator + numerator)
        )

    sizes = np.diff(sets.bounds)
    max_match_size = sizes * denominator // numerator
    first_band = np.frexp(sizes)[1]
    last_band = np.frexp(max_match_size)[1]
    n_bands = np.where(sizes > 0, last_band - first_band + 1, 0)
    # From here on, each entry is a (set, band) pair.
    set_idx = np.repeat(np.arange(len(sizes)), n_bands)
    band = concat_ranges(first_band, n_bands)
    size, band_max = sizes[set_idx], 2**band - 1
    max_distance = max_hamming_distance(
        size, np.minimum(band_max, max_match_size[set_idx])
    )
    n_parts = np.ceil(
        SPARE_PARTS * (max_hamming_distance(band_max, band_max) + 1) / 2
    ).astype(np.int64)
    part_offsets = lengths_to_offsets(n_parts)

    # Cells are hash ranges, so the sorted shingles are already grouped by cell.
    element_idx = concat_ranges(sets.bounds[set_idx], size)
    hashes = sets.hashes[element_idx]
    cell = (hashes >> 32).astype(np.int64) * np.repeat(
        CELLS_PER_PART * n_parts, size
    ) >> 32
    cell += np.repeat(CELLS_PER_PART * part_offsets[:-1], size)
    cell_offsets = lengths_to_offsets(
        np.bincount(cell, minlength=CELLS_PER_PART * part_offsets[-1])
    )

    def sum_by_subset(values: np.ndarray, dtype) -> np.ndarray:
        cell_sums = segment_sums(values, cell_offsets, dtype).reshape(
            -1, CELLS_PER_PART
        )
        return cell_sums[:, CELL_SUBSETS[:, 0]] + cell_sums[:, CELL_SUBSETS[:, 1]]

    subset_hashes = sum_by_subset(mix64(hashes), np.uint64)
    rare_counts = sum_by_subset(is_rare[element_idx], np.int64)
    entry_idx = offsets_to_segment_ids(len(CELL_SUBSETS) * part_offsets)
    # One difference can invalidate a part's top two signatures; the third requires another.
    cost = np.ones_like(rare_counts)
    np.put_along_axis(
        cost, np.argsort(-rare_counts, axis=1, kind="stable")[:, 1:2], 0, axis=1
    )
    ranking = np.argsort((entry_idx << 32) - rare_counts.ravel(), kind="stable")
    prefix_cost = (
        lengths_to_offsets(cost.ravel()[ranking])[:-1] - 2 * part_offsets[entry_idx]
    )
    selected = ranking[prefix_cost <= max_distance[entry_idx]]

    entry_idx = entry_idx[selected]
    subset_key = (
        (band[entry_idx] << 40) + selected - len(CELL_SUBSETS) * part_offsets[entry_idx]
    )
    signatures = mix64(
        subset_hashes.ravel()[selected] + mix64(subset_key.astype(np.uint64))
    )
    return set_idx[entry_idx], signatures.view(np.int64)


def find_similar_pairs(
    sets: HashSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    Memory use is quadratic in the number of sets, so callers must keep that number bounded.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.diff(sets.bounds)
    overlaps = _intersection_sizes(sets)
    is_similar = denominator * overlaps >= numerator * (
        sizes[:, None] + sizes - overlaps
    )
    return np.nonzero(np.triu(is_similar & (overlaps > 0), 1))


def _intersection_sizes(sets: HashSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid.

    Frequent shingles are counted with a matrix product, and the rest by enumerating pairs.
    """
    n_sets = len(sets.bounds) - 1
    order = np.argsort(sets.hashes)
    postings = offsets_to_segment_ids(sets.bounds)[order]
    offsets = run_offsets(sets.hashes[order])
    doc_freq = np.diff(offsets)
    freq_cutoff = max(2, n_sets // 32)
    overlaps = np.zeros((n_sets, n_sets), np.int64)

    frequent = np.flatnonzero(doc_freq >= freq_cutoff)
    for chunk in slice_by_size(np.full(len(frequent), n_sets), _MAX_MATRIX_CELLS):
        starts = offsets[frequent[chunk]]
        counts = doc_freq[frequent[chunk]]
        incidence = np.zeros((len(starts), n_sets), np.float32)
        incidence[
            offsets_to_segment_ids(lengths_to_offsets(counts)),
            postings[concat_ranges(starts, counts)],
        ] = 1
        overlaps += (incidence.T @ incidence).astype(np.int64)

    infrequent = np.flatnonzero((doc_freq > 1) & (doc_freq < freq_cutoff))
    for chunk in slice_by_size(doc_freq[infrequent] ** 2, _MAX_MATRIX_CELLS):
        starts = offsets[infrequent[chunk]]
        counts = doc_freq[infrequent[chunk]]
        n_pairs = np.repeat(counts, counts)
        left = np.repeat(postings[concat_ranges(starts, counts)], n_pairs)
        right = postings[concat_ranges(np.repeat(starts, counts), n_pairs)]
        overlaps += np.bincount(left * n_sets + right, minlength=n_sets**2).reshape(
            n_sets, -1
        )
    return overlaps
