"""Re-Pair grammar compression of one shard of ids (Larsson and Moffat, DCC 1999).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each round counts all
pairs and replaces many at once; where two overlap, the more frequent one takes priority.
"""

from typing import NamedTuple

import numpy as np

from ebbline.llm.arrays import lengths_to_offsets, run_offsets, run_ranks

# A rule takes as much space as four 16-bit symbols, so it has to save more than that.
MIN_PAIR_COUNT = 5
# Stop once a round shortens the sequence by less than this fraction.
MIN_COMPRESSION_GAIN = 0.03
_TABLE_BITS = 18


class Grammar(NamedTuple):
    """A grammar-compressed sequence of ids.

    Symbol ``s`` is either the id ``terminals[s]`` or the pair ``rules[s - len(terminals)]``.
    ``lengths`` holds the number of ids each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``start:stop``, expanding only the rules that overlap that range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        lefts, rights = np.pad(
            self.rules.astype(np.int64), ((n_terminals, 0), (0, 0))
        ).T.copy()
        offsets = lengths_to_offsets(lengths[self.sequence])
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(f"{start}:{stop} is not within {offsets[-1]} ids")
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last] - start

        decoded = np.empty(stop - start, self.sequence.dtype)
        while len(symbols):
            in_range = (positions >= 0) & (positions < len(decoded))
            if in_range.all():
                decoded[positions] = symbols
            else:
                decoded[positions[in_range]] = symbols[in_range]
                overlaps = (positions < len(decoded)) & (
                    positions + lengths[symbols] > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            nonterminals = np.flatnonzero(symbols >= n_terminals)
            symbols = symbols[nonterminals]
            positions = positions[nonterminals]
            left = lefts[symbols]
            symbols = np.concatenate([left, rights[symbols]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return self.terminals[decoded]


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` into a grammar. Symbols are 16-bit unless terminals fill most of that range."""
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used).astype("<u4")
    symbol_dtype = np.dtype("<u2" if len(terminals) <= 50_000 else "<u4")
    sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype)[ids]
    rules = np.zeros((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), "<u4")

    gain = 1.0
    while gain >= MIN_COMPRESSION_GAIN and len(sequence) > MIN_PAIR_COUNT:
        # Reserve half of the free symbols for the longer phrases of later rounds.
        max_rules = min(
            2**_TABLE_BITS // 4, (256**symbol_dtype.itemsize - len(lengths)) // 2
        )
        compressed, pairs = _replace_pairs(sequence, len(lengths), max_rules)
        gain = 1 - len(compressed) / len(sequence)
        sequence = compressed
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]])
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence)


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one round, returning the compressed sequence and up to ``max_rules`` replaced pairs."""
    width = sequence.itemsize
    keys = np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()
    sorted_keys = np.sort(keys)
    # Drop the first MIN_PAIR_COUNT - 1 occurrences of each key, which filters out rare pairs early.
    recurring = sorted_keys[MIN_PAIR_COUNT - 1 :][
        sorted_keys[MIN_PAIR_COUNT - 1 :] == sorted_keys[: 1 - MIN_PAIR_COUNT]
    ]
    offsets = run_offsets(recurring)
    top_pairs = recurring[
        offsets[np.argsort(-np.diff(offsets), kind="stable")[:max_rules]]
    ][::-1]

    priorities = _positions(keys, top_pairs)
    is_selected = priorities > 0
    is_selected[1:] &= priorities[1:] >= priorities[:-1]
    is_selected[:-1] &= priorities[:-1] >= priorities[1:]
    # Adjacent selected pairs overlap within a run of one repeated symbol, so skip every second one.
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    is_selected[overlaps[run_ranks(overlaps - np.arange(len(overlaps))) % 2 == 0]] = (
        False
    )

    positions = np.flatnonzero(is_selected)
    pair_ids = priorities[positions].astype(np.int64) - 1
    is_rule = np.bincount(pair_ids, minlength=len(top_pairs)) >= MIN_PAIR_COUNT
    is_replaced = is_rule[pair_ids]
    positions = positions[is_replaced]
    output = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    output[positions] = (n_symbols + np.cumsum(is_rule) - 1).astype(sequence.dtype)[
        pair_ids[is_replaced]
    ]
    keep_mask[1:][positions] = False
    return output.compress(keep_mask), top_pairs[is_rule].view(sequence.dtype).reshape(
        -1, 2
    )


def _positions(keys: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each key's 1-based position in ``candidates``, or 0 if it is not found.

    The lookup uses a hash table without probing. When candidates collide, only the last one is
    found and the others are deferred to the next round.
    """
    key_bits = 8 * keys.itemsize
    multiplier = keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - key_bits))

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * multiplier) >> (key_bits - _TABLE_BITS)

    table = np.zeros(2**_TABLE_BITS, np.min_scalar_type(len(candidates)))
    np.maximum.at(
        table,
        hash_to_slots(candidates),
        np.arange(1, len(candidates) + 1, dtype=table.dtype),
    )
    positions = table.take(hash_to_slots(keys))
    positions *= np.insert(candidates, 0, 0).take(positions) == keys
    return positions
