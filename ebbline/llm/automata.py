"""Probabilistic automata for string formats, inferred by ALERGIA (Carrasco and Oncina, 1994)."""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Self

import numpy as np

from ebbline.llm.arrays import lengths_to_offsets

# Character classes that formats tend to use interchangeably. The last is the end-of-string marker.
END_SYMBOL = "\n"
_SYMBOL_GROUPS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
    END_SYMBOL,
)
SYMBOLS = "".join(_SYMBOL_GROUPS)
_SYMBOL_TO_GROUP = {symbol: group for group in _SYMBOL_GROUPS for symbol in group}
_BYTE_TO_CODE = bytes(SYMBOLS.find(chr(byte)) % len(SYMBOLS) for byte in range(256))
# A state that has emitted this many distinct characters of a group generalizes to the whole group.
_VARIETY = 3
# Values up to this length are scored in one vectorized batch; longer ones are scored individually.
_SHORT_LENGTH = 256


@dataclass(frozen=True)
class Automaton:
    """A deterministic probabilistic automaton with start state 0.

    ``targets[state, symbol]`` is the next state and ``bits[state, symbol]`` the transition cost.
    """

    targets: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_bigrams(cls, counts: np.ndarray) -> Self:
        """Build a bigram model (state = previous symbol) from summed ``count_bigrams`` output.

        The smoothing prior favours runs of digits, lower-case letters or upper-case letters.
        """
        char_classes = np.array(
            [symbol.isdigit() + 2 * symbol.islower() for symbol in SYMBOLS]
        )
        same_class = np.roll(char_classes, 1)[:, None] == char_classes
        smoothed = counts + np.where(same_class, 1.0, 0.05)
        smoothed[0] += 1
        targets = np.tile(
            np.arange(1, len(SYMBOLS) + 1) % len(SYMBOLS), (len(SYMBOLS), 1)
        )
        return cls(targets, -np.log2(smoothed / smoothed.sum(axis=1, keepdims=True)))

    def surprise(self, values: Sequence[str]) -> np.ndarray:
        """Return each value's negative log-likelihood in bits (infinite for zero probability)."""
        codes = _encode(values)
        offsets = lengths_to_offsets([len(value) + 1 for value in values])
        total_bits = np.zeros(len(values))
        is_short = np.diff(offsets) <= _SHORT_LENGTH
        for i in np.flatnonzero(~is_short):
            total_bits[i] = self._walk(codes[offsets[i] : offsets[i + 1]])
        active = np.flatnonzero(is_short)
        positions = offsets[active]
        states = np.zeros_like(active)
        while len(active):
            symbols = codes[positions]
            total_bits[active] += self.bits[states, symbols]
            still_active = (positions + 1 < offsets[active + 1]) & np.isfinite(
                total_bits[active]
            )
            states = self.targets[states, symbols][still_active]
            active = active[still_active]
            positions = positions[still_active] + 1
        return total_bits

    def _walk(self, codes: np.ndarray) -> float:
        targets = self.targets.tolist()
        states = accumulate(
            codes[:-1].tolist(), lambda prev, code: targets[prev][code], initial=0
        )
        return self.bits[np.fromiter(states, np.int64), codes].sum()


def count_bigrams(values: Sequence[str]) -> np.ndarray:
    """Count how often each symbol starts a string (row 0) or follows each symbol (other rows)."""
    codes, n_symbols = _encode(values), len(SYMBOLS)
    states = (np.roll(codes, 1) + 1) % n_symbols
    return np.bincount(states * n_symbols + codes, minlength=n_symbols**2).reshape(
        n_symbols, -1
    )


def _encode(values: Sequence[str]) -> np.ndarray:
    terminated = END_SYMBOL.join([*values, ""]).encode("ascii")
    return np.frombuffer(terminated.translate(_BYTE_TO_CODE), np.uint8).astype(np.int64)


@dataclass(eq=False, slots=True)
class _State:
    n_visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(values: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build the prefix tree of ``values`` and merge statistically compatible states.

    Uses red-blue state merging, taking the most visited blue state (a non-red child of a red
    state) first. Among the red states that pass a Hoeffding test at ``significance``, it is merged
    into the one that gives its suffixes the highest likelihood. If none passes, it becomes red.
    """
    red_states = {_build_prefix_tree(values): 0}
    while blue_edges := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol, blue = max(blue_edges, key=lambda edge: edge[2].n_visits)
        compatible = [
            red for red in red_states if _are_compatible(red, blue, significance)
        ]
        if compatible:
            counts = _count_subtree_symbols(blue)
            parent.children[symbol] = max(
                compatible, key=lambda red: _log_likelihood(red, counts)
            )
            _merge_subtree(parent.children[symbol], blue)
        else:
            red_states[blue] = len(red_states)
    return _to_automaton(red_states)


def _build_prefix_tree(values: Iterable[str]) -> _State:
    root = _State()
    for value in sorted(values):
        state = root
        for symbol in value + END_SYMBOL:
            state.n_visits += 1
            state.counts[symbol] += 1
            if symbol != END_SYMBOL:
                state = state.children.setdefault(symbol, _State())
    return root


def _are_compatible(red: _State, blue: _State, significance: float) -> bool:
    """Check recursively that no symbol or group frequency differs significantly between states."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red, blue)]
    while stack:
        left, right = stack.pop()
        hoeffding_bound = scale * (left.n_visits**-0.5 + right.n_visits**-0.5)
        if hoeffding_bound >= 1:
            continue
        differences = Counter()
        for state, sign in ((left, 1), (right, -1)):
            for symbol, count in state.counts.items():
                for event in {symbol, _SYMBOL_TO_GROUP[symbol]}:
                    differences[event] += sign * count / state.n_visits
        if max(map(abs, differences.values())) > hoeffding_bound:
            return False
        shared_symbols = left.children.keys() & right.children.keys()
        stack += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _count_subtree_symbols(root: _State) -> Counter:
    counts, stack = Counter(), [root]
    while stack:
        state = stack.pop()
        counts.update(state.counts)
        stack += state.children.values()
    return counts


def _log_likelihood(state: _State, counts: Counter) -> float:
    """Return the log-likelihood of ``counts`` under the state's smoothed emission distribution."""
    return sum(
        count * math.log(state.counts[symbol] / state.n_visits + 0.01 / len(SYMBOLS))
        for symbol, count in counts.items()
    )


def _merge_subtree(target: _State, source: _State) -> None:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        target.n_visits += source.n_visits
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def _to_automaton(state_ids: dict[_State, int]) -> Automaton:
    targets = np.zeros((len(state_ids), len(SYMBOLS)), np.int64)
    counts = np.zeros(targets.shape)
    for state, state_id in state_ids.items():
        for code, symbol in enumerate(SYMBOLS):
            seen = [
                other for other in _SYMBOL_TO_GROUP[symbol] if other in state.counts
            ]
            if symbol in seen or len(seen) >= _VARIETY:
                representative = (
                    symbol if symbol in seen else max(seen, key=state.counts.get)
                )
                counts[state_id, code] = state.counts[symbol] or 0.5
                targets[state_id, code] = state_ids.get(
                    state.children.get(representative), 0
                )
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    bits = -np.log2(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)
    return Automaton(targets, bits)
