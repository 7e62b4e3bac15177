"""Text quality signals that distinguish prose from junk in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from ebbline.llm.arrays import mix64, offsets_to_segment_ids, run_offsets, segment_sums
from ebbline.llm.words import tokenize_texts, encode_texts

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "blanks": " \t\r",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
SIGNALS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "top_word",
    "repeated_words",
    "repeated_trigrams",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per full text: log-scaled sizes and byte or word fractions."""
    text_bytes, text_offsets = encode_texts(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    flat_indices = offsets_to_segment_ids(text_offsets) * n_classes + np.frombuffer(
        text_bytes.translate(_BYTE_TO_CLASS), "u1"
    )
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    hashes, _, lengths, word_offsets = tokenize_texts(texts)
    text_indices = offsets_to_segment_ids(word_offsets)
    n_words = np.diff(word_offsets)

    def lead_hashes(distance: int) -> np.ndarray:
        return np.roll(hashes, -distance) * (
            np.arange(len(text_indices)) + distance < word_offsets[text_indices + 1]
        )

    top_word, repeated_words = _count_repeats(hashes, text_indices, len(texts))
    _, repeated_trigrams = _count_repeats(
        mix64(mix64(hashes) + lead_hashes(1)) + lead_hashes(2), text_indices, len(texts)
    )
    masks = [
        lengths <= _SHORT_WORD_BYTES,
        lengths > _LONG_WORD_BYTES,
        hashes == lead_hashes(1),
    ]
    word_counts = [segment_sums(mask, word_offsets, np.int64) for mask in masks]
    word_counts += [top_word, repeated_words, repeated_trigrams]
    return np.column_stack(
        [
            class_counts[:, 1:] / np.diff(text_offsets)[:, None],
            np.log1p(n_words),
            np.log1p(segment_sums(lengths, word_offsets) / np.maximum(n_words, 1)),
            *[counts / np.maximum(n_words, 1) for counts in word_counts],
        ]
    ).astype(np.float32)


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the repeat count of its most frequent hash and the total repeat count."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    offsets = run_offsets(keys)
    run_text_indices = keys[offsets[:-1]] >> 40
    repeat_counts = np.diff(offsets) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_indices, repeat_counts)
    return max_repeats, np.bincount(run_text_indices, repeat_counts, n_texts)
