"""Vectorized tokenization of text batches into hashed words."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from ebbline.llm.arrays import lengths_to_offsets, mix64, slice_by_size

CHUNK_BYTES = 2**20
# Just under the 4 MB encoded at a time, so a batch does not leave a small trailing chunk.
BATCH_BYTES = 2**22 - 2**18
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 48


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class TokenizedTexts(NamedTuple):
    """Flat per-word arrays for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    The JVM and Python each buffer several copies of a batch off-heap, and text data fills batches
    to the limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``limit`` bytes, to bound task memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks holding about ``limit`` bytes of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], limit):
            yield batch[row_slice]


def map_chunks(
    function: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply ``function`` chunk by chunk and concatenate the results, one per text."""
    results = [function(texts[row_slice]) for row_slice in iter_chunk_slices(texts)]
    return np.concatenate(results) if results else function(texts)


def encode_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of newline-terminated texts and their offsets. Nulls become empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return b"\n".join([*encoded, b""]), lengths_to_offsets(lengths + 1)


def tokenize_texts(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    """Return each word's 64-bit hash, first eight bytes and byte length, with A-Z lower-cased."""
    raw, text_offsets = encode_texts(texts)
    normalized = raw.translate(translation_table) + b" " * 8
    is_word_byte = np.frombuffer(b" " + normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(raw), "<u8", normalized, strides=(1,))

    def read_uint64(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        return uint64_windows[offsets] << unused_bits >> unused_bits

    prefixes = read_uint64(starts, lengths)
    hashes = mix64(mix64(prefixes) + lengths.astype(np.uint64))
    long_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[long_words] = mix64(
            hashes[long_words]
            ^ read_uint64(starts[long_words] + offset, lengths[long_words] - offset)
        )
        long_words = long_words[lengths[long_words] > offset + 8]
    for i in long_words:
        hashes[i] = xxhash.xxh3_64_intdigest(
            normalized[starts[i] : starts[i] + lengths[i]]
        )
    return TokenizedTexts(
        hashes, prefixes, lengths, np.searchsorted(starts, text_offsets)
    )
