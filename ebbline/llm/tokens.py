"""Encode texts into token ids, without truncation, using the ``tokenizers`` library."""

import codecs
import json
import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbline.llm.arrays import lengths_to_offsets, slice_by_size, concat_ranges
from ebbline.llm.words import iter_batch_chunks, encode_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENCODING_BATCH_BYTES = 2**22
# An encoder clears its segment cache once the cached segments exceed this size.
KNOWN_STRETCH_BYTES = 2**24
_BYTES_PER_CALL = 2**15
_END_MARKER = 0xFF
# Latin and Cyrillic ranges that are classified as letters in every Unicode version.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)
_PUNCTUATION = ".,;:!?"
_OTHER, _WORD, _STOP, _GAP = range(4)
_CHAR_TO_KIND = {
    **dict.fromkeys(string.ascii_letters + string.digits, _WORD),
    **dict.fromkeys(_PUNCTUATION, _STOP),
    **dict.fromkeys(" \n", _GAP),
}
_BYTE_TO_KIND = bytes(_CHAR_TO_KIND.get(chr(byte), _OTHER) for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and EOS token id, in a form that can be sent to executors."""

    definition: str
    end_id: int = 0
    is_byte_level: bool = False

    @classmethod
    def load(cls, name: str, directory: str | None = None, end_id: int = 0) -> Self:
        """Load the tokenizer file ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        definition = Path(
            directory or os.environ[TOKENIZER_DIR_ENV_VAR], name
        ).read_text(encoding="utf-8")
        return cls(definition, end_id, _is_plain_byte_level(json.loads(definition)))


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by EOS.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it. Texts
    are therefore split at those boundaries and each distinct segment is encoded once and cached,
    which is several times faster. Other tokenizers encode each text without splitting.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._end_id = vocabulary.end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = vocabulary.is_byte_level

        token_to_id = self._tokenizer.get_vocab()
        self._id_type = np.dtype(
            "<u2" if max(self._end_id, *token_to_id.values()) < 2**16 else "<u4"
        )
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([bytes([_END_MARKER])], pa.large_binary())
        self._known_ids = np.array([self._end_id], self._id_type)
        self._known_lengths = np.ones(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets.

        Texts must be valid UTF-8. Nulls are treated as empty strings.
        """
        if not self._can_cut:
            id_lists = [
                [*ids, self._end_id]
                for ids in self._ids(texts.fill_null("").to_pylist())
            ]
            ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
            return ids, lengths_to_offsets(np.array(list(map(len, id_lists)), np.int64))
        segments, text_offsets = _split_into_segments(texts)
        cache_indices = self._learn(segments)
        lengths = self._known_lengths[cache_indices]
        ids = self._known_ids[
            concat_ranges(
                lengths_to_offsets(self._known_lengths)[cache_indices], lengths
            )
        ]
        return ids, lengths_to_offsets(lengths)[text_offsets]

    def _ids(self, inputs: list, **options: bool) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [encoding.ids for encoding in encodings]

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, and return the cache index of every segment."""
        if self._known.nbytes > KNOWN_STRETCH_BYTES:
            self._forget()
        # Build the hash table on this batch's segments and probe it with the much larger cache.
        dict_array = segments.dictionary_encode()
        positions = (
            pc.index_in(self._known, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        segment_strings = dict_array.dictionary.view(pa.large_string())
        is_word = np.asarray(
            pc.match_substring_regex(segment_strings, _PLAIN_WORD_PATTERN)
        )

        cached = [self._known]
        ids = [self._known_ids]
        lengths = [self._known_lengths]
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_any),
        ):
            is_new = mask & (cache_indices < 0)
            cache_indices[is_new] = sum(map(len, cached)) + np.arange(is_new.sum())
            cached.append(new_segments := dict_array.dictionary.filter(is_new))
            for chunk in slice_by_size(
                pc.binary_length(new_segments).to_numpy(), _BYTES_PER_CALL
            ):
                chunk_ids, chunk_lengths = encode(new_segments[chunk])
                ids.append(chunk_ids)
                lengths.append(chunk_lengths)
        self._known = pa.concat_arrays(cached)
        self._known_ids, self._known_lengths = np.concatenate(ids), np.concatenate(
            lengths
        )
        return cache_indices[dict_array.indices.to_numpy()]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts, skipping the pre-tokenizer as no split is needed."""
        mapped_text, _ = codecs.charmap_decode(
            b",".join(np.asarray(words)), "strict", _BYTE_TO_UNICODE
        )
        token_lists = list(map(self._tokenizer.model.tokenize, mapped_text.split(",")))
        ids = np.array(
            [token.id for word_tokens in token_lists for token in word_tokens],
            self._id_type,
        )
        return ids, np.fromiter(map(len, token_lists), np.int64)

    def _encode_any(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-segment counts, derived from the tokens' byte lengths."""
        texts = np.asarray(segments.cast(pa.large_string()))
        id_lists = self._ids(list(batched(texts, 128)), is_pretokenized=True)
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        byte_offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy())
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets)
        )


def encode_batches(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    limit: int = ENCODING_BATCH_BYTES,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(batch, token ids, offsets)`` for each chunk of about ``limit`` bytes of ``text``."""
    encoder = None
    for batch in iter_batch_chunks(batches, limit):
        encoder = encoder or Encoder(vocabulary)
        yield batch, *encoder.encode(batch["text"])
    # Python workers are reused, so release this memory before the next task runs.
    encoder = None
    pa.default_memory_pool().release_unused()


def to_binary_array(ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with the raw bytes of ``ids``, split at ``id_offsets``."""
    byte_offsets = pa.array(id_offsets * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(id_offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_supported = all(
        token["content"].isascii()
        and not token["content"].isalpha()
        and not set(token["content"]) & set(_PUNCTUATION + string.whitespace)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(map(model.get, unsupported_options))
        and added_tokens_supported
    )


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and per-text offsets. Each text ends with an end marker."""
    raw, text_offsets = encode_texts(texts)
    data = np.frombuffer(raw, np.uint8).copy()
    data[text_offsets[1:] - 1] = _END_MARKER
    kinds = np.frombuffer(raw.translate(_BYTE_TO_KIND), np.uint8)
    # In UTF-8, all non-ASCII whitespace has lead byte C2 (two bytes) or E1 to E3 (three bytes).
    is_non_space = data > ord(" ")
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (kinds[1:] == _GAP)
    is_boundary[1:-1] |= (kinds[:-1] == _WORD) & (kinds[1:] == _STOP)
    is_boundary[text_offsets] = is_boundary[text_offsets[1:] - 1] = True
    segment_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(segment_offsets) - 1, buffers
    )
    return segments, np.searchsorted(segment_offsets, text_offsets)
