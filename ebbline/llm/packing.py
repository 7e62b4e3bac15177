"""Pack documents into training sequences using first-fit decreasing within random groups."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, concat_ranges
from ebbline.llm.grouping import split_unique_and_duplicates
from ebbline.llm.tokens import Vocabulary, encode_batches, to_binary_array
from ebbline.llm.words import configure_arrow_batch_size

SEQUENCES_PER_GROUP = 2**32
# Documents with more pieces, or rows with more duplicates, than this are spread over several tasks.
PIECES_PER_CHUNK = 256
REPEATS_PER_CHUNK = 256


class Piece(NamedTuple):
    """A slice of ``length`` token ids from the item at index ``item``, starting at ``skip``."""

    item: int
    skip: int
    length: int


class TournamentTree:
    """Tracks the free space of each bin. Each inner node stores the maximum in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(0, n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> int:
        """Allocate ``length`` in the first bin with enough free space and return its index."""
        free_space, node = self._room, 1
        if free_space[node] < length:
            raise ValueError(f"no bin has room for {length}")
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < length)
        bin_index = node - self._first_leaf
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_index


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Place each item in the first bin that fits, longest first, breaking ties by input order."""
    tree = TournamentTree(len(lengths), capacity)
    bins = [[] for _ in lengths]
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bins[tree.place(lengths[item])].append(Piece(item, 0, lengths[item]))
    return [pieces for pieces in bins if pieces]


def fill_bin_gaps(
    bins: list[list[Piece]], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Split the emptiest bins across the largest remaining gaps, as needed for ``max_padding``."""

    def total_length(pieces: list[Piece]) -> int:
        return sum(piece.length for piece in pieces)

    min_bins = sum(map(total_length, bins)) / capacity
    n_bins = max(math.ceil(min_bins), math.floor(min_bins / (1 - max_padding)))
    sorted_bins = sorted(map(list, bins), key=total_length, reverse=True)
    output_bins = sorted_bins[:n_bins]
    unplaced = [piece for pieces in sorted_bins[n_bins:] for piece in pieces]
    for pieces in reversed(output_bins):
        gap = capacity - total_length(pieces)
        while gap and unplaced:
            item, offset, length = unplaced.pop()
            if length > gap:
                unplaced.append(Piece(item, offset + gap, length - gap))
            pieces.append(Piece(item, offset, min(gap, length)))
            gap -= pieces[-1].length
    return output_bins


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    group_size: int = 4096,
    max_padding: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each ``text`` in full and pack it into sequences of at most ``capacity`` tokens.

    Documents are split at multiples of the capacity and assigned by a seeded hash to groups of at
    most roughly ``group_size`` pieces. Each group is packed with first-fit decreasing. Pieces are
    split further only if a group's padding fraction would otherwise exceed ``max_padding``.

    Returns one row per piece: ``doc_id``, ``repeat_no``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` (unsigned 32-bit,
    little-endian). The result does not depend on the input's order or partitioning.

    Null text is treated as empty and encodes to just the end token. A null ``doc_id`` is passed
    through. Duplicate rows are all packed and numbered by ``repeat_no``. Other columns are ignored,
    and empty input yields an empty result.
    """
    if min(capacity, group_size) < 1 or not 0 <= max_padding < 1:
        raise ValueError("the sizes must be positive and the padding share below 1")
    configure_arrow_batch_size(documents.sparkSession)
    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    max_pieces = texts.agg(
        F.sum(F.floor(F.octet_length("text") / capacity) + 1)
    ).first()[0]
    n_groups = math.ceil((max_pieces or 1) / group_size)

    pieces = _split_into_pieces(_count_repeats(texts), vocabulary, capacity)
    pieces = pieces.withColumn(
        "repeat_no", F.explode(F.sequence("first_repeat", "last_repeat"))
    )
    chunk_index = F.floor(F.col("start") / (capacity * PIECES_PER_CHUNK))
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "digest", "repeat_no", chunk_index)
    pieces = pieces.withColumn("draw", shuffle_key).drop(
        "digest", "first_repeat", "last_repeat"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("start", "ascending")])
        bins = first_fit_decreasing(group["length"].to_pylist(), capacity)
        return _bins_to_table(group, fill_bin_gaps(bins, capacity, max_padding))

    return (
        pieces.withColumn("group", F.pmod("draw", F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group,
            "doc_id bigint, repeat_no bigint, start bigint, length bigint, doc_tokens bigint, "
            "sequence_id bigint, offset bigint, ids binary",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine ``pack_documents`` output into one row per sequence with ``piece_lengths`` and ``ids``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("all"), F.sum("length").alias("n")
    )
    ids = F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n") == 1, F.col("n")).otherwise(capacity)
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    piece_lengths = F.col("all.length").alias("piece_lengths")
    return sequences.select("sequence_id", piece_lengths, padded_ids.alias("ids"))


def _count_repeats(texts: DataFrame) -> DataFrame:
    """Collapse duplicate rows into ranges of repeat numbers. Only rows sharing an id are shuffled."""
    unique_df, duplicates_df = split_unique_and_duplicates(texts, "doc_id")
    first_repeat = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(REPEATS_PER_CHUNK))
    )
    last_repeat = F.least("count", F.col("first_repeat") + REPEATS_PER_CHUNK) - 1
    duplicate_ranges = (
        duplicates_df.groupBy("doc_id", "text")
        .count()
        .withColumn("first_repeat", first_repeat)
    )
    duplicate_ranges = duplicate_ranges.withColumn("last_repeat", last_repeat).drop(
        "count"
    )
    unique_ranges = unique_df.withColumns(
        {"first_repeat": F.lit(0), "last_repeat": F.lit(0)}
    )
    return duplicate_ranges.repartition("doc_id", "text", "first_repeat").unionByName(
        unique_ranges
    )


def _split_into_pieces(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Split documents into full pieces and a remainder. ``ids`` uses the vocabulary's id width."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, doc_offsets in encode_batches(batches, vocabulary):
            doc_tokens = np.diff(doc_offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
            starts = capacity * concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + starts, doc_offsets[-1]
            )
            digests = pa.array(
                map(xxhash.xxh3_64_digest, np.split(ids, doc_offsets[1:-1]))
            )
            passthrough = {
                name: batch[name].take(doc_indices)
                for name in batch.column_names
                if name != "text"
            }
            yield pa.record_batch(
                {
                    **passthrough,
                    "digest": digests.take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, first_repeat bigint, last_repeat bigint, digest binary, start bigint, "
        "length bigint, doc_tokens bigint, ids binary",
    )


def _bins_to_table(group: pa.Table, bins: list[list[Piece]]) -> pa.Table:
    """Convert one group's bins to a table with one row per piece."""
    items, starts, lengths = np.array(
        [piece for pieces in bins for piece in pieces]
    ).T.copy()
    bin_offsets = lengths_to_offsets(list(map(len, bins)))
    piece_offsets = lengths_to_offsets(lengths)
    bin_indices = offsets_to_segment_ids(bin_offsets)
    item_offsets = lengths_to_offsets(group["length"].to_numpy())
    id_bytes = b"".join(group["ids"].to_pylist())
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // item_offsets[-1]}")
    packed_ids = ids[concat_ranges(item_offsets[items] + starts, lengths)].astype("<u4")
    return pa.table(
        {
            "doc_id": group["doc_id"].take(items),
            "repeat_no": group["repeat_no"].take(items),
            "start": group["start"].to_numpy()[items] + starts,
            "length": lengths,
            "doc_tokens": group["doc_tokens"].take(items),
            "sequence_id": group["group"][0].as_py() * SEQUENCES_PER_GROUP
            + bin_indices,
            "offset": piece_offsets[:-1] - piece_offsets[bin_offsets[bin_indices]],
            "ids": to_binary_array(packed_ids, piece_offsets),
        }
    )
