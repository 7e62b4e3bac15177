"""Binary token files made of Re-Pair compressed shards, with random access to any token range.

An output directory contains ``*.shards`` files and a Parquet table, ``index``, with one row per
shard. Spark commits the index, so files from failed task attempts are never read. A shard consists
of ``MAGIC``, the symbol width and section sizes as 64-bit integers, the sections, and a CRC-32 of
all preceding bytes. The sections are the document ids, their validity flags, the document offsets,
and the four arrays of a ``Grammar``. All values are little-endian.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.llm.arrays import lengths_to_offsets
from ebbline.llm.grammar import Grammar, compress
from ebbline.llm.storage import (
    TempWorkspace,
    attempt_file_name,
    create_output_folder,
    resolve_filesystem,
    qualify_path,
)
from ebbline.llm.tokens import (
    ENCODING_BATCH_BYTES,
    Vocabulary,
    encode_batches,
    to_binary_array,
)
from ebbline.llm.words import configure_arrow_batch_size

MAGIC = b"REPAIR\x00\x01"
TEXT_BYTES_PER_FILE = 2**26
SHARDS_PER_READING_TASK = 16
# Past this cap, each task processes more shards, but still holds only one in memory at a time.
MAX_TASKS = 2**16
_HEADER_FORMAT = "<8s8Q"
_SHARD_METADATA_SCHEMA = (
    "part bigint, file string, offset bigint, n_bytes bigint, n_documents bigint, "
    "n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
)


class Shard(NamedTuple):
    """A block of consecutive documents. Document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its on-disk format."""
        doc_ids = self.doc_ids.fill_null(0)
        has_id = self.doc_ids.is_valid().cast(pa.uint8())
        arrays = (doc_ids.to_numpy(), has_id.to_numpy(), self.bounds, *self.grammar)
        sections = [array.tobytes() for array in arrays]
        header = struct.pack(
            _HEADER_FORMAT, MAGIC, self.grammar.sequence.itemsize, *map(len, sections)
        )
        content = b"".join([header, *sections])
        return content + zlib.crc32(content).to_bytes(4, "little")

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of ``to_bytes``. Raise ``ValueError`` if it is corrupt."""
        content = memoryview(data)[:-4]
        checksum = int.from_bytes(data[-4:], "little")
        if not data.startswith(MAGIC) or zlib.crc32(content) != checksum:
            raise ValueError("the token shard is damaged")
        _, width, *sizes = struct.unpack_from(_HEADER_FORMAT, content)
        dtypes = ["<i8", "?", "<i8", "<u4", f"(2,)<u{width}", "<u4", f"<u{width}"]
        section_offsets = struct.calcsize(_HEADER_FORMAT) + lengths_to_offsets(sizes)
        sections = [
            content[start:end]
            for start, end in zip(section_offsets, section_offsets[1:])
        ]
        doc_ids, has_id, doc_offsets, *grammar = map(np.frombuffer, sections, dtypes)
        return cls(pa.array(doc_ids, mask=~has_id), doc_offsets, Grammar(*grammar))


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int = ENCODING_BATCH_BYTES,
) -> None:
    """Tokenize each ``text`` in full and write the ids to a new directory, sorted by ``doc_id``.

    Each shard holds whole documents totaling about ``shard_text_bytes`` of text. Every row is
    written: null text is treated as empty and yields only the EOS token, null ids sort first, and
    duplicate ids are ordered by a hash of their text. Other columns are ignored. Empty input
    produces an empty index.
    """
    spark = documents.sparkSession
    output_dir = create_output_folder(path)
    configure_arrow_batch_size(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, vocabulary, shard_text_bytes)
        shards = (
            Shard(batch["doc_id"], offsets, compress(ids))
            for batch, ids, offsets in encoded
        )
        return _write_file(shards, output_dir)

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    n_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / shard_text_bytes)
    )
    n_files = min(max(parallelism, math.ceil(n_bytes / TEXT_BYTES_PER_FILE)), MAX_TASKS)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        texts.repartitionByRange(n_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", F.make_valid_utf8("text"))
    )
    with TempWorkspace(spark, "token-files") as workspace:
        metadata_df = workspace.store(
            sorted_df.mapInArrow(write_partition, _SHARD_METADATA_SCHEMA)
        )
        _with_start_offsets(metadata_df).write.parquet(f"{output_dir}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: each shard's location, document range and global token offset ``start``."""
    return spark.read.parquet(f"{qualify_path(path)}/index")


def read_documents(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` and ``ids`` (little-endian uint32).

    ``start`` is the document's global token offset. If an inclusive ``doc_id_range`` is given, only
    the overlapping shards are fetched and only the documents in that range are decoded.
    """
    input_dir = qualify_path(path)
    index = read_index(spark, path)
    if doc_id_range:
        index = index.filter(F.col("last_doc_id") >= doc_id_range[0])
        index = index.filter(F.col("first_doc_id") <= doc_id_range[1])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, shard in _read_shards(batches, input_dir):
            lo, hi = 0, len(shard.doc_ids)
            if doc_id_range:
                non_null_ids = shard.doc_ids.drop_null().to_numpy()
                n_null = shard.doc_ids.null_count
                lo = n_null + np.searchsorted(non_null_ids, doc_id_range[0])
                hi = n_null + np.searchsorted(non_null_ids, doc_id_range[1], "right")
            if lo < hi:
                offsets = shard.bounds[lo : hi + 1]
                ids = to_binary_array(
                    shard.grammar.decode(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                columns = {
                    "doc_id": shard.doc_ids[lo:hi],
                    "start": shard_start + offsets[:-1],
                }
                yield pa.record_batch({**columns, "ids": ids})

    return _repartition_index(index).mapInArrow(
        decode_partition, "doc_id bigint, start bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``start:stop`` as one row of ``start`` and ``ids`` per shard."""
    input_dir = qualify_path(path)
    shard_end = F.col("start") + F.col("n_tokens")
    overlaps_range = F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, shard in _read_shards(batches, input_dir):
            ids = shard.grammar.decode(
                max(start - shard_start, 0), min(stop - shard_start, shard.bounds[-1])
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
            )

    index = read_index(spark, path).filter(overlaps_range)
    return _repartition_index(index).mapInArrow(
        decode_partition, "start bigint, ids binary"
    )


def _write_file(shards: Iterator[Shard], output_dir: str) -> Iterator[pa.RecordBatch]:
    """Write a task's shards to a single file and yield a metadata row for each."""
    shard = next(shards, None)
    file_name = attempt_file_name(".shards")
    if shard is None:
        return
    filesystem, fs_path = resolve_filesystem(f"{output_dir}/{file_name}")
    with filesystem.open_output_stream(fs_path) as stream:
        while shard is not None:
            data, non_null_ids = (
                shard.to_bytes(),
                shard.doc_ids.drop_null().to_pylist() or [None],
            )
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "file": [file_name],
                    "offset": [stream.tell()],
                    "n_bytes": [len(data)],
                    "n_documents": [len(shard.doc_ids)],
                    "n_tokens": shard.bounds[-1:],
                    "first_doc_id": pa.array(non_null_ids[:1], pa.int64()),
                    "last_doc_id": pa.array(non_null_ids[-1:], pa.int64()),
                }
            )
            stream.write(data)
            shard = next(shards, None)


def _with_start_offsets(metadata_df: DataFrame) -> DataFrame:
    """Add each shard's global token offset, using prefix sums across files and within each file."""

    def exclusive_prefix_sum(window):
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("n_tokens").over(running_window) - F.col("n_tokens")

    file_totals = metadata_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    file_starts = file_totals.select(
        "part", exclusive_prefix_sum(Window.orderBy("part")).alias("start")
    )
    start = F.col("start") + exclusive_prefix_sum(
        Window.partitionBy("part").orderBy("offset")
    )
    return metadata_df.join(file_starts, "part").withColumn("start", start).drop("part")


def _repartition_index(index: DataFrame) -> DataFrame:
    n_shards = index.count()
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(1, min(n_cores, n_shards), n_shards // SHARDS_PER_READING_TASK), MAX_TASKS
    )
    return index.repartitionByRange(n_tasks, "start").sortWithinPartitions("start")


def _read_shards(
    batches: Iterable[pa.RecordBatch], input_dir: str
) -> Iterator[tuple[int, Shard]]:
    """Yield the global token offset and deserialized shard for each index row."""
    filesystem, fs_dir = resolve_filesystem(input_dir)
    for batch in batches:
        for entry in batch.to_pylist():
            with filesystem.open_input_file(f"{fs_dir}/{entry['file']}") as file:
                data = file.read_at(entry["n_bytes"], entry["offset"])
            yield entry["start"], Shard.from_bytes(data)
