"""Archive web pages as WARC files with payload deduplication."""

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.storage import (
    TempWorkspace,
    attempt_file_name,
    create_output_folder,
    resolve_filesystem,
    store,
)
from ebbline.llm.warc_format import encode_record
from ebbline.llm.warc_source import SPLITS_FOLDER, read_warc
from ebbline.operators.joins import broadcast_if_small

PAGE_ID_HEADER = "Page-ID"
# The WARC 1.1 profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in upper-case base32, the encoding used in WARC files."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    letters = string.ascii_uppercase
    return F.translate(
        F.array_join(digits, ""), string.digits + letters[:22], letters + "234567"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
    split_bytes: int = 2**25,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the row with the lowest id becomes
    the response record and the rest become revisits. This groups by digest, never by payload. Each
    task writes one ``.warc.gz`` file and lists its splits of about ``split_bytes`` in a manifest
    that Spark commits, so readers run in parallel and never see files from failed task attempts.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and whitespace in a
    URL is percent-encoded. A null id sorts last and omits the id header. Identical rows produce
    identical records. Other columns are ignored, and an empty input produces no archives.
    """
    folder = create_output_folder(path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(
        F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit("about:blank")
    )
    rows = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    rows = rows.withColumn("content", F.sha2("payload", 256)).withColumn(
        "record", _record_uuid()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_record(row, date, level)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        return _write_file(records, folder, split_bytes)

    with TempWorkspace(pages.sparkSession, "warc") as workspace:
        sort_key = F.struct(F.isnull("page_id"), "page_id", "record")
        duplicates = workspace.store(
            rows.filter(F.octet_length("payload") >= revisit_min_bytes)
            .groupBy("content")
            .agg(F.min(sort_key)["record"].alias("response"), F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        records = rows.join(broadcast_if_small(duplicates), "content", "left")
        records = records.withColumn("digest", sha1_base32(F.col("payload")))
        manifest_schema = (
            "file string, start bigint, end bigint, record_types array<string>"
        )
        records.mapInArrow(write_partition, manifest_schema).write.parquet(
            f"{folder}/{SPLITS_FOLDER}"
        )


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    for each response or revisit. ``refers_to`` is the page id of the response a revisit references.

    Size and digest are computed from the stored payload; revisits use the referenced response's.
    Both are null for a revisit whose response is not in these archives.
    """

    def read_records(record_type: str, payloads: bool) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        rows = read_warc(spark, path, type_filter, [PAGE_ID_HEADER], payloads)
        return rows.withColumn("page_id", F.col("page_id").try_cast("bigint"))

    responses = read_records("response", payloads=True).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
    )
    responses = store(responses, "warc-responses")
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = read_records("revisit", payloads=False)
    revisits = revisits.select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")
    )
    resolved = revisits.join(targets, "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _record_uuid() -> Column:
    """Return a name-based UUID derived from the row, so it is stable across task retries."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def _encode_record(row: dict, date: str, level: int) -> tuple[str, bytes]:
    """Encode a row as a WARC record and return its record type and bytes."""
    is_revisit = row["response"] not in (None, row["record"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{row['record']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<urn:uuid:{row['response']}>" if is_revisit else None,
        PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + (
        b"" if is_revisit else row["payload"]
    )
    return headers["WARC-Type"], encode_record(headers, block, level)


def _write_file(
    records: Iterator[tuple[str, bytes]], folder: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's records to one file and yield the manifest entries for its splits."""
    first_record = next(records, None)
    file_name = attempt_file_name(".warc.gz")
    if first_record is None:
        return
    filesystem, fs_path = resolve_filesystem(f"{folder}/{file_name}")
    splits, offset = [], 0
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as stream:
        for record_type, record_bytes in chain([first_record], records):
            if not splits or offset - splits[-1]["start"] >= split_bytes:
                splits.append(
                    {
                        "file": file_name,
                        "start": offset,
                        "end": 0,
                        "record_types": set(),
                    }
                )
            stream.write(record_bytes)
            splits[-1]["end"] = offset = offset + len(record_bytes)
            splits[-1]["record_types"].add(record_type)
    yield pa.RecordBatch.from_pylist(splits)
