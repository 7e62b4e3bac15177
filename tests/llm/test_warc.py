import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import datasource

from ebbline.llm import queries
from ebbline.llm.warc import list_archived_pages, write_warc
from ebbline.llm.warc_format import encode_record
from ebbline.llm.warc_source import HEADER_COLUMNS, WarcReader, read_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def reference_warc_listing(pages, revisit_min_bytes=0):
    first_id_by_payload, listing = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = first_id != page_id and len(payload) >= revisit_min_bytes
        type_fields = ("revisit", first_id) if is_revisit else ("response", None)
        listing.append((page_id, len(payload), digest, *type_fields))
    return listing


def record(record_type, uri, block):
    return encode_record(
        {"WARC-Type": record_type, "WARC-Target-URI": uri}, block, level=1
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(bench):
    htmls = [*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"] * 2 + [
        prose(1)
    ] * 40
    pages = [
        (100 - n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)
    ]
    # Simulate a header injection attempt.
    pages += [(1, "https://example.com/é \r\nWARC-Type: revisit", "a")]
    pages += [(2, None, "bb"), (2, None, "bb"), (None, "", "bb")]
    pages_df = with_conflicting_columns(bench.table(PAGES_SCHEMA, pages))
    write_warc(pages_df, bench.output, revisit_min_bytes=1, split_bytes=1_000)
    files = list(Path(bench.output).glob("*.warc.gz"))
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
    # Simulate a truncated file left behind by a lost executor.
    Path(bench.output, "000000-lost.warc.gz").write_bytes(files[0].read_bytes()[:50])
    assert_rows_equal(
        list_archived_pages(bench.spark, bench.output), reference_warc_listing(pages, 1)
    )

    reader = WarcReader(f"file://{bench.output}", HEADER_COLUMNS, None)
    n_splits = len(reader.partitions())
    assert reader.pushFilters([datasource.EqualTo(("record_type",), "response")]) == []
    assert len(reader.partitions()) < n_splits > len(files)


def test_filter_pushdown_matches_spark_semantics(bench):
    members = [
        record("warcinfo", None, b"software: test"),
        record("request", "https://example.com/a", b""),
        record("resource", "https://example.org/b", prose(1, 30_000).encode()),
    ]
    decompressed = list(map(gzip.decompress, members))
    input_dir = bench.folder / "foreign"
    input_dir.mkdir()
    (input_dir / "sized.warc.gz").write_bytes(b"".join(members))
    (input_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, decompressed))
    )
    (input_dir / "whole.warc.gz").write_bytes(gzip.compress(b"".join(decompressed)))
    (input_dir / "plain.warc").write_bytes(b"".join(decompressed))

    records_df = read_warc(bench.spark, str(input_dir))
    baseline_df = bench.spark.createDataFrame(records_df.drop("headers").toArrow())
    assert len(set(to_sorted_rows(baseline_df, "record_type", "payload"))) == 3
    for condition in (
        "record_type IN ('warcinfo', 'resource') AND content_length < 100 AND offset = 0",
        "target_uri NOT LIKE '%.org%'",
        "NOT target_uri <=> 'https://example.com/a' AND record_type LIKE 'w%'",
    ):
        pushdown_df = read_warc(bench.spark, str(input_dir), condition).drop("headers")
        assert_rows_equal(pushdown_df, to_sorted_rows(baseline_df.filter(condition)))
    is_request = records_df["record_type"] == "request"
    union_df = records_df.filter(is_request).union(records_df.filter(~is_request))
    assert union_df.count() == records_df.count() == baseline_df.count() == 12


def test_skipped_payloads_are_not_decoded(bench):
    large_record = record("resource", "https://example.com/", prose(1, 30_000).encode())
    # Corrupt the payload well past the record's headers.
    corrupt_record = large_record[:20_000] + bytes(100) + large_record[20_100:]
    path = bench.folder / "broken.warc.gz"
    path.write_bytes(corrupt_record + record("metadata", None, b"fine"))
    metadata_df = read_warc(bench.spark, str(path), "record_type = 'metadata'")
    assert_rows_equal(metadata_df, [[b"fine"]], "payload")
    loaded_df = bench.spark.read.format("warc").load(str(path))
    assert_rows_equal(loaded_df.filter("target_uri IS NULL"), [[b"fine"]], "payload")
    assert read_warc(bench.spark, str(path), payloads=False).count() == 2
    with pytest.raises(Exception, match="decompressing|does not end"):
        read_warc(bench.spark, str(path)).collect()


def test_archived_pages_query_lists_every_page(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    assert_rows_equal(
        queries.archived_pages(spark, str(sample_dir)), reference_warc_listing(pages)
    )
