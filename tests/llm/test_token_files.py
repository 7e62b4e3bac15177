from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import queries
from ebbline.llm.grammar import compress
from ebbline.llm.token_files import (
    Shard,
    read_documents,
    read_index,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    serialize_ids,
    compute_id_checksum,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_rows

REPEATED_TOKENS_STRATEGY = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5), st.integers(1, 40)
)


@settings(deadline=None, max_examples=300)
@given(st.lists(REPEATED_TOKENS_STRATEGY), st.data())
def test_any_range_decodes_to_original_token_ids(phrases, data):
    ids = np.array(
        [token_id for phrase, n_repeats in phrases for token_id in phrase * n_repeats],
        np.uint32,
    )
    grammar = compress(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(grammar.decode(0, len(ids)), ids)
    assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


def test_repeats_compress_to_nested_rules_with_correct_lengths():
    grammar = compress(np.tile(np.arange(10, 26), 1_000))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 100
    lengths = [1] * len(grammar.terminals)
    for left, right in grammar.rules:
        lengths.append(lengths[left] + lengths[right])
    assert list(grammar.lengths) == lengths[len(grammar.terminals) :]
    with pytest.raises(IndexError):
        grammar.decode(0, 16_001)


def test_shard_round_trips_large_alphabet_and_detects_corruption():
    ids = np.concatenate([np.arange(70_000), np.tile([69_999, 5, 66_000], 5_000)])
    serialized = Shard(pa.array([1]), np.array([0, len(ids)]), compress(ids)).to_bytes()
    grammar = Shard.from_bytes(serialized).grammar
    assert len(grammar.rules) and np.array_equal(grammar.decode(0, len(ids)), ids)
    # Simulate corruption by overwriting one byte.
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(serialized[:200] + b"\xff" + serialized[201:])


def test_token_files_round_trip_documents_and_token_ranges(bench, vocabulary, encode):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(200))]
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *zip(range(0, 10_000, 3), texts),
    ]
    documents = with_conflicting_columns(bench.table(TEXT_SCHEMA, rows[::-1]))
    write_token_files(documents, bench.output, vocabulary, shard_text_bytes=4_000)
    # Simulate a partial file left behind by a lost executor.
    Path(bench.output, "000000-lost.shards").write_bytes(b"half a shard")

    index_df = read_index(bench.spark, bench.output)
    assert index_df.count() > index_df.select("file").distinct().count() > 1
    ids = [encode(text) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, serialize_ids(token_ids))
        for row, start, token_ids in zip(rows, starts, ids)
    ]
    assert_rows_equal(read_documents(bench.spark, bench.output), expected)
    expected_in_range = [row for row in expected[1:] if -7 <= row[0] <= 100]
    assert_rows_equal(
        read_documents(bench.spark, bench.output, (-7, 100)), expected_in_range
    )
    chunks = sorted(
        to_sorted_rows(read_token_range(bench.spark, bench.output, 20_001, 45_678))
    )
    assert chunks[0][0] == 20_001
    assert b"".join(chunk for _, chunk in chunks) == serialize_ids(
        sum(ids, [])[20_001:45_678]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents, bench.output, vocabulary)


def test_query_returns_offset_length_and_checksum_per_document(
    spark, sample_dir, encode
):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ids_by_doc = {row["doc_id"]: encode(row["text"]) for row in rows}
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (n, start, len(ids_by_doc[n]), compute_id_checksum(ids_by_doc[n]))
        for n, start in zip(ids_by_doc, starts)
    ]
    assert_rows_equal(queries.stored_tokens(spark, str(sample_dir)), expected)
