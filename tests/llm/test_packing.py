from collections import Counter
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from ebbline.llm import queries
from ebbline.llm.packing import (
    assemble_sequences,
    fill_bin_gaps,
    first_fit_decreasing,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    group_rows_by,
    serialize_ids,
    compute_id_checksum,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_rows

LENGTHS_STRATEGY = st.lists(st.integers(1, 20), max_size=60)


def check_contiguous_length(pieces, offset_field):
    sorted_pieces = sorted(pieces, key=lambda piece: piece[offset_field])
    *starts, total = accumulate((piece["length"] for piece in sorted_pieces), initial=0)
    assert [piece[offset_field] for piece in sorted_pieces] == starts
    return total


def get_sequence_lengths(pieces):
    sequences = group_rows_by(pieces, lambda piece: piece["sequence_id"])
    return [
        check_contiguous_length(sequence, "offset") for sequence in sequences.values()
    ]


@given(LENGTHS_STRATEGY)
def test_tournament_tree_matches_naive_first_fit(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        if all(sum(bin_) + length > 20 for bin_ in bins):
            bins.append([])
        next(bin_ for bin_ in bins if sum(bin_) + length <= 20).append(length)
    assert [
        [piece.length for piece in bin_] for bin_ in first_fit_decreasing(lengths, 20)
    ] == bins


@given(LENGTHS_STRATEGY)
def test_filling_gaps_preserves_tokens_and_splits_only_above_max_padding(lengths):
    initial_bins = first_fit_decreasing(lengths, 20)
    assert sorted(fill_bin_gaps(initial_bins, 20, max_padding=0.99)) == sorted(
        initial_bins
    )
    bins = fill_bin_gaps(initial_bins, 20, max_padding=0)
    assert len(bins) == -(-sum(lengths) // 20)
    assert all(sum(piece.length for piece in bin_) <= 20 for bin_ in bins)
    pieces_by_item = group_rows_by(
        (piece._asdict() for bin_ in bins for piece in bin_),
        lambda piece: piece["item"],
    )
    assert [
        check_contiguous_length(pieces_by_item[item], "skip")
        for item in range(len(lengths))
    ] == lengths


def test_packing_is_lossless_and_independent_of_partitioning(bench, vocabulary, encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(n, prose(n, n)) for n in range(20, 120)]]
    rows += [(3, "one")] * 600 + [(3, "another"), (None, "no id"), (None, "no id")]
    documents = with_conflicting_columns(bench.table(TEXT_SCHEMA, rows))
    packed = pack_documents(
        documents, vocabulary, capacity=64, group_size=400
    ).toArrow()
    pieces = packed.to_pylist()
    assert max(get_sequence_lengths(pieces)) == 64
    assert (
        len({piece["sequence_id"] >> 32 for piece in pieces if piece["doc_id"] == 3})
        > 3
    )

    reconstructed = Counter()
    pieces_by_copy = group_rows_by(
        pieces, lambda piece: (piece["doc_id"], piece["repeat_no"])
    )
    for (doc_id, _), doc_pieces in pieces_by_copy.items():
        ids = [
            piece["ids"]
            for piece in sorted(doc_pieces, key=lambda piece: piece["start"])
        ]
        reconstructed[doc_id, b"".join(ids)] += 1
    expected = Counter((doc_id, serialize_ids(encode(text))) for doc_id, text in rows)
    # The first copies of both texts with doc_id 3 share a repeat_no, so the grouping merges them.
    assert expected - reconstructed == {
        (3, serialize_ids(encode(text))): 1 for text in ("one", "another")
    }
    assert sum(get_sequence_lengths(pieces)) == sum(
        len(encode(text)) for _, text in rows
    )
    repacked_df = pack_documents(
        documents.repartition(3), vocabulary, capacity=64, group_size=400
    )
    assert_rows_equal(repacked_df, to_sorted_rows(packed))


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(bench):
    pieces = [(1, 1, 1, [6]), (1, 0, 1, [5]), (2, 0, 3, [7, 8, 0])]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    pieces_df = bench.table(
        schema, [(*piece[:3], serialize_ids(piece[3])) for piece in pieces]
    )
    expected = [
        (1, [1, 1], serialize_ids([5, 6])),
        (2, [3], serialize_ids([7, 8, 0, 9, 9, 9, 9, 9])),
    ]
    assert_rows_equal(assemble_sequences(pieces_df, capacity=8, pad_id=9), expected)


def test_query_padding_is_under_one_percent(spark, sample_dir, encode):
    ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in read_rows(sample_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, str(sample_dir)).toArrow().to_pylist()
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert piece["ids_crc32"] == compute_id_checksum(
            token_ids[piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids)
    pieces_by_doc = group_rows_by(pieces, lambda piece: piece["doc_id"])
    assert all(
        check_contiguous_length(pieces_by_doc[n], "start") == len(token_ids)
        for n, token_ids in ids_by_doc.items()
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
