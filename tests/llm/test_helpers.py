import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm import grouping, tokens
from ebbline.llm.components import connected_components
from ebbline.llm.grouping import (
    split_tile,
    split_unique_and_duplicates,
    downsample_by_hash,
    group_into_tiles,
)
from ebbline.llm.storage import TempWorkspace
from ebbline.llm.tokens import Encoder, Vocabulary
from ebbline.llm.words import tokenize_texts
from ebbline.session import get_shared_dir
from tests.llm.support import EDGE_CASE_TEXTS, compute_min_component_ids, prose
from tests.support import assert_rows_equal

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            *"aZ9 \n\t\r.,!'é汉\x00\x1c\x85\xa0  　",
            "'s",
            "'ll",
            "<|endoftext|>",
            "x" * 45,
        ]
    )
).map("".join)


def split_by_offsets(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    words = tokenize_texts(pa.array(texts, pa.string()))
    assert list(np.diff(words.bounds)) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
def test_splitting_texts_preserves_token_ids(encoder, encode, texts):
    assert split_by_offsets(*encoder.encode(pa.array(texts, pa.string()))) == list(
        map(encode, texts)
    )


def test_two_byte_characters_match_reference_tokenizer(encoder, encode):
    texts = [f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x800)]
    assert split_by_offsets(*encoder.encode(pa.array(texts))) == list(
        map(encode, texts)
    )


def test_encoder_cache_eviction_preserves_token_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_STRETCH_BYTES", 100)
    encoder = Encoder(vocabulary)
    for texts in (EDGE_CASE_TEXTS, [prose(1)], [prose(1), prose(2)]):
        assert split_by_offsets(*encoder.encode(pa.array(texts))) == list(
            map(encode, texts)
        )


def test_other_tokenizers_encode_unsplit_texts():
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=70_000)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 70_000]
        for t in EDGE_CASE_TEXTS
    ]
    assert (
        split_by_offsets(*Encoder(vocabulary).encode(pa.array(EDGE_CASE_TEXTS)))
        == expected
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(bench):
    path = random.Random(1).sample(range(-200, 200), 300)
    edges = [
        *zip(path, path[1:]),
        *[(2_000, n) for n in range(1_000, 1_200)],
        (7_000, 7_000),
    ] * 2
    random.Random(2).shuffle(edges)
    expected = compute_min_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    with TempWorkspace(bench.spark, "test") as workspace:
        edges_df = bench.table("a bigint, b bigint", edges)
        result_df = connected_components(edges_df, workspace, links_per_task=150)
        assert_rows_equal(
            result_df, [pair for pair in expected.items() if pair[0] != pair[1]]
        )


@pytest.mark.parametrize("copies_in_place", [16, 2])
def test_tiles_are_bounded_and_cover_each_pair_exactly_once(
    bench, monkeypatch, copies_in_place
):
    monkeypatch.setattr(grouping, "MOST_COPIES_IN_PLACE", copies_in_place)
    left = [("hot", n) for n in range(60)] + [("cold", 1), ("lonely", 2)]
    right = [("hot", n) for n in range(40)] + [("cold", 3), ("cold", 4)]

    def cross_join_tile(tile: pa.Table) -> pa.Table:
        assert len(tile) < 45
        left_ids, right_ids = (side["id"].to_numpy() for side in split_tile(tile))
        return pa.table(
            {
                "a": np.repeat(left_ids, len(right_ids)),
                "b": np.tile(right_ids, len(left_ids)),
            }
        )

    input_dfs = [bench.table("key string, id bigint", rows) for rows in (left, right)]
    result_df = group_into_tiles(*input_dfs, "key", limit=10).applyInArrow(
        cross_join_tile, "a bigint, b bigint"
    )
    assert_rows_equal(
        result_df,
        [
            (a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )


def test_downsampling_keeps_slightly_more_rows_than_requested(spark):
    assert (
        1_000
        <= downsample_by_hash(spark.range(50_000), "id", 50_000, 1_000).count()
        < 1_400
    )
    assert downsample_by_hash(spark.range(900), "id", 900, 1_000).count() == 900


def test_repeated_null_keys_count_as_duplicates(bench):
    unique_df, duplicates_df = split_unique_and_duplicates(
        bench.table("k int", [[1], [2], [2], [None], [None]]), "k"
    )
    assert_rows_equal(unique_df, [[1]])
    assert_rows_equal(duplicates_df, [[2], [2], [None], [None]])


def test_workspace_is_cleaned_up_after_error(spark):
    with pytest.raises(ZeroDivisionError), TempWorkspace(
        spark, "fleeting"
    ) as workspace:
        assert workspace.store(spark.range(3)).count() / 0
    assert not list(Path(get_shared_dir(spark)).glob("fleeting*"))
