import random
from functools import reduce

import pytest

from ebbline.functions.numbers import LONG_MAX, LONG_MIN
from ebbline.operators import folds
from tests.support import assert_rows_equal


def make_shuffled_table(bench, value_type, groups):
    rows = [
        (key, seq, value)
        for key, values in groups.items()
        for seq, value in enumerate(values)
    ]
    random.Random(0).shuffle(rows)
    return bench.table(f"key string, seq bigint, value {value_type}", rows)


@pytest.mark.parametrize("most_rows", [None, 900], ids=["in blocks", "whole"])
def test_bracket_fold_is_left_associative(bench, monkeypatch, most_rows):
    monkeypatch.setattr(folds, "STRETCH_ROWS", most_rows or 7)
    groups = {
        "one": ["x"],
        "empty": [""],
        "odd": ["🌀,]", "", "[", "é"],
        "hot": [str(i) for i in range(900)],
    }
    df = make_shuffled_table(bench, "string", groups)
    assert_rows_equal(
        folds.bracket_fold(
            df, ["key"], ["seq"], "value", maxima=["seq"], most_rows=most_rows
        ),
        [
            (
                key,
                reduce(lambda acc, x: f"[{acc},{x}]", values),
                len(values),
                len(values) - 1,
            )
            for key, values in groups.items()
        ],
    )


def reference_damped_fold(numbers):
    acc = numbers[0]
    for position, number in enumerate(numbers[1:], start=2):
        total = acc + number
        acc = abs(total) // position * (1 if total > 0 else -1)
    return acc


@pytest.mark.parametrize("stretch_rows", [5, 22, 50, 65_536])
def test_damped_fold_is_exact_for_any_chunk_size(bench, monkeypatch, stretch_rows):
    monkeypatch.setattr(folds, "STRETCH_ROWS", stretch_rows)
    rng = random.Random(1)
    groups = {
        "not the mean": [2, 4, 6],
        "lone": [LONG_MIN],
        "huge": [LONG_MAX] * 60,
        "random": [rng.randint(LONG_MIN, LONG_MAX) for _ in range(300)],
        # In these groups the first value determines the result, regardless of group size.
        "remembers 0": [0, *range(1, 200)],
        "remembers 1": [1, *range(1, 200)],
        "remembers -1": [-1, *range(-1, -200, -1)],
    }
    expected = {key: reference_damped_fold(numbers) for key, numbers in groups.items()}
    assert [
        expected[key] for key in ("not the mean", "remembers 0", "remembers 1")
    ] == [3, 0, 1]
    assert_rows_equal(
        folds.damped_fold(
            make_shuffled_table(bench, "bigint", groups), ["key"], ["seq"], "value"
        ),
        [(key, expected[key], len(numbers)) for key, numbers in groups.items()],
    )


@pytest.mark.parametrize(("stretch_rows", "most_rows"), [(9, 9), (9, None), (2, None)])
def test_ordered_fold_applies_custom_function_left_to_right(
    bench, monkeypatch, stretch_rows, most_rows
):
    monkeypatch.setattr(folds, "STRETCH_ROWS", stretch_rows)
    groups = {
        "many": [10, 1, 2, 3, 4],
        "two": [1, 5],
        "lone": [5],
        "gap": [1, None],
        None: [3] * 3,
    }
    df = make_shuffled_table(bench, "bigint", groups)
    folded_df = folds.ordered_fold(
        df, ["key"], ["seq"], "value", lambda acc, x: 2 * acc - x, most_rows
    )
    assert_rows_equal(
        folded_df, [("many", 134), ("two", -3), ("lone", 5), ("gap", None), (None, 3)]
    )


def test_ordered_fold_handles_skewed_groups(bench):
    def merge(acc, value):
        return (31 * acc + value) % 1_000_003

    groups = {"hot": range(200_000), "cold": range(5)}
    df = make_shuffled_table(bench, "bigint", groups)
    folded_df = folds.ordered_fold(df, ["key"], ["seq"], "value", merge)
    assert_rows_equal(
        folded_df, [(key, reduce(merge, values)) for key, values in groups.items()]
    )
