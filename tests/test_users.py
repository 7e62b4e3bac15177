from itertools import groupby

from ebbline.jobs import users
from tests.odd_tables import build_edge_case_tables
from tests.support import assert_rows_equal, get_physical_plan

USER_NAME_ROWS = [
    (1, 2, "zs"),
    (2, 4, "ls"),
    (3, 3, "ww"),
    (4, 1, "xw"),
    (5, 1, "aw"),
    (6, 1, "mw"),
]


def test_top_n_rows_overall_and_per_user(bench):
    names_df = bench.table("user_names", USER_NAME_ROWS[::-1])
    common_names = ["zs", "ls", "ww"]
    assert_rows_equal(users.first_names(names_df), zip(common_names), "user_name")
    assert_rows_equal(
        users.first_names_per_user(names_df),
        zip([*common_names, "xw", "aw"]),
        "user_name",
    )
    assert_rows_equal(
        users.smallest_names_per_user(names_df),
        zip([*common_names, "aw", "mw"]),
        "user_name",
    )
    assert_rows_equal(
        users.top_names(names_df),
        [(1, "xw"), (2, "mw"), (3, "aw")],
        "place",
        "user_name",
    )


def test_rankings_apply_limit_before_shuffle(bench, capsys):
    names_df = bench.table("user_names", USER_NAME_ROWS)
    per_user_plan = get_physical_plan(users.smallest_names_per_user(names_df), capsys)
    assert "WindowGroupLimit" in per_user_plan and "Partial" in per_user_plan
    overall_plan = get_physical_plan(users.top_names(names_df), capsys)
    assert "TakeOrderedAndProject" in overall_plan and "Exchange" not in overall_plan


def test_labels_use_latest_age_per_name_even_if_null(bench):
    ages_df = bench.table(
        "name_ages", [(2, "zs", 18), (1, "zs", 99), (3, "ls", 20), (4, "ls", None)]
    )
    labelled_df = users.label_with_ages(
        bench.table("user_names", [*USER_NAME_ROWS[:3], (9, 1, None)]), ages_df
    )
    assert_rows_equal(
        labelled_df, [(1, "zs,18"), (2, "ls,null"), (3, "ww,null"), (9, "null,null")]
    )


def test_rows_are_sorted_and_numbered_within_partitions(bench):
    input_rows = [
        (seq, *row[1:])
        for seq, row in enumerate(build_edge_case_tables()["user_names"] * 9)
    ]
    rows = users.sort_names_in_place(
        bench.table("user_names", input_rows).coalesce(1)
    ).collect()
    assert sorted(row[:3] for row in rows) == input_rows
    for _, group in groupby(rows, key=lambda row: row.task_no):
        partition = list(group)
        assert [row.place for row in partition] == list(range(1, len(partition) + 1))
        sorted_by_name = sorted(
            partition,
            key=lambda r: (r.user_name is not None, r.user_name),
            reverse=True,
        )
        assert partition == sorted(
            sorted_by_name, key=lambda r: (r.user_id is not None, r.user_id)
        )
