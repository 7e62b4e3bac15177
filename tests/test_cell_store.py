from pathlib import Path

import pyarrow.parquet as pq

from ebbline.jobs import cell_store
from ebbline.jobs.cell_store import CellStore
from ebbline.sinks import tables
from ebbline.sinks.tables import TransactionalTable
from tests.support import (
    Event,
    assert_rows_equal,
    message,
    get_physical_plan,
    to_sorted_rows,
)


def create_store(bench, *puts, name="first"):
    rows = [(seq, *put) for seq, put in enumerate(puts)]
    cell_store.import_puts(bench.table("store_cells", rows), bench.output, name)


def test_duplicate_import_name_is_skipped_and_logged(bench, caplog):
    for key, name in [("a", "monday"), ("b", "tuesday"), ("c", "monday")]:
        create_store(bench, (key, "f", "q", "", 1), name=name)
    assert_rows_equal(
        CellStore(bench.spark, bench.output).cells(), zip("ab"), "row_key"
    )
    assert caplog.text.count("is skipped") == 1 and "'monday'" in caplog.text


def test_range_scan_uses_byte_order_and_pushes_down_filters(bench, capsys):
    speeds = ["0", "1", "10", "2", "3", "39", "4", "40"]
    puts = [(f"lastSpeed{speed}", "f", "slv", speed, 5) for speed in speeds]
    create_store(
        bench,
        *puts,
        ("lastSpeed2", "f", "slv", "older", 4),
        ("lastSpeed11", "f", "x", "", 9),
    )
    scan_df = cell_store.scan_range(
        bench.spark, bench.output, "lastSpeed1", "lastSpeed4"
    )
    assert "GreaterThanOrEqual(row_key,lastSpeed1)" in get_physical_plan(
        scan_df, capsys
    )
    assert_rows_equal(scan_df, zip(["1", "10", "2", "3", "39", None]), "cell_value")


def test_compaction_keeps_three_versions_in_key_order_and_is_idempotent(bench):
    history = [
        ("b", "f", "q", f"v{i}", version) for i, version in enumerate([1, 4, 2, 3, 3])
    ]
    create_store(bench, ("c", "f", "q", "", 1), *history, ("a", "f", "q", "", 1))
    expected = [
        ("a", "", 1),
        ("b", "v1", 1),
        ("b", "v4", 2),
        ("b", "v2", 3),
        ("c", "", 1),
    ]
    for _ in range(2):
        compacted_df = cell_store.compact_store(bench.spark, bench.output)
        assert_rows_equal(
            compacted_df, expected, "row_key", "cell_value", "version_rank"
        )
    files = sorted(max(Path(bench.output).iterdir()).glob("*.parquet"))
    assert [
        key for file in files for key in pq.read_table(file)["row_key"].to_pylist()
    ] == list("abbbc")


def test_bulk_load_is_idempotent_and_preserves_other_cells(bench):
    existing_cells = [
        ("tied", "f", "t", "old", 5),
        ("newer", "f", "t", "old", 9),
        ("new", "g", "t", "x", 1),
    ]
    create_store(bench, *existing_cells)
    keys = ["tied", "tied", "newer", "new", None]
    events_df = bench.table(
        "keyed_events", [Event(i - 9, 0, 5, k, None, i) for i, k in enumerate(keys)]
    )
    expected = [
        ("tied", "1", 5, "updated"),
        ("newer", "old", 9, "kept"),
        ("new", "3", 5, "inserted"),
    ]
    for _ in range(2):
        assert_rows_equal(
            cell_store.load_event_times(events_df, bench.output, "load"), expected
        )
    cell_store.load_event_times(events_df, bench.output, "same-puts-under-another-name")
    assert_rows_equal(
        CellStore(bench.spark, bench.output).cells(),
        [("tied", "f", "t", "1", 5), *existing_cells[1:], ("new", "f", "t", "3", 5)],
    )


def test_store_speeds_is_idempotent_across_redelivery_and_restarts(bench, monkeypatch):
    monkeypatch.setattr(tables, "MAX_COMMITS", 2)
    create_store(
        bench,
        ("lastSpeed1", "f", "slv", "edited", 1_000),
        ("lastSpeed2", "f", "slv", "later", 9_000),
    )
    messages = [message(1, "1"), message(2, "2"), message(4, " 3"), message(3, " 3")]
    source = bench.feed("topic_records", [*messages, message(5, None)])
    errors_path = bench.path("errors")
    expected = [
        ("lastSpeed1", "1", 1_000),
        ("lastSpeed2", "later", 9_000),
        ("lastSpeed 3", " 3", 4_000),
    ]
    for _ in range(2):
        cells_df = cell_store.store_speeds(
            source.stream, bench.output, errors_path, bench.pause
        )
        assert_rows_equal(cells_df, expected, "row_key", "cell_value", "version_ms")
        bench.forget_last_batch()
        source.send(messages)
    assert to_sorted_rows(
        TransactionalTable(bench.spark, errors_path).read(), "msg_offset"
    ) == [(5,)]
