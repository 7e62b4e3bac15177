"""A small dataset of edge cases. All values are synthetic test data."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from ebbline.functions.numbers import LONG_MAX, LONG_MIN
from tests.event_cases import generate_messy_events
from tests.support import make_arrow_table, message, tick


def make_frame_json(
    channels, time_ms=1_000, speed=3_000.0, plant_code=1, **base_info_overrides
):
    base_info = {
        "rotate_speed": speed,
        "sampling_period": 1,
        "sampling_number": 4,
        "fast_variable_channels": len(channels),
        **base_info_overrides,
    }
    header = {"head": "AB", "plant_code": plant_code, "set_code": 2, "time": time_ms}
    return json.dumps({"header": header, "base_info": base_info, "channel": channels})


def channel(peak=1.5, samples=(1, 0, -1, 0), **extra_fields):
    return {"peak": peak, "waveform_data": samples, **extra_fields}


VALID_FRAME = make_frame_json({"007": channel()})

# Synthetic frames, most deliberately malformed, paired with their expected status.
FRAME_CASES = [
    (VALID_FRAME, "ok"),
    (f" \n{VALID_FRAME}\r\n", "ok"),
    (make_frame_json({}), "ok"),
    (
        make_frame_json(
            {"007": channel(2.5, [2**31 - 1, -(2**31), 0, 0], extra=[{}])}, speed=10
        ),
        "ok",
    ),
    (
        make_frame_json(
            {"007": channel("high", [1, 2.5, {"peak": 9}, [4]], voltage=2)},
            speed="fast",
        ),
        "ok",
    ),
    (
        make_frame_json(
            {"007": channel(9, [1, None, 3, 4]), "8": channel(None, [2**31] * 4)},
            -1,
            20.5,
        ),
        "ok",
    ),
    (make_frame_json({"007": channel(4, [0, 0, 0, 0])}, speed=70), "ok"),
    (None, "no_value"),
    (b"", "unreadable"),
    (b"\xff" + VALID_FRAME.encode(), "unreadable"),
    (VALID_FRAME[:-1], "unreadable"),
    (VALID_FRAME + "}", "unreadable"),
    (VALID_FRAME + VALID_FRAME, "unreadable"),
    (f"[{VALID_FRAME}]", "unreadable"),
    (VALID_FRAME.replace('"', "'"), "unreadable"),
    ("{}", "bad_header"),
    ('{"header": [1, {"time": 2}]}', "bad_header"),
    (make_frame_json({}, time_ms=1_000.0), "bad_header"),
    (make_frame_json({}, plant_code="1"), "bad_header"),
    (make_frame_json({"007": channel()}, fast_variable_channels=2), "channel_count"),
    (make_frame_json({"007": channel()}, fast_variable_channels=None), "channel_count"),
    (make_frame_json([channel()]), "channel_count"),
    (make_frame_json({"007": channel(3, [5])}), "waveform_length"),
    (make_frame_json({"007": channel(3, [])}), "waveform_length"),
    (make_frame_json({"007": channel(3, "1234")}), "waveform_length"),
    (make_frame_json({"007": channel()}, sampling_number=None), "waveform_length"),
    (
        make_frame_json({"1": 5, "2": None, "3": [channel()], "4": channel(7)}),
        "waveform_length",
    ),
]

EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "   ",
    "?!",
    " a",
    "a  b  ",
    "a\tb c",
    "Don't STOP_me, 42x",
    "élan naïve 東京 🌀",
    "İI Kelvin",
    "two\nlines\r",
    "a  b  ",
]


def build_edge_case_tables() -> dict[str, list]:
    numbers = [3, -4, -3, None, 0, LONG_MAX // 8, LONG_MIN // 8, 2**53 + 1, 7, 7, -1, 2]
    speeds = [
        "0.0",
        "0.0",
        "12.5",
        "3000",
        "2999.5",
        "1500",
        " 1",
        "1.",
        "",
        None,
        b"9\xc3(",
    ]
    speeds += ["a\nb", "c\r\n", "d\r"]
    messages = [message(i, value) for i, value in enumerate(speeds)]
    messages += [
        message(2 * i, value, "vibration") for i, (value, _) in enumerate(FRAME_CASES)
    ]
    messages.append(message(0, "0.0", partition_no=1))
    attributes = [
        '{"a": 1, "A": "x", "a": 2}',
        "{}",
        '{"a": 1',
        "[1]",
        "null",
        "",
        None,
    ]
    attributes += [
        '{"q\\"": "\\u00e9\\n", "n": null, "big": 9007199254740993, "ok": true}'
    ]
    times = ["10", "2.5", "0", "0.0", "", "-1.0", "NaN", None, "1e3"]
    action_types = ["reveal", "click", "play", "reveal", "Click", None, "play"]
    actions = [
        (
            i,
            event.arrival_ms,
            event.event_ms and event.event_ms - 3_600_000 * (i % 6) * (i % 2),
            event.event_key,
            [1, 1, 2, 3, None][i % 5],
            [7, 8, None][i % 3],
            action_types[i % 7],
            times[i % 9],
            times[i % 4],
            attributes[i % 8],
        )
        for i, event in enumerate(generate_messy_events(3, 120))
    ]
    actions += [
        (i, event.arrival_ms, event.event_ms, None, 1, 7, ["reveal", "click"][i % 2])
        for i, event in enumerate(generate_messy_events(4, 60), start=1_000)
    ]
    names = [
        (1, "b"),
        (1, "B"),
        (1, "B"),
        (1, None),
        (None, "x"),
        (None, None),
        (2, ""),
        (3, "null"),
    ]
    names += [(0, "🌀"), (0, "￿"), (0, "é")]
    feed_record = (1, 0, 0.5, None, 2, 0.0, -1, 0, float("nan"))
    return {
        "keyed_events": generate_messy_events(1, 400)[::-1],
        "city_events": generate_messy_events(2, 120, span_ms=100_000),
        "number_ticks": [
            tick(
                i,
                [0, 1_999, 2_000, -1, 10_000][i % 5],
                num,
                [1, 1, 2, None][i % 4],
                tick_type,
            )
            for i, (num, tick_type) in enumerate(
                zip(numbers * 3, ["a", "b", "A", None] * 9)
            )
        ],
        "topic_records": messages + messages[::3],
        "store_cells": [
            (1, "lastSpeed12.5", "f", "slv", "tied with a message", 2_000),
            (2, "lastSpeed3000", "f", "slv", "newer than a message", 9_000),
            (3, "lastSpeed10", "g", "slv", "other family", 1),
            (4, "lastSpeed4", "f", "slv", "at the stop key", 1),
            (5, "hot", "f", "t", "from the future", 10**12),
            (6, "a", "f", "t", "from the past", -5),
            *[
                (10 + i, "lastSpeed1", "f", "slv", "v" * i, (9 - i) // 2)
                for i in range(10)
            ],
        ],
        "text_lines": [
            (i, f"file-{i % 3}", line) for i, line in enumerate(EDGE_CASE_LINES)
        ],
        "user_names": [(20 - i, *name) for i, name in enumerate(names)],
        "user_cities": [
            (1, "x"),
            (1, "x"),
            (1, None),
            (None, "x"),
            (3, "null"),
            (9, "y"),
            (2, "x"),
        ],
        "name_ages": [
            (1, "b", 20),
            (2, "b", 30),
            (3, "", 5),
            (4, "", None),
            (5, None, 9),
        ],
        "region": [(0, "north"), (1, None)],
        "feature_updates": [
            (2, 5, 1, (1, 2, 0.5), 7, feed_record),
            (1, 5, 1, (9, 9, 0.9), 7, None),
            (0, 6, 1, (0, None, 0.6), 7, (0, 3, -0.0, 0, None, 0.0, 0, 0, 0.0)),
            (3, 6, 5, None, 8, None),
            (4, 7, None, (1, 1, 1.0), None, feed_record),
        ],
        "feed_actions": actions + actions[::4],
        "queue_log": [
            (1, -1, "q", 1, "remove"),
            (2, 3_000, "q", 1, "add"),
            (2, 3_000, "q", 1, "add"),
            (3, 3_001, "q", None, "add"),
            (4, 20_000, "q", 2, "add"),
            (5, 90_000, "q", 2, "peek"),
            (6, 1, None, 2, "add"),
            (7, 7, "Q", 2, "add"),
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list]) -> Path:
    """Write each table as a directory of three Parquet files, distributing rows round-robin."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, rows[part::3]),
                table_dir / f"part-{part}.parquet",
            )
    return data_dir
