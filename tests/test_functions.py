import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from ebbline.functions.numbers import (
    LONG_MAX,
    LONG_MIN,
    exact_sum,
    parse_decimal,
    parse_int,
)
from ebbline.functions.text import decode_utf8, space_tokens, words
from ebbline.functions.time import format_timestamp_ms, ceil_to_period, window_start


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, bench):
    def check_cases(column_fn, data_type, cases):
        df = bench.table(f"value {data_type}", [(value,) for value in cases])
        results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    bench.spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield check_cases
    bench.spark.conf.unset("spark.sql.ansi.enabled")


def test_window_boundaries_round_correctly_before_and_after_epoch(check):
    check(
        lambda t: window_start(t, 10),
        "bigint",
        {0: 0, 9: 0, 10: 10, -1: -10, None: None},
    )
    check(lambda t: window_start(t, 10, 3), "bigint", {2: -7, 3: 3, 12: 3, -8: -17})
    check(lambda t: ceil_to_period(t, 3), "bigint", {0: 0, 1: 3, 3: 3, -1: 0, -4: -3})


def test_format_timestamp_ignores_session_time_zone_dst_gap(check):
    cases = {
        1_000_000_050_000: "2001-09-09 09:47:30.000",
        -1: "1970-01-01 07:59:59.999",
        1_741_458_600_007: "2025-03-09 02:30:00.007",
        None: None,
    }
    check(lambda t: format_timestamp_ms(t, "+08:00"), "bigint", cases)
    dst_cases = {1_751_328_000_000: "2025-07-01 02:00:00.000"}
    check(lambda t: format_timestamp_ms(t, "Europe/Berlin"), "bigint", dst_cases)


def test_numbers_are_parsed_strictly(check):
    valid_ints = {"7": 7, "+7": 7, "0" * 30 + "7": 7, "-0": 0, "-2147483648": -(2**31)}
    invalid_ints = [" 7", "7\n", "7.0", "1e2", "", "+", "2147483648", "٧", None]
    check(parse_int, "string", valid_ints | dict.fromkeys(invalid_ints))
    invalid_decimals = ["1.", ".5", "-1.0", "NaN", "", "1\n", "1d", None]
    check(
        parse_decimal,
        "string",
        {"0": 0.0, "012.50": 12.5} | dict.fromkeys(invalid_decimals),
    )


def test_exact_sum_raises_only_if_final_total_overflows(check, bench):
    df = bench.table("n bigint", [(LONG_MAX,), (LONG_MAX,), (LONG_MIN,)]).coalesce(1)
    assert df.agg(exact_sum(F.col("n"))).first()[0] == LONG_MAX - 1
    with pytest.raises(PySparkException, match="64 bits"):
        df.filter("n > 0").agg(exact_sum(F.col("n"))).first()


def test_tokenizers(check):
    space_cases = {
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
        " a": ["", "a"],
        "a\t": ["a\t"],
        None: None,
    }
    check(space_tokens, "string", space_cases)
    check(
        words, "string", {"Who's  É_1?": ["who", "s", "_1"], "": [], "İK": ["i", "k"]}
    )


def test_only_valid_utf8_is_decoded(check):
    cases = {
        b"": "",
        "é\n".encode(): "é\n",
        b"\xc3(": None,
        b"\xed\xa0\x80": None,
        b"\xc0\x80": None,
    }
    check(decode_utf8, "binary", cases)
