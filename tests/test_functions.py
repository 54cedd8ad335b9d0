"""Test column expressions against hand-computed values and exact Python arithmetic."""

import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import create_df
from trendloom.functions import keys, numbers, text, times

NUMBER_TEXT = st.from_regex(
    r"[+-]?[0-9]{1,20}(\.[0-9]{0,6})?(e[+-]?[0-9])?", fullmatch=True
)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_lenient_int_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid = {
        "3.0": 3,
        "-3.7": -3,
        " \v07\t\f\r\n": 7,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
    }
    invalid = dict.fromkeys(
        ["2147483648", "1e999999999", "n/a", "NaN", "3f", "", ".", None]
    )
    assert_maps(spark, numbers.lenient_int, {**valid, **invalid, "1e-999999999": 0})


@given(st.lists(NUMBER_TEXT, min_size=50))
def test_parse_truncated_is_exact(spark, texts):
    truncated = [int(Decimal(number)) for number in texts]
    expected = [n if -(2**63) <= n < 2**63 else None for n in truncated]
    parsed = evaluate(
        spark, lambda value: numbers.parse_truncated(value, "bigint"), texts
    )
    assert parsed == expected


def test_whole_number_rounding_modes(spark):
    values = [218.5, -40.6, -0.4, 1e18, float("nan"), float("-inf"), None]
    assert (
        evaluate(spark, numbers.whole_number, values, "double")
        == [218, -40, 0] + [None] * 4
    )
    rounded = evaluate(
        spark, lambda value: numbers.whole_number(value, "round"), values, "double"
    )
    assert rounded == [219, -41, 0] + [None] * 4
    with pytest.raises(ValueError, match="ceiling"):
        numbers.whole_number(lit(1), "ceiling")


def test_epoch_times_are_utc_and_bounded(spark):
    expected = {
        1_451_606_399: datetime.datetime(2015, 12, 31, 23, 59, 59),
        1_476_577_800: datetime.datetime(2016, 10, 16, 0, 30),
        times.MAX_EPOCH_SECONDS: datetime.datetime(9999, 12, 31, 23, 59, 59),
        times.MAX_EPOCH_SECONDS + 1: None,
        times.MIN_EPOCH_SECONDS - 1: None,
    }
    assert_maps(spark, times.from_epoch_seconds, expected, "bigint")


def test_epoch_micros_round_trip_in_dst_gap(spark):
    micros = [1_476_577_800_000_001, -1, 0]
    round_tripped = evaluate(
        spark,
        lambda value: times.to_epoch_micros(times.from_epoch_micros(value)),
        micros,
        "bigint",
    )
    assert round_tripped == micros


def test_parse_zoned_time_requires_exact_format(spark):
    expected = {
        "2016-03-04T23:30:00-05:00": datetime.datetime(2016, 3, 5, 4, 30),
        "2016-03-04T23:30:00Z": datetime.datetime(2016, 3, 4, 23, 30),
        **dict.fromkeys(
            ["2016-03-04", "2016-03-04T23:30:00", "2016-02-30T00:00:00Z", "pending"]
        ),
    }
    assert_maps(spark, times.parse_zoned_time, expected)


def test_clean_title_removes_special_characters_only_between_slashes(spark):
    expected = {"Café {x}": "Café {x}", " a/é/b ": "ab", "/é/é/": "é/", "\ta": "\ta"}
    assert_maps(spark, text.clean_title, expected)


def test_entity_text_keeps_ascii_punctuation(spark):
    assert_maps(
        spark, text.clean_entity_text, {"AT&T": "AT&T", "Zoë`s": "Zos", "東京": ""}
    )


def test_case_folding_is_ascii_only(spark):
    assert_maps(spark, text.fold_ascii, {"VOTE": "vote", "ÉTÉ \u212a": "ÉtÉ \u212a"})
    assert_maps(
        spark, lambda value: text.words(value, 4), {"ÉLAN of X-rays": ["Élan", "rays"]}
    )


def test_surrogate_key_respects_column_boundaries(spark):
    df = create_df(
        spark,
        [("ab", "c"), ("a", "bc"), ("ab", "c"), (None, "c")],
        "a string, b string",
    )
    first_key, second_key, duplicate_key, null_key = (
        row[0] for row in df.select(keys.surrogate_key(df.a, df.b)).collect()
    )
    assert first_key == duplicate_key != second_key and null_key is None


def test_row_digest_distinguishes_null_from_strings_and_normalises_negative_zero(spark):
    df = create_df(
        spark, [(None, 0.0), (None, -0.0), ("", 0.0), ("-", 0.0)], "a string, b double"
    )
    assert df.select(keys.row_digest(df)).distinct().count() == 3
