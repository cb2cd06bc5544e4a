"""Tests for column expressions. The malformed cell values are synthetic."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from leadledger.functions import cells, numbers, periods, text
from tests.support import settings, table, collect_tuples


def evaluate(spark, function, values, data_type="string"):
    df = table(spark, f"`a.cell` {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("*", function("a.cell"))))


def assert_evaluates_to(spark, function, expected, data_type="string"):
    assert evaluate(spark, function, expected, data_type) == expected


def on_column(function, *args):
    return lambda name: function(col(f"`{name}`"), *args)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_only_exact_missing_tokens_become_null(spark):
    unchanged = {
        value: value for value in ("none", " ", " NA", "Null", "#N/A N/A ", "0")
    }
    assert_evaluates_to(
        spark, cells.text, dict.fromkeys([*cells.MISSING_TOKENS, None]) | unchanged
    )


def test_timestamp_parsing(spark, either_mode):
    valid = {
        "03.04.2024 9:15": datetime(2024, 4, 3, 9, 15),
        "3/4/2024": datetime(2024, 4, 3),
        " 3-04-2024 23:59:59 ": datetime(2024, 4, 3, 23, 59, 59),
        "2024-04-03 0:05": datetime(2024, 4, 3, 0, 5),
        "29.02.2024": datetime(2024, 2, 29),
        "31.03.2024 02:30": datetime(2024, 3, 31, 2, 30),
        "10.10.1582": datetime(1582, 10, 10),
    }
    bad_dates = ["31.02.2024", "29.02.2023", "1.13.2024", "0.1.2024", "01.01.0000"]
    bad_times = [
        "01.01.2024 24:00",
        "1.1.2024 9:60",
        "01.01.2024 23:59:60",
        "1.1.2024 9:5",
    ]
    bad_formats = [
        "1.1/2024",
        "1.1.24",
        "2024-4-3",
        "2024",
        "2024-04-03T10:00",
        "1.1.2024  9:00",
    ]
    malformed = [
        "\t1.1.2024",
        "01.01.2024\n",
        "x\n1.1.2024",
        "1.1.2024 9:00Z",
        "١.١.٢٠٢٤",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        cells.time,
        valid | dict.fromkeys(bad_dates + bad_times + bad_formats + malformed),
    )


def test_iso_time_rejects_day_first_format(spark):
    expected = {
        " 2024-04-03 9:15 ": datetime(2024, 4, 3, 9, 15),
        "03.04.2024": None,
        "2024": None,
    }
    assert_evaluates_to(spark, cells.iso_time, expected)


@examples(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=30), st.sampled_from("./-")
)
def test_day_first_timestamps_round_trip(spark, timestamps, sep):
    timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    unpadded = {
        f"{ts.day}{sep}{ts.month}{sep}{ts.year} {ts.hour}:{ts:%M:%S}": ts
        for ts in timestamps
    }
    padded = {f"{ts:%d{sep}%m{sep}%Y %H:%M:%S}": ts for ts in timestamps}
    assert_evaluates_to(spark, cells.time, unpadded | padded)


INVALID_NUMBERS = [
    "1,5",
    "12d",
    "NaN",
    "inf",
    "€ 5",
    "1 000",
    ".",
    "e5",
    "0x10",
    "5\n",
    "٥",
    "",
    None,
]
OUT_OF_RANGE_NUMBERS = ["1e15", "-1000000000000000", "1e999999999", "1e99999999999"]


def test_money_parsing(spark, either_mode):
    amounts = {
        "1e3": "1000",
        " +.5 ": "0.5",
        "5.": "5",
        "0.125": "0.13",
        "-0.125": "-0.13",
        "1.005": "1.01",
        "0000000000000000007": "7",
        "999999999999999.999": "1000000000000000",
        "1e-999999999": "0",
        "0e99": "0",
    }
    expected = {cell: Decimal(amount) for cell, amount in amounts.items()}
    assert_evaluates_to(
        spark,
        cells.money,
        expected | dict.fromkeys(INVALID_NUMBERS + OUT_OF_RANGE_NUMBERS),
    )


def test_integer_parsing_truncates_toward_zero(spark, either_mode):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "-.9": 0,
        "1.29e1": 12,
        "999999999999999.9": 10**15 - 1,
    }
    assert_evaluates_to(
        spark,
        cells.whole_number,
        expected | dict.fromkeys(INVALID_NUMBERS + OUT_OF_RANGE_NUMBERS),
    )


@examples(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.decimals(-(10**14), 10**14, places=4), min_size=30),
    st.sampled_from("fe"),
)
def test_number_parsing_matches_decimal_arithmetic(spark, values, notation):
    values_by_text = {format(value, notation): value for value in values}
    cent = Decimal("0.01")
    expected_amounts = {
        cell: value.quantize(cent, ROUND_HALF_UP)
        for cell, value in values_by_text.items()
    }
    assert_evaluates_to(spark, cells.money, expected_amounts)
    assert_evaluates_to(
        spark,
        cells.whole_number,
        {cell: int(value) for cell, value in values_by_text.items()},
    )


def test_flag_parsing(spark):
    expected = {"ЛОЖЬ": 0, "False": 0, "ИСТИНА": 1, "True": 1, "1.0": 1, "0": 0, "7": 7}
    assert_evaluates_to(
        spark, cells.flag, expected | dict.fromkeys(["FALSE", " True", "yes", None])
    )


def test_scrubbed_amount_parsing(spark):
    expected = {
        "€ 12,5": 12.5,
        "-5": 5,
        "1,000": 1,
        "12e2": 122,
        "1.200,50": None,
        "x": None,
    }
    assert_evaluates_to(spark, cells.scrubbed_amount, expected | {"1" * 16: None})


def test_strip_trims_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        c for c in map(chr, range(0x3100)) if c.isspace() and c not in separators
    )
    zero_width = "\N{ZERO WIDTH SPACE}a"
    expected = {
        f"{spaces}a b{spaces}": "a b",
        spaces: "",
        "Яa\xa0": "Яa",
        zero_width: zero_width,
    }
    assert_evaluates_to(
        spark, on_column(text.strip), expected | {"plain": "plain", "": "", None: None}
    )


def test_contains_any_is_case_insensitive_for_unicode(spark):
    expected = {
        "UNPAID": True,
        "не ОПЛАЧЕНО": True,
        "a.b": True,
        "axb": False,
        None: False,
    }
    assert_evaluates_to(
        spark, on_column(text.contains_any, ["Paid", "Оплачено", "a.b"]), expected
    )


def test_fingerprint_distinguishes_values_and_ignores_column_order_and_null_columns(
    spark,
):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    df = table(spark, "x string, y string", pairs).withColumn(
        "z", lit(None).cast("string")
    )
    fingerprints = collect_tuples(
        df.select(text.fingerprint(["x", "y"]), text.fingerprint(["z", "y", "x"]))
    )
    assert len({bytes(first) for first, _ in fingerprints}) == len(pairs)
    assert all(first == second for first, second in fingerprints)


def test_rounding_matches_numpy(spark):
    values = [n / 1000 for n in range(-2000, 2000)]
    results = evaluate(spark, on_column(numbers.rounded), values, "double")
    assert [results[value] for value in values] == np.round(values, 2).tolist()
    assert math.copysign(1, results[-0.001]) == 1


def test_percent_formatting(spark):
    expected = {40.0: "40.0%", 0.25: "0.2%", 16.666: "16.7%"}
    assert_evaluates_to(spark, on_column(numbers.percent_text), expected, "double")


def test_chi_square_tail(spark):
    statistics = (0.0, 0.3, 3.84, 35.0)
    p_values = {
        x: pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-10, abs=0)
        for x in statistics
    }
    assert_evaluates_to(
        spark, on_column(numbers.chi_square_tail), p_values | {None: None}, "double"
    )


def test_periods_ignore_daylight_saving(spark):
    rows = [(datetime(2024, 3, 31, 2, 30, 5), datetime(2024, 3, 31, 3, 30, 5))]
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", rows)
    result_df = df.select(periods.hour_start("a"), periods.seconds_between("a", "b"))
    assert collect_tuples(result_df) == [(datetime(2024, 3, 31, 2), 3600)]
