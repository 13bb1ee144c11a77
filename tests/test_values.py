"""Dates, timestamps, numbers and money are parsed only from the supported formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, create_df
from tillworks.functions import values
from tillworks.functions.measures import divide_cents

NAN, INFINITY = float("nan"), float("inf")
MARCH_9 = dt.date(2025, 3, 9)
MIDNIGHT = dt.datetime(2025, 3, 9, tzinfo=dt.UTC)

# For each parser: valid inputs with their expected values, then invalid inputs.
CASES = {
    values.parse_date: (
        {
            "2025-03-09": MARCH_9,
            " 2025-3-9\r\n": MARCH_9,
            "2025-03-09T99": MARCH_9,
            "2025-03-09 soon\nish": MARCH_9,
        },
        [
            "2025",
            "2025-03",
            "2025-02-29",
            "25-03-09",
            "09/03/2025",
            "2025-03-09x",
            "+2025-03-09",
            "0000-01-01",
        ],
    ),
    values.parse_bare_date: (
        {"2025-3-09 ": MARCH_9, "2024-02-29": dt.date(2024, 2, 29)},
        ["2025-03-09 10:00:00", "2025-03-09T", "2025-13-01"],
    ),
    values.parse_time: (
        {
            "2025-03-09": MIDNIGHT,
            "\t2025-3-9T02:30:00 ": MIDNIGHT.replace(hour=2, minute=30),
            "2025-03-09 23:59:59.000001": MIDNIGHT.replace(
                hour=23, minute=59, second=59, microsecond=1
            ),
        },
        [
            "2025-03-09 24:00:00",
            "2025-03-09 10:00",
            "2025-03-09 10:00:00Z",
            "2025-03-09 10:00:00.1234567",
            "10:00:00",
        ],
    ),
    values.parse_integer: (
        {"7": 7, " +007 ": 7, "-2147483648": -(2**31)},
        ["3.0", "1e3", "1_000", "2147483648", "٣", "- 1"],
    ),
    values.parse_number: (
        {
            "4.5": 4.5,
            " -.5 ": -0.5,
            "5.": 5.0,
            "1E+2": 100.0,
            "-nan": NAN,
            "INF": INFINITY,
            "-Infinity": -INFINITY,
        },
        ["tbd", "$4.50", "4,50", "1d", "1f", "0x1p3", ".", "1e", "infinit"],
    ),
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser_accepts_only_supported_formats(spark, parse):
    valid_cases, invalid_inputs = CASES[parse]
    expected = {**valid_cases, **dict.fromkeys([None, "", " ", *invalid_inputs])}
    input_df = create_df(spark, "text string", zip(expected))

    assert_rows_equal(input_df.select("text", parse(col("text"))), expected.items())


def test_to_money_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    in_range_cases = {
        2.675: "2.68",
        -2.675: "-2.68",
        1.005: "1.01",
        -0.004: "0.00",
        99999999.994: "99999999.99",
    }
    expected = {number: Decimal(text) for number, text in in_range_cases.items()}
    expected |= dict.fromkeys([None, NAN, INFINITY, -INFINITY, 99999999.995, 1e300])
    input_df = create_df(spark, "number double", zip(expected))

    assert_rows_equal(
        input_df.select("number", values.to_money(col("number"))), expected.items()
    )


def test_divide_cents_rounds_only_once(spark):
    just_under_half = (5 * 10**14 - 1, 10**15)
    expected = {
        (1, 2): "0.01",
        (-1, 2): "-0.01",
        (1000, 3): "3.33",
        just_under_half: "0.00",
        (5, 0): None,
    }
    input_df = create_df(spark, "cents bigint, divisor bigint", expected)

    assert_rows_equal(
        input_df.withColumn("amount", divide_cents(col("cents"), col("divisor"))),
        [(*operands, text and Decimal(text)) for operands, text in expected.items()],
    )
