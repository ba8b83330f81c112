"""Scalar rules: lenient price parsing, space trimming, matching keys, ratings."""

import pytest

from phonefeed.functions import brand_key, parse_price, price_unreadable, rating_value, trim_spaces

# (text, expected integer or None) under the rule of the old non-ANSI integer cast.
PRICE_CASES = [
    (" 12999 ", 12999),
    ("12999.99", 12999),
    ("12999.00", 12999),
    ("-0.9", 0),
    (".5", 0),
    ("5.", 5),
    ("+5", 5),
    ("-17.2", -17),
    ("\t7\n", 7),
    ("\x007\x7f", 7),
    ("0000012", 12),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("99999999999", None),
    ("1e3", None),
    ("1e4", None),
    ("12,999", None),
    ("₹12,999", None),
    ("", None),
    ("N/A", None),
    ("free", None),
    (".", None),
    ("-", None),
    ("12999.5.1", None),
    (" 7", None),
    (None, None),
]


def test_price_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "t string")
    got = [r[0] for r in df.select(parse_price("t")).collect()]
    assert got == [e for _, e in PRICE_CASES]


def test_unreadable_is_non_null_and_unparsed(spark):
    df = spark.createDataFrame([("12",), ("",), ("x",), (None,), ("99999999999",)], "t string")
    assert [r[0] for r in df.select(price_unreadable("t")).collect()] == [False, True, True, False, True]


def test_trim_removes_only_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("\ta\t",), (" a",), ("   ",), (None,), ("a  b ",)], "t string")
    assert [r[0] for r in df.select(trim_spaces("t")).collect()] == ["a", "\ta\t", " a", "", None, "a  b"]


def test_brand_key_ignores_case_and_surrounding_white_space(spark):
    df = spark.createDataFrame([(" Zentro\t",), ("ZENTRO ",), ("zen tro",), (None,)], "t string")
    assert [r[0] for r in df.select(brand_key("t")).collect()] == ["zentro", "zentro", "zen tro", None]


@pytest.mark.parametrize(
    "text, value",
    [("4.3", 4.3), (" 4 ", 4.0), ("5", 5.0), ("0", 0.0), ("5.1", None), ("NA", None), ("", None), (None, None), ("4.", None), (".5", None)],
)
def test_rating(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(rating_value("t")).first()[0] == value


def test_numeric_prices_truncate(spark):
    from phonefeed.operators.cleaning import lenient_int

    df = spark.createDataFrame([(12999.99,), (-0.9,), (float("nan"),), (3e10,)], "p double")
    assert [r[0] for r in lenient_int(df, ["p"]).collect()] == [12999, 0, None, None]
