"""Parsing rules for delivered text."""

from __future__ import annotations

from roomtally.functions import parse as P


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_missing_tokens_are_missing_and_never_numbers(spark):
    tokens = list(P.MISSING_TOKENS) + [None]
    assert all(_one(spark, tokens, P.is_missing("v")))
    assert not any(_one(spark, tokens, P.is_decimal_text("v")))
    assert all(_one(spark, tokens, P.long_fails("v")))
    assert not any(_one(spark, tokens, P.long_fails("v", required=False)))


def test_numbers(spark):
    values = ["89.50", "1e3", "+5", ".5", "-30.7", "30.0", "$1,250.00", "95d", "Infinity", "1,024", "2 nights"]
    assert _one(spark, values, P.lenient_double("v")) == [
        89.5, 1000.0, 5.0, 0.5, -30.7, 30.0, None, None, None, None, None
    ]
    assert _one(spark, values, P.exact_long("v")) == [89, 1000, 5, 0, -30, 30, None, None, None, None, None]


def test_ids_above_two_to_the_53_stay_exact(spark):
    assert _one(spark, ["600000000017110331", "800000000000000001"], P.exact_long("v")) == [
        600000000017110331,
        800000000000000001,
    ]


def test_host_id_must_fit_32_bits(spark):
    assert _one(spark, ["2147483647", "3000000000"], P.int_fails("v")) == [False, True]


def test_text_is_kept_as_delivered(spark):
    assert _one(spark, ["West End ", "N/A", "", "nan", "Saint-Émile"], P.text_value("v")) == [
        "West End ", None, None, None, "Saint-Émile"
    ]


def test_only_plain_finite_numbers_are_numbers(spark):
    values = ["1e25", " 95 ", "95d", "0x1p3", "1e999", "-", "e5", "1.", None]
    assert _one(spark, values, P.lenient_double("v")) == [1e25, None, None, None, None, None, None, 1.0, None]
    assert _one(spark, values, P.is_decimal_text("v")) == [True, False, False, False, False, False, False, True, False]


def test_whole_numbers_are_plain_and_cut_toward_zero(spark):
    values = [" 95 ", "95 ", "0.9999999999999999999", "-7.99999999999999999999", "9.99999999999999999999e-1", "--5", "1e", "9223372036854775808"]
    assert _one(spark, values, P.exact_long("v")) == [None, None, 0, -7, 0, None, None, None]
    assert _one(spark, values[:4], P.long_fails("v", required=False)) == [True, True, False, False]
