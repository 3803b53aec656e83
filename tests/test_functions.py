"""Golden cases for the column helpers, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.functions import (
    assign_band,
    before_last,
    is_blank_line,
    java_trim,
    split_literal,
    split_tokens,
    strict_int,
    strip_cr,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strict_int_accepts_sign_and_leading_zeros(spark):
    got = one_column(spark, ["+007", "-2147483648", "2147483647", "0", "-0"], strict_int)
    assert got == [7, -2147483648, 2147483647, 0, 0]


@pytest.mark.parametrize(
    "text", ["2147483648", "-2147483649", " 1", "1 ", "1.0", "1e3", "0x1F", "١٢", "", "+", "12\n", "1_000", None]
)
def test_strict_int_rejects(spark, text):
    assert one_column(spark, [text], strict_int) == [None]


def test_strip_cr_removes_one_trailing_cr(spark):
    got = one_column(spark, ["a\r", "a\r\r", "\r", "a", "", "a\rb"], strip_cr)
    assert got == ["a", "a\r", "", "a", "", "a\rb"]


def test_whitespace_tokens_keep_vertical_tab_and_nbsp(spark):
    got = one_column(spark, ["a\tb  c\fd\x0be f\r\ng", "", "   "], split_tokens)
    assert got == [["a", "b", "c", "d\x0be f", "g"], [], []]


def test_comma_tokens_drop_empties_but_keep_spaces(spark):
    got = one_column(spark, ["a,,b, ,", ",,,"], lambda c: split_tokens(c, ","))
    assert got == [["a", "b", " "], []]


def test_literal_split_keeps_empty_fields_and_regex_characters(spark):
    got = one_column(spark, ["a,,b,,", "x|y.z|", "p;q"], lambda c: split_literal(c, ","))
    assert got[0] == ["a", "", "b", "", ""]
    assert one_column(spark, ["x|y.z|"], lambda c: split_literal(c, "|")) == [["x", "y.z", ""]]
    assert one_column(spark, ["x.y"], lambda c: split_literal(c, ".")) == [["x", "y"]]


def test_java_trim_strips_control_and_space_only(spark):
    got = one_column(spark, ["\x00 D07\t\r", " Sales ", "   ", "a b"], java_trim)
    assert got == ["D07", " Sales", "", "a b"]


def test_bands_have_inclusive_upper_bounds(spark):
    df = spark.createDataFrame([(a,) for a in [-5, 0, 20, 21, 30, 31, 99, None]], "a int")
    assert [r[0] for r in df.select(assign_band("a")).collect()] == [0, 0, 0, 1, 1, 2, 2, None]


def test_text_before_last_marker(spark):
    got = one_column(spark, [";|961681", "a|b|3", "no-marker", "|5"], lambda c: before_last(c, "|"))
    assert got == [";", "a|b", "no-marker", ""]


def test_blank_line_includes_vertical_tab_and_cr(spark):
    got = one_column(spark, ["", " \t\r\f\x0b", " ", " x "], is_blank_line)
    assert got == [True, True, False, False]
