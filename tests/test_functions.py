"""Column cleaners and band labels on small rows that pin each rule."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidyflow.functions import (
    age_band,
    band,
    fill_missing_age,
    normalize_name,
    parse_currency,
    salary_band,
    strip_email_whitespace,
)


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_name_upper_cases_and_trims_spaces_only(spark):
    # Made-up names with padding, accents, a tab, a sharp s and a no-break space.
    names = ["  ada   lin  ", "zoë núñez-d'arc", "\ttab lead", "straße", " nbsp ", "   ", "", None]
    got = [r[0] for r in one_column(spark, names, "n string").select(normalize_name(F.col("n"))).collect()]
    assert got == ["ADA   LIN", "ZOË NÚÑEZ-D'ARC", "\tTAB LEAD", "STRASSE", " NBSP ", "", "", None]


def test_normalize_name_is_idempotent(spark):
    names = ["  Ünal  ", "straße ", "x\ty "]
    once = one_column(spark, names, "n string").select(normalize_name(F.col("n")).alias("n"))
    twice = once.select(normalize_name(F.col("n")).alias("n"))
    assert once.collect() == twice.collect()


def test_fill_missing_age_keeps_every_other_value(spark):
    got = one_column(spark, [None, 0, -5, 17, 999], "a int").select(fill_missing_age(F.col("a")).alias("a"))
    assert [r.a for r in got.collect()] == [0, 0, -5, 17, 999]
    assert dict(got.dtypes)["a"] == "int"


def test_fill_missing_age_keeps_64_bit_ages(spark):
    got = one_column(spark, [None, 40], "a bigint").select(fill_missing_age(F.col("a")).alias("a"))
    assert dict(got.dtypes)["a"] == "bigint"
    assert [r.a for r in got.collect()] == [0, 40]


def test_strip_email_whitespace_deletes_ascii_whitespace_and_keeps_case(spark):
    # Made-up addresses with spaces, tabs and other ASCII whitespace inside.
    emails = [" U1 @\tExample.org ", "a\nb\u000bc\fd\re@x", "keep nbsp@x", "", None, "@"]
    got = [r[0] for r in one_column(spark, emails, "e string").select(strip_email_whitespace(F.col("e"))).collect()]
    assert got == ["U1@Example.org", "abcde@x", "keep nbsp@x", "", None, "@"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$65,000", 65000.0),
        ("$65000", 65000.0),
        ("65000", 65000.0),
        ("$65,000.00", 65000.0),
        ("$65,000.25", 65000.25),
        (" $65,000 ", 65000.0),
        ("\t$1,000\t", 1000.0),
        ("-$1,500", -1500.0),
        ("$0", 0.0),
        ("65.000,00", 65.0),
        ("1e5", 100000.0),
        ("+12", 12.0),
        (".5", 0.5),
        ("Infinity", math.inf),
        ("-Infinity", -math.inf),
        ("n/a", None),
        ("", None),
        ("TBD", None),
        ("USD 52,000", None),
        ("-", None),
        ("5000d", None),
        ("0x1p3", None),
        ("1_000", None),
        ("65 000", None),
        ("$33,438 (gross, before the annual adjustment)", None),
        (None, None),
    ],
)
def test_parse_currency(spark, text, expected):
    got = one_column(spark, [text], "s string").select(parse_currency(F.col("s"))).first()[0]
    assert got == expected


def test_parse_currency_reads_nan(spark):
    got = one_column(spark, ["NaN"], "s string").select(parse_currency(F.col("s"))).first()[0]
    assert math.isnan(got)


def test_parse_currency_accepts_numeric_input(spark):
    got = one_column(spark, [65000.25, None], "s double").select(parse_currency(F.col("s"))).collect()
    assert [r[0] for r in got] == [65000.25, None]


def test_parse_currency_never_fails_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    rows = one_column(spark, ["abc", "$1,2,3", "--1"], "s string").select(parse_currency(F.col("s"))).collect()
    assert [r[0] for r in rows] == [None, 123.0, None]


@pytest.mark.parametrize(
    "salary, label",
    [(1.0, "Low"), (49999.75, "Low"), (50000.0, "Medium"), (99999.75, "Medium"), (100000.0, "High"),
     (999999.0, "High"), (None, "High"), (float("nan"), "High"), (-1500.0, "Low")],
)
def test_salary_band_bounds(spark, salary, label):
    got = one_column(spark, [salary], "s double").select(salary_band(F.col("s"))).first()[0]
    assert got == label


def test_salary_band_with_reversed_cuts_has_no_medium(spark):
    values = [10.0, 40000.0, 55000.0, 70000.0]
    got = one_column(spark, values, "s double").select(salary_band(F.col("s"), 60000, 30000)).collect()
    assert [r[0] for r in got] == ["Low", "Low", "Low", "High"]


@pytest.mark.parametrize(
    "age, label",
    [(18, "Young"), (29, "Young"), (30, "Middle"), (49, "Middle"), (50, "Senior"), (70, "Senior"),
     (0, "Young"), (-5, "Young"), (999, "Senior")],
)
def test_age_band_bounds(spark, age, label):
    got = one_column(spark, [age], "a int").select(age_band(F.col("a"))).first()[0]
    assert got == label


def test_band_needs_one_more_label_than_cuts():
    with pytest.raises(ValueError):
        band(F.lit(1), (1, 2), ("a", "b"))


def test_strict_parse_raises_on_unreadable_text(spark):
    ok = one_column(spark, ["$1,000", None], "s string").select(parse_currency(F.col("s"), strict=True)).collect()
    assert [r[0] for r in ok] == [1000.0, None]
    with pytest.raises(Exception, match="unreadable amount: n/a"):
        one_column(spark, ["n/a"], "s string").select(parse_currency(F.col("s"), strict=True)).collect()
