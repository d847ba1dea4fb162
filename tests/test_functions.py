"""Column functions: missing markers, digit checks, release dates, message parts, tokens."""

import datetime as dt

from pyspark.sql import functions as F

from modelyard.functions.dates import parse_release_date
from modelyard.functions.strings import is_ascii_digits, is_missing, null_if_missing


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_missing_markers_are_exact(spark):
    values = [None, "", "null", "NULL", " ", "none", " F", "x"]
    assert _one_col(spark, values, is_missing) == [True, True, True, False, False, False, False, False]
    assert _one_col(spark, values, null_if_missing) == [None, None, None, "NULL", " ", "none", " F", "x"]


def test_ascii_digits(spark):
    values = [None, "", "null", "NULL", " ", "-1", "1.5", "12\n", "١٢", "007", "9" * 20,
              "01234-5678", " 123"]
    expected = [False, False, False, False, False, False, False, False, False, True, True, False, False]
    assert _one_col(spark, values, is_ascii_digits) == expected


def test_release_dates_are_strict(spark):
    values = ["01-Jan-1995", "1-Feb-1996", "31-Feb-1996", "00-Jan-2001", "1997", "12/05/1998",
              "null", "", None, " 01-Jan-1995", "01-jan-1995", "29-Feb-1996", "29-Feb-1997"]
    got = _one_col(spark, values, parse_release_date)
    assert got == [dt.date(1995, 1, 1), dt.date(1996, 2, 1), None, None, None, None, None, None, None,
                   None, None, dt.date(1996, 2, 29), None]


# Made-up messages for the test: folded, repeated and CRLF headers.
MESSAGES = [
    "Subject: first\nFrom: a@b.example\nSubject: second\nX-Folded: one\n\ttwo\nLines: 2\n\nbody one\n\nend\n",
    "From: c@d.example\r\nSubject: crlf\r\nLines: x1\r\n\r\nline\r\n",
    "From: no body here\nSubject: s",
    "\nstarts with a blank line\n",
]
