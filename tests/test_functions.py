"""Scalar edge cases of the parsers, run as small DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemetric.functions import text
from cinemetric.operators.enrich import decode_replies

TITLES = [
    ("Amber Road (1995)", 1995, 1990, "Amber Road"),
    ("Amber Road (1995) ", None, None, "Amber Road (1995)"),
    ("Amber Road", None, None, "Amber Road"),
    ("Tide (Marea) (2001)", 2001, 2000, "Tide (Marea)"),
    ("Twice (1990) (1991)", 1991, 1990, "Twice (1990)"),
    ("Serial (2006-2007)", None, None, "Serial (2006-2007)"),
    ("Tight(1999)", 1999, 1990, "Tight"),
    ("(1984)", 1984, 1980, ""),
    ("Zero (0000)", 0, 0, "Zero"),
    ("\tPad\t (1970)", 1970, 1970, "Pad"),
    ("LF (1995)\n", 1995, 1990, "LF"),
    ("CR (1995)\r", None, None, "CR (1995)"),
    ("　Wide (2001)", 2001, 2000, "Wide"),
]


def test_title_parsing(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "title string")
    year = text.release_year(F.col("title"))
    got = df.select(year, text.decade(year), text.clean_title(F.col("title"))).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in TITLES]


GENRES = [
    ("B|A", ["B", "A"]),
    (" A | B ", ["A", "B"]),
    ("A||B|", ["A", "B"]),
    ("A|A", ["A", "A"]),
    ("A|(no genres listed)", ["A"]),
    ("(no genres listed)", []),
    ("", []),
    (None, []),
]


def test_genre_tokens(spark):
    df = spark.createDataFrame(GENRES, "g string, expected array<string>")
    for r in df.select(text.genre_token_array(F.col("g")).alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


MONEY = [
    ("$1,234,567", 1234567),
    ("$3,000,000,000", 3000000000),
    ("$0", 0),
    ("$-5", -5),
    ("$ 12 ", 12),
    ("$$1,2", 12),
    ("$12.50", None),
    ("$", None),
    (" $5", None),
    ("1234", None),
    ("N/A", None),
    ("$99999999999999999999", None),
    (None, None),
]


def test_box_office(spark):
    df = spark.createDataFrame(MONEY, "v string, expected long")
    for r in df.select(text.box_office_amount(F.col("v")).alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


SCORES = [("8.3", 8.3), (" 6.1", 6.1), ("7.5/10", 7.5), ("N/A", 0.0), ("NaN", 0.0), ("", 0.0), (None, None)]


def test_numeric_prefix(spark):
    df = spark.createDataFrame(SCORES, "v string, expected double")
    for r in df.select(text.numeric_prefix(F.col("v")).alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


REPLIES = [
    (200, '{"Response":"True","Director":"R. Vale"}', True, "R. Vale"),
    (200, '{"Response":"True"}', True, "N/A"),
    (200, '{"Response":"True","Director":null}', True, None),
    (200, '{"Response":true,"Director":"R. Vale"}', False, "N/A"),
    (200, '{"Response":"False"}', False, "N/A"),
    (200, "not json", False, "N/A"),
    (200, '{"Response":"True","Director":"R. Vale"', False, "N/A"),
    (401, '{"Response":"True","Director":"R. Vale"}', False, "N/A"),
    (None, None, False, "N/A"),
    (200, '{"Response":"True","Director":7}', True, "7"),
    (200, '{"Response":"True","Director":"R. Vale"} more', False, "N/A"),
    (200, '{"Response":"True","Director":"R. Vale"}] more', False, "N/A"),
    (200, '{"Response":"True","Director":"R. Vale"},{"end":"1"}] more', False, "N/A"),
]


@pytest.mark.parametrize("status,body,hit,director", REPLIES)
def test_reply_decoding(spark, status, body, hit, director):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    row = decode_replies(df).first()
    assert row["hit"] is hit
    assert row["Director"] == director


def test_runtime_minutes(spark):
    df = spark.createDataFrame([("81 min",), ("81 min ",), ("1h 20min",), ("N/A",), (None,)], "v string")
    got = [r[0] for r in df.select(text.runtime_minutes(F.col("v"))).collect()]
    assert got == [81, None, None, None, None]
