"""Column functions on small hand-built rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmerge.functions import display_name, instant, normalized_email, normalized_phone, paris_text, referring_host
from feedmerge.functions.text import null_if_spelled

NAME_CASES = [
    ("jean-luc", "o'neil", "Jean-Luc O'Neil"),
    ("ÉLODIE", "d'ARC", "Élodie D'Arc"),
    (None, "mcDONALD", "Mcdonald"),
    ("", "a1b", "A1B"),
    ("ann", None, ""),
    ("ann", "", ""),
    ("ann ", "lee", "Ann Lee"),
    ("ann  ", "lee", "Ann  Lee"),
    (None, None, ""),
]


def test_display_name_rules(spark):
    df = spark.createDataFrame([(f, l) for f, l, _ in NAME_CASES], "first string, last string")
    got = [r[0] for r in df.select(display_name("first", "last")).collect()]
    assert got == [e for _, _, e in NAME_CASES]


def test_instants_compare_across_offsets(spark):
    # The second text is the later instant although its clock reads earlier.
    df = spark.createDataFrame(
        [("2024-10-27T02:30:00.000+02:00",), ("2024-10-27T02:10:00.000+01:00",), ("None",), ("nan",), ("",), (None,), ("junk",)],
        "t string",
    )
    rows = df.select("t", instant("t").alias("i")).collect()
    readable = [r for r in rows if r["i"] is not None]
    assert len(readable) == 2
    assert max(readable, key=lambda r: r["i"])["t"] == "2024-10-27T02:10:00.000+01:00"


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_paris_text_truncates_and_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([("2024-07-01T10:00:00.123999Z",), ("2024-01-15T23:59:59.999999Z",)], "t string")
        got = [r[0] for r in df.select(paris_text(instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-07-01 12:00:00.123", "2024-01-16 00:59:59.999"]


def test_referring_host(spark):
    cases = [
        ("https://CAREERS.Example.com/jobs?x=1", "careers.example.com"),
        ("  www.site.example#frag ", "www.site.example"),
        ("android-app://com.app/path", "com.app"),
        ("host.example?q=http://other", "host.example"),
        ("   ", "(none)"),
        (None, "(none)"),
    ]
    df = spark.createDataFrame(cases, "s string, e string")
    assert [(r[0], r[1]) for r in df.select(referring_host("s"), "e").collect()] == [(e, e) for _, e in cases]


def test_contact_normalisation(spark):
    df = spark.createDataFrame(
        [(" Ann@Mail.EXAMPLE\t", "+33 (0)6 12-34"), ("None", "12 34"), ("", None), ("nan", "1234567")],
        "e string, p string",
    )
    got = df.select(normalized_email("e"), normalized_phone("p")).collect()
    assert [tuple(r) for r in got] == [("ann@mail.example", "330612 34".replace(" ", "")), (None, None), (None, None), (None, "1234567")]


def test_null_spellings_only_exact(spark):
    df = spark.createDataFrame([("None",), ("nan",), ("",), (None,), ("none",), ("NaN",), (" ",)], "v string")
    assert [r[0] for r in df.select(null_if_spelled("v")).collect()] == [None, None, None, None, "none", "NaN", " "]
