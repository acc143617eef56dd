"""Column functions: safe parsing, rounding, clipping, rates and formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelspark.functions import (
    capped_percent,
    clip_lower,
    clip_upper,
    format_count,
    monday_on_or_before,
    parse_iso_day,
    parse_measure,
    rate_per_100k,
    round_half_even,
    utc_date,
    utc_hour_start,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_iso_day(spark):
    values = [
        "2021-01-02T00:00:00.000", "2021-01-02", "2021-01-02T13:45:10", "2021-01-02T13:45",
        "2021-02-30T00:00:00.000", "2021-01-02Tjunk", "03/04/2021", "not-a-date", "", None,
        "2021-01-02T25:00:00", "2021-01", " 2021-01-02", "2031-01-01T00:00:00.000",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_iso_day("v")).collect()]
    d = dt.date
    assert got == [
        d(2021, 1, 2), d(2021, 1, 2), d(2021, 1, 2), d(2021, 1, 2),
        None, None, None, None, None, None,
        None, None, None, d(2031, 1, 1),
    ]


def test_parse_measure(spark):
    values = ["123", " 17", "17\t", "123.0", "1e3", "-5", "+4", ".5", "1.", "abc", "NaN", "1d", "2f", "1,234", "", "-", "n/a", None]
    got = [r[0] for r in one_col(spark, values).select(parse_measure("v")).collect()]
    assert got == [123.0, 17.0, 17.0, 123.0, 1000.0, -5.0, 4.0, 0.5, 1.0] + [None] * 9


def test_round_half_even_and_clip(spark):
    df = one_col(spark, [5.25, 5.35, 2.5, 3.5, -2.5, None], "double")
    got = [tuple(r) for r in df.select(round_half_even("v", 1), round_half_even("v", 0)).collect()]
    assert got == [(5.2, 5.0), (5.4, 5.0), (2.5, 2.0), (3.5, 4.0), (-2.5, -2.0), (None, None)]
    clipped = [tuple(r) for r in df.select(clip_lower("v", 0), clip_upper("v", 3)).collect()]
    assert clipped[-1] == (None, None)  # NULL stays NULL, unlike greatest/least
    assert clipped[4] == (0.0, -2.5) and clipped[3] == (3.5, 3.0)


def test_rates(spark):
    df = spark.createDataFrame([(100.0, 578759), (600000.0, 578759), (5.0, None), (None, 10)], "v double, p long")
    got = [tuple(r) for r in df.select(rate_per_100k("v", "p"), capped_percent("v", "p")).collect()]
    assert got == [(17.28, 0.02), (103670.09, 100.0), (None, None), (None, None)]


def test_format_count(spark):
    df = one_col(spark, [1234567.0, 0.0, None, 999.5, 12.0], "double")
    assert [r[0] for r in df.select(format_count("v")).collect()] == ["1,234,567", "N/A", "N/A", "1,000", "12"]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),), (dt.date(2021, 1, 10),)], "d date")
    assert [r[0] for r in df.select(monday_on_or_before("d")).collect()] == [
        dt.date(2020, 12, 28), dt.date(2021, 1, 4), dt.date(2021, 1, 4)
    ]
    # built while the session zone is UTC: the instant 2021-01-03 02:00 UTC
    ts = spark.createDataFrame([(dt.datetime(2021, 1, 3, 2, 0, 0),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = ts.select(
            utc_date("t"), F.date_format(utc_hour_start("t"), "HH"), F.to_date("t")
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # in New York it is still 2021-01-02 21:00; the UTC helpers ignore the session zone
    assert row[2] == dt.date(2021, 1, 2)
    assert row[0] == dt.date(2021, 1, 3)


def test_text_after_a_value_gives_null_and_never_raises(spark):
    # made-up feed values that end in line breaks of several kinds
    rows = [("12\u0085", "2021-01-02\n"), ("12\u2028", "2021-01-02\r\n"), ("12", "2021-01-02")]
    df = spark.createDataFrame(rows, "measure string, day string")
    out = [tuple(r) for r in df.select(parse_measure("measure"), parse_iso_day("day").cast("string")).collect()]
    assert out == [(None, None), (None, None), (12.0, "2021-01-02")]
