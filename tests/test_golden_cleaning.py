"""Hand-derived expectations for the cleaning rules and the reports on top.

All feed rows below are made up for the tests; the populations are those of
a two-state toy domain.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelspark.plans import cleaning, quality, reports
from panelspark.sources.feeds import CASES, VAX_NATIONAL, VAX_STATE

D = dt.date
N = None


def day(n: int) -> str:
    return f"2021-01-{n:02d}T00:00:00.000"


@pytest.fixture(scope="module")
def domain(spark):
    rows = [("WY", 578759), ("VT", 623989), ("GU", None), ("US", None)]
    return spark.createDataFrame(rows, "state_code string, population bigint")


@pytest.fixture(scope="module")
def cases_feed(spark):
    # src_seq, day, state, tot_cases, new_case, tot_death, new_death (made up for the test)
    rows = [
        (1, day(1), "WY", "100", N, "1", "1"),
        (2, day(2), "WY", "110", N, "1", "0"),
        (3, day(3), "WY", "105", "-5", "2", "1"),
        (4, day(4), "WY", "abc", "7", "2", "0"),
        (5, day(5), "WY", N, N, "2", "0"),
        (6, day(6), "WY", "-1", "4", "2", "0"),
        (7, day(7), "WY", N, N, "2", "0"),
        (8, day(8), "WY", "150", N, "3", N),
        (9, day(12), "WY", "160", "10", "3", "0"),
        (10, day(12), "WY", "165", N, "3", "0"),
        (11, "not-a-date", "WY", "1", "1", "1", "1"),
        (12, day(1), N, "1", "1", "1", "1"),
        (13, day(1), "ZZ", "1", "1", "1", "1"),
        (14, day(1), "wy", "1", "1", "1", "1"),
        (15, day(1), "GU", "50", "50", "0", "0"),
        (16, day(1), "US", "1000", "1000", "10", "10"),
        (17, day(1), "VT", "20", "20", "0", "0"),
    ]
    schema = "src_seq long, " + ", ".join(f"{c} string" for c in CASES.raw_columns)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def vax_state_feed(spark):
    # location, day, series_complete_cum; other counters absent (made up for the test)
    rows = [(1, day(1), "WY", "300000")]
    rows += [(1 + i, day(1 + i), "WY", N) for i in range(1, 9)]
    rows += [(10, day(10), "WY", "600000"), (11, day(9), "VT", "400000"), (12, day(10), "GU", "1000")]
    return spark.createDataFrame(rows, "src_seq long, date string, location string, series_complete_cum string")


@pytest.fixture(scope="module")
def vax_national_feed(spark):
    # src_seq, day, administered_cum (made up for the test)
    rows = [(1, day(1), "100"), (2, day(2), "105"), (3, day(3), N), (4, day(4), "90"), (5, day(5), "120"), (6, day(5), "131")]
    return spark.createDataFrame(rows, "src_seq long, date string, administered_cum string")


@pytest.fixture(scope="module")
def clean(spark, cases_feed, vax_state_feed, vax_national_feed, domain):
    return {
        "cases": cleaning.clean_cases(cases_feed, domain).cache(),
        "vax_state": cleaning.clean_vax_state(vax_state_feed, domain).cache(),
        "vax_national": cleaning.clean_vax_national(vax_national_feed).cache(),
    }


def test_clean_cases_golden(clean):
    got = {(r.state_code, r.report_date.day): tuple(r)[2:] for r in clean["cases"].collect()}
    # total, new, total deaths, new deaths, 7d cases, 7d deaths, population, cases/100k, deaths/100k
    expected = {
        ("GU", 1): (50, 50, 0, 0, 50.0, 0.0, N, N, N),
        ("US", 1): (1000, 1000, 10, 10, 1000.0, 10.0, N, N, N),
        ("VT", 1): (20, 20, 0, 0, 20.0, 0.0, 623989, 3.21, 0.0),
        ("WY", 1): (100, N, 1, 1, N, 1.0, 578759, 17.28, 0.17),
        ("WY", 2): (110, 10, 1, 0, 10.0, 0.5, 578759, 19.01, 0.17),
        ("WY", 3): (105, 0, 2, 1, 5.0, 0.7, 578759, 18.14, 0.35),
        ("WY", 4): (105, 7, 2, 0, 5.7, 0.5, 578759, 18.14, 0.35),
        ("WY", 5): (105, N, 2, 0, 5.7, 0.4, 578759, 18.14, 0.35),
        ("WY", 6): (105, 4, 2, 0, 5.2, 0.3, 578759, 18.14, 0.35),
        ("WY", 7): (N, N, 2, 0, 5.2, 0.3, 578759, N, 0.35),
        ("WY", 8): (150, N, 3, 1, 5.2, 0.3, 578759, 25.92, 0.52),
        ("WY", 12): (165, 5, 3, 0, 4.0, 0.3, 578759, 28.51, 0.52),
    }
    assert got == expected


def test_audit_and_negatives(cases_feed, domain):
    audit = cleaning.cleaning_audit(cases_feed, CASES, domain).collect()[0]
    assert (audit.rows_read, audit.null_keys, audit.unknown_codes, audit.duplicates_removed, audit.rows_out) == (
        17, 2, 2, 1, 12,
    )
    negatives = {r.column_name: r.negatives for r in quality.negative_counts(cases_feed, domain).collect()}
    assert negatives == {"total_cases": 1, "new_cases": 1, "total_deaths": 0, "new_deaths": 0}


def test_clean_vax_state_golden(clean):
    got = {(r.state_code, r.report_date.day): (r.fully_vaccinated, r.pct_fully_vaccinated) for r in clean["vax_state"].collect()}
    expected = {("WY", 1): (300000, 51.84)}
    expected.update({("WY", d): (300000, 51.84) for d in range(2, 9)})
    expected.update({("WY", 9): (N, N), ("WY", 10): (600000, 100.0), ("VT", 9): (400000, 64.1), ("GU", 10): (1000, N)})
    assert got == expected


def test_clean_vax_national_golden(clean):
    got = {r.report_date.day: (r.doses_administered, r.daily_doses, r.daily_doses_7d_avg) for r in clean["vax_national"].collect()}
    assert got == {1: (100, N, N), 2: (105, 5, 5), 3: (105, 0, 2), 4: (90, 0, 2), 5: (131, 41, 12)}


def test_reports_golden(clean):
    cases, vax_state, national = clean["cases"], clean["vax_state"], clean["vax_national"]
    dim = cleaning.build_dimension(cases)
    trend = {r.report_date.day: (r.new_cases, r.new_cases_7d_avg) for r in reports.national_cases_trend(cases).collect()}
    assert trend[1][0] == 1070 and trend[1][1] == pytest.approx(356.6667, abs=1e-3)
    assert trend[2] == (10, 10.0)
    top = [tuple(r) for r in reports.top_states_cases(cases).collect()]
    assert top == [("US", 1000, 10), ("WY", 165, 3), ("GU", 50, 0), ("VT", 20, 0)]
    latest = [tuple(r) for r in reports.latest_vax_by_state(vax_state, dim).collect()]
    assert latest == [("WY", 100.0, 600000, 578759), ("GU", N, 1000, N)]
    comparison = [tuple(r) for r in reports.state_cases_vs_vax(cases, vax_state).collect()]
    assert comparison == [("WY", 28.51, 0.52, 100.0), ("VT", 3.21, 0.0, N), ("GU", N, N, N)]
    assert [tuple(r) for r in reports.kpi_totals(cases, national).collect()] == [(96, 3, 131, N)]
    complete = [tuple(r) for r in reports.cases_vs_vax_complete(cases, vax_state).collect()]
    assert complete == [("WY", 28.51, 0.52, 100.0)]
    summary = {r.statistic: r.new_cases for r in reports.state_summary(cases, "WY").collect()}
    assert summary == {"count": 5, "mean": 5.2, "std": 3.7, "min": 0, "25%": 4, "50%": 5, "75%": 7, "max": 10}


def test_kpi_display_formats(spark):
    kpis = spark.createDataFrame([(1234567.4, 0.0, None, 999.5)], "total_new_cases double, total_new_deaths double, total_doses double, total_fully_vax double")
    assert [tuple(r) for r in reports.kpi_display(kpis).collect()] == [("1,234,567", "N/A", "N/A", "1,000")]


def test_feed_without_measure_columns_still_cleans(spark, domain):
    # a feed that lacks every measure column (made up for the test)
    feed = spark.createDataFrame([(1, day(1), "WY")], "src_seq long, submission_date string, state string")
    rows = cleaning.clean_cases(feed, domain).collect()
    assert len(rows) == 1 and rows[0].total_cases is None and rows[0].population == 578759


def test_empty_feed_gives_empty_typed_tables(spark, domain):
    schema = "src_seq long, " + ", ".join(f"{c} string" for c in VAX_STATE.raw_columns)
    empty = spark.createDataFrame([], schema)
    out = cleaning.clean_vax_state(empty, domain)
    assert out.count() == 0 and out.columns == cleaning.CLEAN_VAX_STATE_COLUMNS
    nat = spark.createDataFrame([], "src_seq long, " + ", ".join(f"{c} string" for c in VAX_NATIONAL.raw_columns))
    assert cleaning.clean_vax_national(nat).count() == 0
