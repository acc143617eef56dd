"""Approximate queries against exact brute force, and the models on series
with a known answer (all series below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_iso_day
from panelspark.plans import models, quality, reports
from panelspark.plans.cleaning import clean_cases
from panelspark.sources.tables import locations, read_table


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_reporters_error_bounds(spark, sf001):
    feed = read_table(spark, sf001, "case_reports")
    approx = {r.report_date: r.distinct_codes for r in quality.approx_distinct_reporters(feed).collect()}
    exact = {
        r[0]: r[1]
        for r in feed.select(parse_iso_day("submission_date").alias("d"), "state")
        .where(F.col("d").isNotNull() & F.col("state").isNotNull())
        .groupBy("d")
        .agg(F.countDistinct("state"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_reporters_thresholds(spark, sf001):
    feed = read_table(spark, sf001, "case_reports")
    n = feed.count()
    exact = {r[0]: r[1] for r in feed.groupBy("state").count().collect()}
    got = {r.state: r.rows_estimate for r in quality.heavy_reporters(feed).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_approx_state_summary_rank_tolerance(spark, sf001):
    cases = clean_cases(read_table(spark, sf001, "case_reports"), locations(spark, sf001))
    got = {r.state_code: r for r in reports.approx_state_summary(cases).collect()}
    values: dict[str, list[float]] = {}
    for r in cases.select("state_code", "new_cases").where("new_cases is not null").collect():
        values.setdefault(r.state_code, []).append(r.new_cases)
    assert got.keys() == values.keys()
    for code, vals in values.items():
        vals.sort()
        n, row = len(vals), got[code]
        assert (row.n, row.min_value, row.max_value) == (n, vals[0], vals[-1])
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - target) <= slack for rk in ranks), (code, q, v)


def test_forecast_follows_a_linear_trend(spark):
    start = dt.date(2022, 1, 1)
    # a made-up series whose 7-day mean rises by exactly 2 a day
    rows = [("AA", start + dt.timedelta(days=i), 100.0 + 2 * i) for i in range(60)]
    cases = spark.createDataFrame(rows, "state_code string, report_date date, new_cases_7d_avg double")
    out = {r.horizon_day: r for r in models.case_forecast(cases).collect()}
    assert sorted(out) == list(range(1, 15))
    assert out[1].forecast_date == start + dt.timedelta(days=60)
    assert out[1].forecast_new_cases == pytest.approx(100 + 2 * 60, abs=1e-6)
    assert out[14].forecast_new_cases == pytest.approx(100 + 2 * 73, abs=1e-6)


def test_forecast_is_floored_at_zero(spark):
    start = dt.date(2022, 1, 1)
    rows = [("BB", start + dt.timedelta(days=i), max(0.0, 50.0 - 5 * i)) for i in range(10)]
    cases = spark.createDataFrame(rows, "state_code string, report_date date, new_cases_7d_avg double")
    assert all(r.forecast_new_cases >= 0 for r in models.case_forecast(cases).collect())


def test_uptake_curve_recovers_a_logistic(spark):
    start = dt.date(2021, 1, 1)
    k, r, mid = 72.0, 0.05, 150
    days = np.arange(0, 400, 3)
    pct = k / (1 + np.exp(-r * (days - mid)))
    rows = [("CC", start + dt.timedelta(days=int(d)), float(round(p, 2))) for d, p in zip(days, pct) if p > 0.01]
    vax = spark.createDataFrame(rows, "state_code string, report_date date, pct_fully_vaccinated double")
    fit = models.vax_uptake_curve(vax).collect()[0]
    assert fit.plateau_pct == pytest.approx(k, rel=0.03)
    assert fit.growth_per_day == pytest.approx(r, rel=0.1)
    assert abs((fit.midpoint_date - (start + dt.timedelta(days=mid))).days) <= 5
