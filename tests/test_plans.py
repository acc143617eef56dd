"""Plan shape: what reaches the scan, where the shuffles are, no Python in hot paths."""

from __future__ import annotations

import os

import pytest

from panelspark.plans import cleaning, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cleaning_limits_each_day_before_the_shuffle(spark, sf001):
    plan = plan_of(cleaning.clean_cases_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BatchEvalPython" not in plan


def test_drill_down_pushes_the_code_to_the_scan(spark, sf001):
    plan = plan_of(reports.state_series_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CA)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(reports.national_vax_trend_job(spark, sf001))
    assert "load_run" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_fixed_small_tables_are_broadcast(spark, sf001):
    plan = plan_of(reports.rollup_reconciliation_job(spark, sf001))
    assert "BroadcastExchange" in plan


def test_clustered_read_skips_other_months(spark, sf001):
    from panelspark.plans.cleaning import clean_cases_job
    from panelspark.plans.warehouse import clustered_write, read_clustered
    from panelspark.session import new_work_dir

    path = new_work_dir(spark, "test_clustered")
    cases = clean_cases_job(spark, sf001)
    clustered_write(cases, path)
    df = read_clustered(spark, path, cases.schema, code="CA", start="2022-01-10", end="2022-02-20")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(report_month" in plan
    assert "EqualTo(state_code,CA)" in plan
    months = {r.report_month for r in df.select("report_month").distinct().collect()}
    assert months == {"2022-01", "2022-02"}
    assert df.count() == cases.where("state_code = 'CA' and report_date between '2022-01-10' and '2022-02-20'").count()


def test_revisions_take_one_grouping(spark, sf001):
    from panelspark.plans.quality import report_revisions_job

    plan = plan_of(report_revisions_job(spark, sf001))
    assert "src_seq" not in "".join(line for line in plan.split("\n") if "Exchange hashpartitioning" in line)


def test_forecast_rows_group_each_day_before_it_is_handed_to_mondays(spark, sf001):
    from panelspark.plans.recent_days import _weeks_around
    from panelspark.sources.tables import read_table

    plan = plan_of(_weeks_around(read_table(spark, sf001, "case_reports"), "2021-02-01", "2023-06-19"))
    assert "HashAggregate" in plan.split("Generate")[1] and "SortAggregate" not in plan


def test_cleaning_parses_each_measure_once(spark):
    from panelspark.functions.parsing import DECIMAL_PATTERN
    from panelspark.sources.feeds import CASES

    raw = spark.createDataFrame([], ", ".join(["src_seq long", *[f"{c} string" for c in CASES.raw_columns]]))
    assert plan_of(cleaning.parse_feed(raw, CASES)).count(DECIMAL_PATTERN) == len(CASES.measures)
