"""Versions, corrections and rebuilt tables on hand-worked deliveries, and against slow plain versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from panelspark.plans import cleaning_runs, history, progress, stored_reports, warehouse, withdrawals
from panelspark.plans.cleaning import clean_cases
from panelspark.session import new_work_dir
from panelspark.sources import api_pages
from panelspark.sources.api_pages import paged_json_records
from panelspark.sources.feeds import CASES
from panelspark.sources.table_store import TableStore, upsert
from panelspark.sources.tables import locations, read_table

FEED = "src_seq long, fetched_at timestamp, submission_date string, state string, tot_cases string, new_case string, tot_death string, new_death string"


def day(n: int) -> dt.date:
    return dt.date(2021, 3, n)


@pytest.fixture(scope="module")
def domain(spark):
    return spark.createDataFrame([("CA", 1000), ("NY", 100), ("US", None)], "state_code string, population long")


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up deliveries of one report day; the last row is a copy, and one lands late with an older number."""
    rows = [
        (1, 2, "CA", "5"), (2, 2, "NY", "7"), (4, 3, "CA", "8"), (3, 4, "CA", "6"), (5, 5, "CA", "x"),
        (6, 6, "CA", "8"), (7, 6, "US", "99"), (8, 6, "ZZ", "1"), (6, 6, "CA", "8"),
    ]
    made = [(seq, dt.datetime(2021, 3, landed, 12), "2021-03-01", code, "50", new, None, None) for seq, landed, code, new in rows]
    return spark.createDataFrame(made, FEED)


def test_triangle_shows_what_was_known_after_each_lag(feed, domain):
    found = {r.lag_days: r for r in history.reporting_triangle(feed, domain).collect()}
    known = {lag: (r.known_cases, r.codes_known) for lag, r in found.items()}
    # The delivery that lands after 3 days is older than the one known by then.
    assert known == {1: (12.0, 2), 2: (15.0, 2), 3: (15.0, 2), 4: (7.0, 2), 5: (15.0, 2)}
    assert found[4].final_cases == 15.0 and found[4].known_share == 7 / 15


def test_versions_begin_where_figures_change(feed, domain):
    rows = history.case_report_versions(feed, domain).where("state_code = 'CA'").orderBy("version").collect()
    # In order of src_seq: 5, 6, 8, not a number, 8 again (delivered twice).
    assert [(r.version, r.new_cases, r.deliveries, r.first_src_seq) for r in rows] == [
        (1, 5.0, 1, 1), (2, 6.0, 1, 3), (3, 8.0, 1, 4), (4, None, 1, 5), (5, 8.0, 1, 6),
    ]
    assert [r.valid_to for r in rows] == [*[r.valid_from for r in rows[1:]], None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilt_cases_equal_upserts_attempt_by_attempt(spark, data_root, scale):
    data = os.path.join(data_root, scale)
    pages, domain = read_table(spark, data, "api_pages"), locations(spark, data)
    records = paged_json_records(pages).where("endpoint = 'cases'").cache()
    began = {r.attempt_id: r.began_at for r in history.attempt_order(pages).collect()}
    attempts = [r.attempt_id for r in records.select("attempt_id").distinct().collect()]
    table = {}
    for attempt in sorted(attempts, key=lambda a: (began[a], a)):
        cleaned = clean_cases(records.where(F.col("attempt_id") == attempt), domain).drop("population")
        table |= {row[:2]: (*row, attempt) for row in spark_rows(cleaned)}
    root = new_work_dir(spark, "test_rebuilt")
    assert table
    for _ in range(2):  # the second time into a table that holds the result
        assert_same_rows(spark_rows(history.rebuild_cases(spark, pages, domain, root)), list(table.values()), scale)


def test_fallback_drift_lists_differing_values(spark, domain, caplog):
    pages = [
        (1, "cases", 0, 10, 200, dt.datetime(2021, 3, 5), '[{"submission_date":"2021-03-01","state":"CA","tot_cases":"5"}]'),
        (2, "cases", 0, 10, 200, dt.datetime(2021, 3, 4), '[{"submission_date":"2021-03-01","state":"CA","tot_cases":"4"}]'),
        (3, "vax_national", 0, 10, 200, dt.datetime(2021, 3, 4), '[{"date":"2021-03-01","booster_cum":"-1"}]'),
    ]
    schema = "attempt_id long, endpoint string, page_offset long, page_limit int, http_status int, fetched_at timestamp, body string"
    landed = spark.createDataFrame([(1, "2021-03-01", "CA", "7", "3")], "src_seq long, submission_date string, state string, tot_cases string, new_case string")
    none = spark.createDataFrame([], "src_seq long, date string, location string")
    with caplog.at_level("INFO", "panelspark"):
        found = history.fallback_drift(
            spark, spark.createDataFrame(pages, schema), {"cases": landed, "vax_state": none, "vax_national": none}, domain
        ).collect()
    assert "cases: 4 values compared with the fallback, 2 differ" in caplog.text
    assert {(r.feed, r.state_code, r.measure, r.api_value, r.fallback_value, r.in_fallback) for r in found} == {
        ("cases", "CA", "total_cases", 5.0, 7.0, True),
        ("cases", "CA", "new_cases", None, 3.0, True),
        *[("vax_national", "US", m, None, None, False) for m in ("doses_administered", "fully_vaccinated", "boosters")],
    }


def test_surges_end_at_low_or_missing_means_not_at_missing_days(spark):
    means = {1: 1.0, 2: 20.0, 5: 30.0, 6: 30.0, 7: None, 8: 15.0, 9: 1.0, 10: 15.0}
    rows = [(day(n), "CA", 10.0, mean, 100_000) for n, mean in means.items()] + [(day(1), "GU", 1.0, 99.0, None)]
    cases = spark.createDataFrame(rows, "report_date date, state_code string, new_cases double, new_cases_7d_avg double, population long")
    found = sorted(map(tuple, progress.surge_periods(cases).collect()))
    assert found == [
        ("CA", day(2), day(6), 3, 30.0, 30.0, day(5), False),
        ("CA", day(8), day(8), 1, 10.0, 15.0, day(8), False),
        ("CA", day(10), day(10), 1, 10.0, 15.0, day(10), True),
    ]


def test_case_rows_take_the_latest_known_vaccination_level(spark):
    cases = [(day(n), "CA", 2.0, 1.0, 1000) for n in (1, 3, 5, 9)] + [(day(3), "CA", None, 1.0, 1000), (day(3), "US", 9.0, 9.0, 9)]
    vax = [(day(3), "CA", 41.0), (day(4), "CA", None), (day(9), "CA", 100.0), (day(1), "NY", 50.0)]
    found = progress.case_rate_by_vax_level(
        spark.createDataFrame(cases, "report_date date, state_code string, new_cases double, new_deaths double, population long"),
        spark.createDataFrame(vax, "report_date date, state_code string, pct_fully_vaccinated double"),
    ).collect()
    assert {(r.vax_level, r.code_days, r.person_days, r.cases_per_100k) for r in found} == {
        ("unknown", 1, 1000, 200.0), ("40", 2, 2000, 200.0), ("90", 1, 1000, 200.0),
    }


def test_weekly_doses_reach_back_over_weeks_without_a_total(spark):
    rows = [(day(1), 10.0), (day(7), None), (day(8), None), (day(15), 30.0), (day(22), 20.0)]
    vax = spark.createDataFrame([("CA", *r) for r in rows], "state_code string, report_date date, doses_administered double")
    found = sorted(map(tuple, progress.weekly_doses(vax).collect()))
    assert found == [
        ("CA", day(1), 10.0, None, None, 2), ("CA", day(8), None, None, None, 1),
        ("CA", day(15), 30.0, 20.0, 2, 1), ("CA", day(22), 20.0, 0.0, 1, 1),
    ]


def test_reports_need_the_stored_tables_only(spark, data_root):
    data, root = os.path.join(data_root, "sf0.01"), new_work_dir(spark, "test_stored_reports")
    early, late = F.col("load_run") <= 600, F.col("load_run") > 600
    assert stored_reports.load_landed_runs(spark, data, root, early)
    first = stored_reports.stored_reports(spark, root).collect()
    assert stored_reports.load_landed_runs(spark, data, root, late)
    found = {(r.report, r.item, r.measure): r.value for r in stored_reports.stored_reports(spark, root).collect()}
    assert len(found) > len(first)
    cases = warehouse.read_star_table(spark, root, "fact_cases").collect()
    days = {r.report_date for r in cases}
    assert {item for report, item, _ in found if report == "national_cases_trend"} == {str(d) for d in days}
    last = max(days)
    total = sum(r.new_cases or 0 for r in cases if r.report_date == last)
    assert found["national_cases_trend", str(last), "new_cases"] == total
    top = {item for report, item, _ in found if report == "top_states_cases"}
    best = {}
    for r in cases:
        best[r.state_code] = max(best.get(r.state_code, -1), r.total_cases or -1)
    assert top == set(sorted(best, key=lambda c: (-best[c], c))[:15])


def test_a_refused_load_is_reported_and_writes_nothing(spark, data_root, caplog):
    # At this scale the API's cases lack codes that its vaccinations have.
    root = new_work_dir(spark, "test_refused")
    rows = warehouse.run_etl(spark, os.path.join(data_root, "sf0.001"), root).collect()
    assert [r.loaded for r in rows] == [False] * 3
    assert all(r.rows_read == r.null_keys + r.unknown_codes + r.duplicates_removed + r.rows_out for r in rows)
    assert "load refused, nothing written: fact_vax_state: code missing from dim_state" in caplog.text
    assert all(warehouse.read_star_table(spark, root, s.name).count() == 0 for s in warehouse.STAR_TABLES)


def test_withdrawn_runs_leave_the_table_as_if_they_never_landed(spark, domain):
    made = [
        (1, 1, "2021-03-01", "CA", "10"), (2, 2, "2021-03-02", "CA", "30"), (3, 2, "2021-03-01", "CA", "90"),
        (4, 2, "2021-02-01", "NY", "5"), (5, 3, "2021-03-03", "CA", None),
    ]
    feed = spark.createDataFrame(made, "src_seq long, load_run int, submission_date string, state string, tot_cases string")
    root = new_work_dir(spark, "test_withdrawn")
    store = TableStore(spark, root)
    store.create_if_absent([warehouse.FACT_CASES])
    upsert(store, warehouse.FACT_CASES, clean_cases(feed, domain))
    found = withdrawals.withdraw_landing_runs(spark, root, feed, domain, 2, 2).collect()
    totals = {(r.report_date, r.state_code): (r.before_value, r.after_value, r.removed) for r in found if r.measure == "total_cases"}
    assert totals == {
        (day(1), "CA"): (90.0, 10.0, False),
        (day(2), "CA"): (30.0, None, True),
        (day(3), "CA"): (30.0, 10.0, False),
        (dt.date(2021, 2, 1), "NY"): (5.0, None, True),
    }
    assert len([r for r in found if r.removed]) == 2 * 8
    left = spark_rows(warehouse.read_star_table(spark, root, "fact_cases"))
    assert_same_rows(left, spark_rows(clean_cases(feed.where("load_run <> 2"), domain).drop("population")))
    assert withdrawals.withdraw_landing_runs(spark, root, feed, domain, 2, 2).isEmpty()


def test_cleaning_logs_dropped_rows_and_missing_values(feed, domain, caplog):
    with caplog.at_level("INFO", "panelspark"):
        cleaning_runs.logged_run(feed, CASES, domain, clean_cases(feed, domain))
    assert "cases: read 9, null keys 0, unknown codes 1, duplicates 5, out 3" in caplog.text
    assert "cases: 33.3% NULL in population" in caplog.text
    assert "NULL in total_cases:" not in caplog.text


def test_extraction_logs_the_rows_of_each_feed(spark, data_root, caplog):
    with caplog.at_level("INFO", "panelspark"):
        bundle = api_pages.extract_feeds_job(spark, os.path.join(data_root, "sf0.01"))
    for feed, source, n in bundle.groupBy("feed", "source").count().collect():
        assert f"extracted {feed}: {n} rows from {source}" in caplog.text


def test_failed_attempts_are_logged_with_their_first_bad_page(spark, caplog):
    now = dt.datetime(2021, 3, 5)
    pages = [
        (1, "cases", 0, 1, 200, now, '[{"state":"CA"}]'), (1, "cases", 1, 1, 500, now, None), (1, "cases", 2, 1, 200, now, "x"),
        (2, "vax_state", 0, 1, 200, now, "{"), (3, "cases", 0, 1, 200, now, "[]"), (4, "cases", 0, 1, 200, now, '[{"state":"CA"}]'),
    ]
    schema = "attempt_id long, endpoint string, page_offset long, page_limit int, http_status int, fetched_at timestamp, body string"
    api_pages.log_failed_attempts(spark.createDataFrame(pages, schema))
    assert sorted(r.getMessage() for r in caplog.records if r.name == "panelspark") == [
        "attempt 1 (cases) failed: http_error, first bad page 1",
        "attempt 2 (vax_state) failed: bad_body, first bad page 0",
        "attempt 4 (cases) failed: no_short_page, first bad page None",
    ]
