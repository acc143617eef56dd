"""Paged API attempts: success rules, record positions, fallbacks, landing.

Every page body below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from panelspark.session import new_work_dir
from panelspark.sources import api_landing, api_pages

T0 = dt.datetime(2023, 1, 1, 0, 0, 0)
PAGE_SCHEMA = (
    "attempt_id long, endpoint string, page_offset long, page_limit int, http_status int, "
    "fetched_at timestamp, body string"
)


def record(i: int, **extra) -> dict:
    rec = {"submission_date": f"2021-01-{i + 1:02d}T00:00:00.000", "state": "WY", "tot_cases": str(100 + i)}
    rec.update(extra)
    return rec


def pages_of(attempt: int, records: list[dict], limit: int = 2, minutes: int = 0, fail_at: int | None = None):
    rows, offset, page = [], 0, 0
    while True:
        chunk = records[offset : offset + limit]
        status = 500 if fail_at == page else 200
        body = json.dumps(chunk) if status == 200 else "Internal error"
        rows.append((attempt, "cases", offset, limit, status, T0 + dt.timedelta(minutes=minutes, seconds=page), body))
        if len(chunk) < limit or status != 200:
            return rows
        offset += limit
        page += 1


@pytest.fixture(scope="module")
def pages(spark):
    rows = []
    rows += pages_of(1, [record(i) for i in range(5)], minutes=5)  # 2, 2, 1
    rows += pages_of(2, [record(i) for i in range(4)])  # 2, 2, then []
    rows += pages_of(3, [record(0), {"submission_date": "x", "extra_key": "1"}, record(2)])
    rows += pages_of(4, [record(i) for i in range(5)], fail_at=1)
    rows += pages_of(5, [])
    rows.append((6, "cases", 0, 2, 200, T0, json.dumps([record(0), record(1)])))  # never closed
    rows.append((7, "cases", 0, 2, 200, T0 + dt.timedelta(minutes=10), '[{"state": "WY"'))  # cut off mid-JSON
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_records_and_positions(pages):
    recs: dict[int, list] = {}
    for r in api_pages.paged_json_records(pages).collect():
        recs.setdefault(r.attempt_id, []).append(r)
    assert sorted(recs) == [1, 2, 3]  # 4 failed, 5 is [] only, 6 never closed, 7 cut off
    assert sorted(r.src_seq for r in recs[1]) == [0, 1, 2, 3, 4]
    assert sorted(r.src_seq for r in recs[2]) == [0, 1, 2, 3]
    odd = sorted(recs[3], key=lambda r: r.src_seq)[1]
    assert odd.state is None and odd.tot_cases is None and odd.submission_date == "x"
    assert all(r.location is None and r.date is None for r in recs[1])


def test_attempt_summary(pages):
    status = {r.attempt_id: (r.status, r.pages, r.records) for r in api_pages.fetch_attempt_summary(pages).collect()}
    assert status[1] == ("ok", 3, 5)
    assert status[2] == ("ok", 3, 4)
    assert status[4][0] == "http_error"
    assert status[5] == ("ok", 1, 0)
    assert status[6][0] == "bad_body" and status[7][0] == "bad_body"
    bad = {(r.attempt_id, r.page_offset): r.reason for r in api_pages.bad_pages(pages).collect()}
    assert bad == {(4, 2): "http_error", (7, 0): "bad_body"}


def test_schema_drift(spark, pages):
    drift = {(r.endpoint, r.field): (r.records_with_field, r.declared) for r in api_pages.page_schema_drift(spark, pages).collect()}
    assert drift[("cases", "extra_key")][1] is False and drift[("cases", "extra_key")][0] == 1
    assert drift[("cases", "new_case")] == (0, True)
    assert drift[("vax_state", "location")] == (0, True)


def test_extract_feeds_fallback(spark, pages):
    fallback_cases = spark.createDataFrame(
        [(10, "2021-01-01T00:00:00.000", "VT", "5", "1", "0", "0")] * 2,
        "src_seq long, submission_date string, state string, tot_cases string, new_case string, tot_death string, new_death string",
    )
    empty_state = spark.createDataFrame([], "src_seq long, date string, location string")
    empty_nat = spark.createDataFrame([], "src_seq long, date string")
    fallbacks = {"cases": fallback_cases, "vax_state": empty_state, "vax_national": empty_nat}
    # the newest cases attempt (7, cut off) failed: the fallback rows, repeats kept
    rows = api_pages.extract_feeds(pages, fallbacks).collect()
    assert [(r.feed, r.source, r.state) for r in rows] == [("cases", "fallback", "VT")] * 2
    # among attempts 1 and 2 the newest by first-page time is 1 (five records)
    ok = pages.where("attempt_id in (1, 2)")
    rows = api_pages.extract_feeds(ok, fallbacks).collect()
    assert {r.source for r in rows} == {"api"} and len(rows) == 5


def test_landing_is_exactly_once_across_stops(spark, pages):
    root = new_work_dir(spark, "test_landing")
    api_landing.land_api_records(spark, pages, root, attempts_per_commit=2, stop_after=1)
    first = api_landing.land_api_records(spark, pages, root, attempts_per_commit=2, stop_after=1).count()
    final = api_landing.land_api_records(spark, pages, root, attempts_per_commit=2)
    again = api_landing.land_api_records(spark, pages, root, attempts_per_commit=2)
    expected = sorted(tuple(r) for r in api_pages.paged_json_records(pages).collect())
    assert first <= len(expected)
    assert sorted(tuple(r) for r in final.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_only_a_json_array_of_objects_is_a_valid_page(spark):
    # made-up response bodies, most of them malformed on purpose
    bodies = {
        '[{"state": "A"}]': True,
        "[]": True,
        '[{"state": "A"}, {"date": "B"}]': True,
        '[{"state": "A"}] junk': False,
        '[{"state": "A"}][{"state": "B"}]': False,
        "[{'state':'A'}]": False,
        '["{}"]': False,
        "[null]": False,
        '{"state": "A"}': False,
    }
    rows = [(i, 0, 200, 250, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "attempt_id long, page_offset long, http_status int, page_limit int, body string")
    valid = {r.body: r.valid for r in api_pages.classify_pages(pages).collect()}
    assert valid == bodies


def test_only_a_whole_array_of_objects_is_a_valid_body(spark):
    """Made-up bodies, several of them deliberately malformed."""
    bodies = {
        '[{"state":"A"}]': True, "[]": True, ' [ {"a":{"c":[1]}} , {} ] ': True, '[{"state":"A","state":"B"}]': True,
        '[{"state":"A"}], "b": 1': False, '[{"a":1}],[{"b":2}]': False, '[{"a":1}] x': False, '[{"a":1}': False,
        '{"a":1}': False, '["{\\"a\\":1}"]': False, "[null]": False, "[{'a':1}]": False, "": False, '[{"a":1}]}': False,
    }
    rows = [(i, 0, 10, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "attempt_id long, page_offset long, page_limit int, http_status int, body string")
    found = {r.body: r.valid for r in api_pages.classify_pages(pages).collect()}
    assert found == bodies
