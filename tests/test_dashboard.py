"""Named report queries and the dashboard refresh."""

from __future__ import annotations

import json
import os

import pytest
from oracle import assert_same_rows, spark_rows

from panelspark.plans import dashboard, reports
from panelspark.plans.reports import CleanTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return CleanTables(spark, os.path.join(data_root, "odd"))


def test_named_queries_resolve_and_unknown_raises(tables):
    for name in dashboard.NAMED_QUERIES:
        assert dashboard.run_named_query(tables, name).columns
    with pytest.raises(ValueError):
        dashboard.run_named_query(tables, "no_such_report")


def test_dashboard_panels_match_the_reports(tables):
    view = dashboard.dashboard_view(tables.checkpointed(), start="2022-01-01", end="2022-03-31", code="CA")
    rows = view.collect()
    panels = {}
    for r in rows:
        panels.setdefault(r.panel, []).append(json.loads(r.payload))
    expected = dashboard.dashboard_panels(tables, start="2022-01-01", end="2022-03-31", code="CA")
    assert set(panels) <= set(expected)
    for name, df in expected.items():
        assert len(panels.get(name, [])) == df.count(), name
    series_days = {p["report_date"] for p in panels["state_series"]}
    assert series_days and min(series_days) >= "2022-01-01" and max(series_days) <= "2022-03-31"
    kpi = panels["kpi_totals"][0]
    want = reports.kpi_totals(tables.cases, tables.vax_national).collect()[0]
    assert kpi.get("total_new_cases") == pytest.approx(want.total_new_cases)


def test_checkpointed_tables_hold_the_same_rows(tables):
    done = tables.checkpointed()
    assert_same_rows(spark_rows(done.cases), spark_rows(tables.cases), "checkpointed cases")
