"""The named report queries and a full dashboard refresh.

``run_named_query`` resolves one of the five named reports by name.
``dashboard_panels`` builds every result the dashboard shows for a chosen
date range and location, as lazy DataFrames; ``dashboard_view`` returns
them as one table of JSON rows tagged by panel, for a client to render.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans import reports
from panelspark.plans.reports import CleanTables

NAMED_QUERIES: dict[str, Callable[[CleanTables], DataFrame]] = {
    "national_cases_trend": lambda t: reports.national_cases_trend(t.cases),
    "top_states_cases": lambda t: reports.top_states_cases(t.cases),
    "national_vax_trend": lambda t: reports.national_vax_trend(t.vax_national),
    "latest_vax_by_state": lambda t: reports.latest_vax_by_state(t.vax_state, t.dimension),
    "state_cases_vs_vax": lambda t: reports.state_cases_vs_vax(t.cases, t.vax_state),
}


def run_named_query(tables: CleanTables, name: str) -> DataFrame:
    """One of the five named report queries; an unknown name raises ValueError."""
    try:
        build = NAMED_QUERIES[name]
    except KeyError:
        raise ValueError(f"unknown query {name!r}; known: {sorted(NAMED_QUERIES)}") from None
    return build(tables)


def dashboard_panels(
    tables: CleanTables, start=None, end=None, code: str = reports.DEFAULT_STATE
) -> dict[str, DataFrame]:
    """Every dashboard result for one date range and location.

    The trend and drill-down panels honour the range; the headline figures,
    rankings and comparison cover the whole history, as the dashboard shows
    them.
    """
    kpis = reports.kpi_totals(tables.cases, tables.vax_national)
    return {
        "date_bounds": reports.date_bounds(tables.cases),
        "reporting_locations": reports.reporting_locations(tables.cases),
        "kpi_totals": kpis,
        "kpi_display": reports.kpi_display(kpis),
        "national_cases_trend": reports.national_cases_trend(tables.cases, start, end),
        "national_vax_trend": reports.national_vax_trend(tables.vax_national, start, end),
        "top_states_cases": reports.top_states_cases(tables.cases),
        "top_vax_states": reports.top_vax_states(tables.vax_state, tables.dimension),
        "cases_vs_vax_complete": reports.cases_vs_vax_complete(tables.cases, tables.vax_state),
        "state_series": reports.state_series(tables.cases, code, start, end),
        "state_summary": reports.state_summary(tables.cases, code, start, end),
    }


def dashboard_view(tables: CleanTables, start=None, end=None, code: str = reports.DEFAULT_STATE) -> DataFrame:
    """All panels as one table: (panel, payload) with each row as JSON text."""
    out = None
    for name, df in dashboard_panels(tables, start, end, code).items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("payload"))
        out = rows if out is None else out.unionByName(rows)
    return out


def run_named_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first named report (national cases trend), resolved by name."""
    return run_named_query(CleanTables(spark, data_dir), "national_cases_trend")


def dashboard_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dashboard refresh over the whole history for the default location.

    The cleaned tables are computed once and checkpointed; every panel reads them.
    """
    return dashboard_view(CleanTables(spark, data_dir).checkpointed())
