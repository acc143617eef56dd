"""The five named reports answered from the stored star schema alone.

The star schema grows load by load; the reports read its four tables and never go back to the raw
feeds. All results come in one long table, so that they can be stored and compared over time.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans import reports
from panelspark.plans.cleaning import clean_cases, clean_vax_national, clean_vax_state
from panelspark.plans.quality import ConstraintViolation
from panelspark.plans.warehouse import load_star_schema, read_star_table
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES, VAX_NATIONAL, VAX_STATE
from panelspark.sources.tables import locations, read_table

log = logging.getLogger("panelspark")

# The last landing run of the first load in ``stored_reports_job``.
BACKFILL_RUNS = 600


def as_measures(report: DataFrame, name: str) -> DataFrame:
    """One row per row and figure of a report: ``report``, ``item`` (its day or location), ``measure``, ``value``."""
    item = F.date_format("report_date", "yyyy-MM-dd") if "report_date" in report.columns else F.col("state_code")
    measures = [c for c in report.columns if c not in ("report_date", "state_code")]
    figures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(figures))


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """All named reports over the star schema below ``root``, as one long table."""
    dimension, cases, vax_state, vax_national = (
        read_star_table(spark, root, name) for name in ("dim_state", "fact_cases", "fact_vax_state", "fact_vax_national")
    )
    named = {
        "national_cases_trend": reports.national_cases_trend(cases),
        "top_states_cases": reports.top_states_cases(cases),
        "national_vax_trend": reports.national_vax_trend(vax_national),
        "latest_vax_by_state": reports.latest_vax_by_state(vax_state, dimension),
        "state_cases_vs_vax": reports.state_cases_vs_vax(cases, vax_state),
    }
    return reduce(DataFrame.unionByName, [as_measures(report, name) for name, report in named.items()])


def load_landed_runs(spark: SparkSession, data_dir: str, root: str, runs: Column) -> bool:
    """Clean the landed rows that ``runs`` selects and load them; False if a check refuses the load."""
    domain = locations(spark, data_dir)
    cases, vax_state, vax_national = (
        read_table(spark, data_dir, feed.table).where(runs) for feed in (CASES, VAX_STATE, VAX_NATIONAL)
    )
    cleaned = clean_cases(cases, domain), clean_vax_state(vax_state, domain), clean_vax_national(vax_national)
    try:
        load_star_schema(spark, root, *cleaned)
    except ConstraintViolation as refused:
        log.error("load refused, nothing written: %s", refused)
        return False
    return True


def stored_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports over a new star schema, loaded with the first landing runs and then with all later ones."""
    root = new_work_dir(spark, "reported_star_schema")
    load_landed_runs(spark, data_dir, root, F.col("load_run") <= BACKFILL_RUNS)
    load_landed_runs(spark, data_dir, root, F.col("load_run") > BACKFILL_RUNS)
    return stored_reports(spark, root)
