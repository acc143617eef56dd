"""Cleaning runs that log what they dropped and which values are missing.

A run writes its cleaned table once to the shared folder. The missing values are counted on what
was written, and the dropped rows by one more pass over the feed's key columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.cleaning import (
    clean_cases_job,
    clean_vax_national_job,
    clean_vax_state_job,
    cleaning_audit,
)
from panelspark.plans.quality import null_profile
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES, VAX_NATIONAL, VAX_STATE, FeedSpec
from panelspark.sources.tables import locations, read_table

log = logging.getLogger("panelspark")


def log_dropped_rows(audit: DataFrame) -> None:
    """Log each feed's row accounting, one row per feed."""
    for r in audit.collect():
        log.info(
            "%s: read %d, null keys %d, unknown codes %d, duplicates %d, out %d",
            r.feed, r.rows_read, r.null_keys, r.unknown_codes, r.duplicates_removed, r.rows_out,
        )


def log_missing_values(name: str, cleaned: DataFrame) -> None:
    """Log the percentage of NULLs of each column that has any."""
    for p in null_profile(cleaned).collect():
        log.info("%s: %.1f%% NULL in %s", name, p.null_pct, p.column_name)


def logged_run(feed: DataFrame, spec: FeedSpec, domain: DataFrame | None, cleaned: DataFrame) -> DataFrame:
    """Write ``cleaned``, made from ``feed``, and log its accounting; returns the written rows."""
    spark = cleaned.sparkSession
    path = new_work_dir(spark, f"clean_{spec.name}")
    cleaned.write.parquet(path)
    written = spark.read.schema(cleaned.schema).parquet(path)
    log_dropped_rows(cleaning_audit(feed, spec, domain))
    log_missing_values(spec.name, written)
    return written


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def cases_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed cases."""
    feed = read_table(spark, data_dir, CASES.table)
    return logged_run(feed, CASES, locations(spark, data_dir), clean_cases_job(spark, data_dir))


def vax_state_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed state vaccinations."""
    feed = read_table(spark, data_dir, VAX_STATE.table)
    return logged_run(feed, VAX_STATE, locations(spark, data_dir), clean_vax_state_job(spark, data_dir))


def vax_national_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed national vaccination series."""
    feed = read_table(spark, data_dir, VAX_NATIONAL.table)
    return logged_run(feed, VAX_NATIONAL, None, clean_vax_national_job(spark, data_dir))
