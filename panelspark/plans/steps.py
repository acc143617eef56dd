"""Single building blocks of the cleaning and reporting work, as runnable jobs.

Each job applies one operator to the whole landed tables, so the step can be
inspected, tested and timed on its own: the safe casts, key and domain
filters, the repairs done in arrival order, the lookups and joins, and the
generic aggregates, sorts and formats that the reports are built from.

Repairs that look at earlier deliveries (imputation, carry-forward, keep-last)
return one row per location and day: its last delivery, repaired from the
deliveries before it. Like the full cleaning they first cut each location-day
to its last few deliveries before the shuffle, so a location that resends old
days in every run never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.formatting import format_count, format_day
from panelspark.functions.numeric import capped_percent, clip_upper, rate_per_100k, round_half_even
from panelspark.functions.parsing import parse_iso_day
from panelspark.operators.cleaning import (
    complete_rows,
    date_range,
    drop_null_keys,
    exclude_code,
    keep_known_codes,
    null_negatives,
    rename_columns,
)
from panelspark.operators.ordering import top_k
from panelspark.operators.timeseries import (
    delta_from_cumulative,
    forward_fill,
    impute_daily,
    is_last_of_run,
    last_rows_per_group,
    ordered_window,
    rolling_mean,
)
from panelspark.plans import reports
from panelspark.plans.cleaning import (
    CASES_TAIL_ROWS,
    cleaning_audit,
    parse_feed,
)
from panelspark.plans.reports import CleanTables
from panelspark.sources.api_pages import paged_json_records
from panelspark.sources.feeds import CASE_FILLED, CASE_IMPUTE_PAIRS, CASES, FEEDS
from panelspark.sources.tables import locations, read_table

CASE_MEASURES = CASES.clean_measures
KEYED = ["report_date", "state_code", *CASE_MEASURES]


def _cases_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASES.table)


def _last_deliveries(spark: SparkSession, data_dir: str, repairs: dict) -> DataFrame:
    """Per (code, day) its last delivery, negatives set to NULL, with ``repairs`` computed over the
    deliveries in arrival order (every delivered row counts).

    Codes are checked on the few rows that are left, so no raw row is shuffled by its code alone.
    """
    parsed = drop_null_keys(parse_feed(_cases_raw(spark, data_dir), CASES), ["report_date", "state_code"])
    slots = last_rows_per_group(parsed, ["state_code", "report_date"], "src_seq", CASES_TAIL_ROWS)
    w = ordered_window(["state_code"], "report_date", "src_seq")
    exprs = {name: build(w) for name, build in repairs.items()}
    exprs["_kept"] = is_last_of_run("report_date", w)
    kept = slots.withColumns(exprs).where(F.col("_kept")).select(*KEYED)
    return keep_known_codes(kept, "state_code", locations(spark, data_dir))


# -- casts and row filters ---------------------------------------------------


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cases feed with its columns renamed to the clean names (values unchanged)."""
    return rename_columns(_cases_raw(spark, data_dir), CASES.rename_map)


def safe_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered report-day text beside the day it parses to (NULL if none)."""
    return _cases_raw(spark, data_dir).select(
        "src_seq", "submission_date", parse_iso_day(CASES.date_col).alias("report_date")
    )


def safe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row's measures as numbers (NULL for text that is not one)."""
    parsed = parse_feed(_cases_raw(spark, data_dir), CASES, keep_negatives=True)
    return parsed.select("src_seq", *CASE_MEASURES)


def drop_null_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed case rows that have both a report day and a code."""
    parsed = parse_feed(_cases_raw(spark, data_dir), CASES, keep_negatives=True)
    return drop_null_keys(parsed, ["report_date", "state_code"])


def domain_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed case rows whose code is exactly a known jurisdiction or unit code."""
    return keep_known_codes(drop_null_keys_job(spark, data_dir), "state_code", locations(spark, data_dir))


def null_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-code case rows with negative measures set to NULL (rows kept)."""
    return null_negatives(domain_filter_job(spark, data_dir), CASE_MEASURES)


def date_range_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases reported in 2022 (inclusive range, applied after cleaning)."""
    return date_range(CleanTables(spark, data_dir).cases, "2022-01-01", "2022-12-31")


def key_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location's cleaned rows (the drill-down default), pushed to the scan."""
    cases = CleanTables(spark, data_dir).cases
    return cases.where(F.col("state_code") == F.lit(reports.DEFAULT_STATE)).select(
        "report_date", "total_cases", "new_cases", "total_deaths", "new_deaths"
    )


def exclude_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases without the national rollup rows."""
    return exclude_code(CleanTables(spark, data_dir).cases, reports.ROLLUP_CODE)


def complete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases with a value in every column."""
    return complete_rows(CleanTables(spark, data_dir).cases)


# -- repairs in arrival order -------------------------------------------------


def dedup_keep_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day, the whole last-delivered row, unrepaired."""
    return _last_deliveries(spark, data_dir, {})


def impute_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last delivery per location and day, NULL daily counts derived from the
    cumulative counts of the delivery before."""
    repairs = {d: (lambda w, d=d, c=c: impute_daily(d, c, w)) for c, d in CASE_IMPUTE_PAIRS}
    return _last_deliveries(spark, data_dir, repairs)


def forward_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last delivery per location and day, NULL totals carried from up to three
    deliveries before."""
    repairs = {c: (lambda w, c=c: forward_fill(c, w, CASES.fill_limit)) for c in CASE_FILLED}
    return _last_deliveries(spark, data_dir, repairs)


def rolling_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-row mean of daily cases and deaths over the kept rows (1 dp)."""
    kept = dedup_keep_last_job(spark, data_dir)
    w = ordered_window(["state_code"], "report_date")
    return kept.select(
        "report_date",
        "state_code",
        rolling_mean("new_cases", w, 7, 1).alias("new_cases_7d_avg"),
        rolling_mean("new_deaths", w, 7, 1).alias("new_deaths_7d_avg"),
    )


def cumulative_to_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily doses per location: cleaned cumulative doses minus the row before, floored at 0."""
    vax = CleanTables(spark, data_dir).vax_state
    w = ordered_window(["state_code"], "report_date")
    return vax.select(
        "report_date", "state_code", "doses_administered",
        delta_from_cumulative("doses_administered", w).alias("daily_doses"),
    )


def lookup_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept case rows with the population of their code (NULL when it has none)."""
    kept = dedup_keep_last_job(spark, data_dir)
    pop = locations(spark, data_dir).select("state_code", "population")
    return kept.join(pop, on="state_code", how="left").select(*KEYED, "population")


# -- joins, snapshots, grids --------------------------------------------------


def fact_dim_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """State vaccination facts joined to the location dimension (inner)."""
    t = CleanTables(spark, data_dir)
    facts = t.vax_state.drop("population")
    return facts.join(t.dimension, on="state_code", how="inner")


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """State vaccination rows on the table's latest report day."""
    vax = CleanTables(spark, data_dir).vax_state
    return reports.on_latest_day(vax).select(*vax.columns)


def entity_date_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each location's reporting span, flagged when reported.

    Each location expands only its own span (first to last report day), so
    the grid grows with locations × days and needs no cross join.
    """
    cases = CleanTables(spark, data_dir).cases
    spans = cases.groupBy("state_code").agg(F.min("report_date").alias("_f"), F.max("report_date").alias("_l"))
    grid = spans.select("state_code", F.explode(F.sequence("_f", "_l")).alias("report_date"))
    reported = cases.select("state_code", "report_date", F.lit(True).alias("_r"))
    return grid.join(reported, on=["state_code", "report_date"], how="left").select(
        "state_code", "report_date", F.coalesce(F.col("_r"), F.lit(False)).alias("reported")
    )


# -- aggregates, sorts, sets ----------------------------------------------------


def group_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, its highest cumulative cases and deaths (possibly different days)."""
    return CleanTables(spark, data_dir).cases.groupBy("state_code").agg(
        F.max("total_cases").alias("total_cases"), F.max("total_deaths").alias("total_deaths")
    )


def global_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of ungrouped sums and maxima over the cleaned cases without the rollup."""
    cases = exclude_code(CleanTables(spark, data_dir).cases, reports.ROLLUP_CODE)
    return cases.agg(
        F.sum("new_cases").alias("sum_new_cases"),
        F.sum("new_deaths").alias("sum_new_deaths"),
        F.max("total_cases").alias("max_total_cases"),
        F.max("total_deaths").alias("max_total_deaths"),
    )


def describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of daily cases and deaths over every cleaned row."""
    return reports.describe(CleanTables(spark, data_dir).cases, ["new_cases", "new_deaths"])


def row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting of cleaning each landed feed table."""
    domain = locations(spark, data_dir)
    parts = [
        cleaning_audit(read_table(spark, data_dir, f.table), f, domain if f.code_col else None) for f in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sort_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned cases ordered by location, then day (a distributed range sort)."""
    return CleanTables(spark, data_dir).cases.orderBy("state_code", "report_date")


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 location-days with the most new cases (NULL last, ties by code and day)."""
    cases = CleanTables(spark, data_dir).cases
    order = [F.desc_nulls_last("new_cases"), F.asc("state_code"), F.asc("report_date")]
    return top_k(cases.select("state_code", "report_date", "new_cases"), order, 30)


def union_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """API case records and the landed case rows appended by column name.

    Duplicates are kept; columns one side lacks are NULL.
    """
    api = paged_json_records(read_table(spark, data_dir, "api_pages")).where(F.col("endpoint") == "cases")
    api = api.select("attempt_id", "src_seq", *CASES.raw_columns)
    landed = _cases_raw(spark, data_dir).select("src_seq", "load_run", *CASES.raw_columns)
    return api.unionByName(landed, allowMissingColumns=True)


def clean_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cleaned feeds as one table: (feed, report_date, state_code, row as JSON)."""
    t = CleanTables(spark, data_dir)
    out = None
    for name, df in (("cases", t.cases), ("vax_state", t.vax_state), ("vax_national", t.vax_national)):
        code = F.col("state_code") if "state_code" in df.columns else F.lit(None).cast("string")
        rows = df.select(
            F.lit(name).alias("feed"), "report_date", code.alias("state_code"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# -- scalar functions over whole tables ------------------------------------------


def format_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned report days as stored text and as the feed's text form."""
    cases = CleanTables(spark, data_dir).cases
    return cases.select(
        "state_code", "report_date",
        format_day("report_date").alias("day_text"),
        format_day("report_date", feed_form=True).alias("feed_day_text"),
    )


def round_half_even_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's mean daily cases, rounded half-even to 0, 1 and 2 dp."""
    mean = CleanTables(spark, data_dir).cases.groupBy("state_code").agg(F.avg("new_cases").alias("mean"))
    return mean.select(
        "state_code", "mean",
        round_half_even("mean", 0).alias("dp0"),
        round_half_even("mean", 1).alias("dp1"),
        round_half_even("mean", 2).alias("dp2"),
    )


def clip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent fully vaccinated before and after the cap at 100 (NULL stays NULL)."""
    vax = CleanTables(spark, data_dir).vax_state
    raw = round_half_even(F.try_divide(F.col("fully_vaccinated"), F.col("population").cast("double")) * 100.0, 2)
    return vax.select("report_date", "state_code", raw.alias("pct"), clip_upper(raw, 100.0).alias("pct_capped"))


def rate_per_100k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses administered per 100,000 people per location and day (2 dp)."""
    vax = CleanTables(spark, data_dir).vax_state
    return vax.select(
        "report_date", "state_code", rate_per_100k("doses_administered", "population").alias("doses_per_100k")
    )


def capped_percent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booster doses as a percent of population, capped at 100 (2 dp)."""
    vax = CleanTables(spark, data_dir).vax_state
    return vax.select("report_date", "state_code", capped_percent("boosters", "population").alias("pct_boosted"))


def format_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's highest cumulative cases as display text."""
    top = group_max_job(spark, data_dir)
    return top.select("state_code", format_count("total_cases").alias("total_cases_text"))

