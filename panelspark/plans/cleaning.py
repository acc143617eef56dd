"""Validate and repair raw feeds into keyed, typed fact tables.

Each feed is parsed value by value (bad text → NULL, negatives → NULL),
stripped of rows without a usable key or with an unknown location, repaired
in arrival order (daily values imputed from cumulative ones, short gaps in
cumulative values carried forward), reduced to the last delivery per
location and day, and enriched with 7-day means and per-capita rates.

Arrival order matters: a repeated delivery of the same day is differenced
against its own earlier version, and repeats use up the carry-forward limit.

Scale: a location may hold a large share of all rows (one location resending
old days every run). Repairs only ever look back a fixed number of rows, so
each (location, day) is first cut to its last few deliveries with a limit
that Spark applies before the shuffle. The per-location window that follows
sees at most that many rows per calendar day, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import capped_percent, rate_per_100k
from panelspark.functions.parsing import parse_iso_day, parse_measure
from panelspark.operators.cleaning import ensure_columns, null_negatives
from panelspark.operators.timeseries import (
    delta_from_cumulative,
    forward_fill,
    impute_daily,
    is_last_of_run,
    last_rows_per_group,
    ordered_window,
    rolling_mean,
)
from panelspark.sources.feeds import (
    CASE_FILLED,
    CASE_IMPUTE_PAIRS,
    CASES,
    VAX_NATIONAL,
    VAX_STATE,
    FeedSpec,
)
from panelspark.sources.tables import locations, read_table

CLEAN_CASES_COLUMNS = [
    "report_date",
    "state_code",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "new_cases_7d_avg",
    "new_deaths_7d_avg",
    "population",
    "total_cases_per_100k",
    "total_deaths_per_100k",
]
CLEAN_VAX_STATE_COLUMNS = [
    "report_date",
    "state_code",
    *VAX_STATE.clean_measures,
    "population",
    "pct_fully_vaccinated",
]
CLEAN_VAX_NATIONAL_COLUMNS = [
    "report_date",
    *VAX_NATIONAL.clean_measures,
    "daily_doses",
    "daily_doses_7d_avg",
]


def parse_feed(
    raw: DataFrame, spec: FeedSpec, keep_negatives: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Raw text feed → src_seq, report_date, [state_code], clean measures, and the columns ``keep`` as they are.

    Columns the feed lacks are treated as all NULL. Codes are kept exactly
    as delivered (no trimming or case change). Negative values are dropped in
    a step of their own, so that each text is parsed once.
    """
    raw = ensure_columns(raw, spec.raw_columns)
    cols = [F.col("src_seq").cast("bigint").alias("src_seq"), parse_iso_day(spec.date_col).alias("report_date")]
    if spec.code_col:
        cols.append(F.col(spec.code_col).alias("state_code"))
    cols += [parse_measure(raw_col).alias(clean_col) for raw_col, clean_col in spec.measures]
    parsed = raw.select(*cols, *keep)
    return parsed if keep_negatives else null_negatives(parsed, spec.clean_measures)


def repair_in_arrival_order(
    parsed: DataFrame,
    keys: Sequence[str],
    fill_cols: Sequence[str],
    fill_limit: int,
    impute_pairs: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Impute, carry forward and keep the last delivery per key and day.

    ``parsed`` has src_seq, report_date, the ``keys`` and measure columns,
    with NULL keys already removed. Rows are ordered per key by
    (report_date, src_seq); every delivered row counts, copies included.
    Imputation and carrying use the original values of the preceding rows.
    """
    lookback = max(fill_limit, 1 if impute_pairs else 0)
    slots = last_rows_per_group(parsed, [*keys, "report_date"], "src_seq", lookback + 1)
    w = ordered_window(keys, "report_date", "src_seq")
    repaired = {daily: impute_daily(daily, cum, w) for cum, daily in impute_pairs}
    repaired.update({c: forward_fill(c, w, fill_limit) for c in fill_cols})
    repaired["_kept"] = is_last_of_run("report_date", w)
    return slots.withColumns(repaired).where(F.col("_kept")).drop("_kept", "_slot")


def _with_population(df: DataFrame, domain: DataFrame) -> DataFrame:
    """Inner join on the code: keeps known codes only and adds population.

    The domain holds one row per code. Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles it otherwise; the
    panel side is already partitioned by code from its windows.
    """
    return df.join(domain.select("state_code", "population"), on="state_code", how="inner")


def clean_cases(feed: DataFrame, domain: DataFrame) -> DataFrame:
    """Cases feed → one row per (report_date, state_code).

    Daily values missing are derived from the cumulative ones; cumulative
    values missing are carried from up to 3 preceding deliveries; 7-day
    means (1 dp) count the last 7 kept rows; rates are per 100,000 (2 dp).
    """
    return cases_from_parsed(parse_valid_cases(feed), domain)


def parse_valid_cases(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed case rows with a report day and a code (codes not yet checked)."""
    return parse_feed(feed, CASES, keep=keep).where(
        F.col("report_date").isNotNull() & F.col("state_code").isNotNull()
    )


def cases_from_parsed(parsed: DataFrame, domain: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """The cleaned cases from parsed rows (or from any superset of each
    (code, day)'s last deliveries, such as a stored tail of them).

    ``series`` names columns whose values are cleaned apart from each other, such as fetch attempts.
    """
    keys = [*series, "state_code"]
    kept = repair_in_arrival_order(
        parsed, keys, CASE_FILLED, CASES.fill_limit, CASE_IMPUTE_PAIRS
    )
    w = ordered_window(keys, "report_date")
    kept = kept.withColumns(
        {
            "new_cases_7d_avg": rolling_mean("new_cases", w, 7, 1),
            "new_deaths_7d_avg": rolling_mean("new_deaths", w, 7, 1),
        }
    )
    out = _with_population(kept, domain).withColumns(
        {
            "total_cases_per_100k": rate_per_100k("total_cases", "population"),
            "total_deaths_per_100k": rate_per_100k("total_deaths", "population"),
        }
    )
    return out.select(*CLEAN_CASES_COLUMNS, *series)


# Deliveries per (code, day) that the cases repair can ever look at.
CASES_TAIL_ROWS = CASES.fill_limit + 1


def clean_vax_state(feed: DataFrame, domain: DataFrame) -> DataFrame:
    """Vaccinations by location → one row per (report_date, state_code).

    Each cumulative counter is carried from up to 7 preceding deliveries;
    percent fully vaccinated is 2 dp and capped at 100.
    """
    parsed = parse_feed(feed, VAX_STATE).where(
        F.col("report_date").isNotNull() & F.col("state_code").isNotNull()
    )
    kept = repair_in_arrival_order(
        parsed, ["state_code"], VAX_STATE.clean_measures, VAX_STATE.fill_limit
    )
    out = _with_population(kept, domain).withColumn(
        "pct_fully_vaccinated", capped_percent("fully_vaccinated", "population")
    )
    return out.select(*CLEAN_VAX_STATE_COLUMNS)


def clean_vax_national(feed: DataFrame) -> DataFrame:
    """National vaccination series → one row per report_date.

    The series has one row per calendar day, so its windows run in a single
    partition whose size is bounded by the calendar, not by the input.
    """
    parsed = parse_feed(feed, VAX_NATIONAL).where(F.col("report_date").isNotNull())
    kept = repair_in_arrival_order(parsed, [], VAX_NATIONAL.clean_measures, VAX_NATIONAL.fill_limit)
    w = ordered_window([], "report_date")
    kept = kept.withColumn("daily_doses", delta_from_cumulative("doses_administered", w))
    kept = kept.withColumn("daily_doses_7d_avg", rolling_mean("daily_doses", w, 7, 0))
    return kept.select(*CLEAN_VAX_NATIONAL_COLUMNS)


def build_dimension(clean_cases_df: DataFrame) -> DataFrame:
    """The location dimension: each code of the cleaned cases with its population."""
    return clean_cases_df.groupBy("state_code").agg(F.max("population").alias("population"))


def cleaning_audit(feed: DataFrame, spec: FeedSpec, domain: DataFrame | None) -> DataFrame:
    """Row accounting of one cleaning run, as one row.

    rows_read = null_keys + unknown_codes + duplicates_removed + rows_out.
    Rows are counted per (code, day) before the codes are looked up, so that
    a hot location is combined map-side before any shuffle.
    """
    parsed = parse_feed(feed, spec)
    key_ok = F.col("report_date").isNotNull()
    group = ["report_date"]
    if spec.code_col:
        key_ok = key_ok & F.col("state_code").isNotNull()
        group = ["state_code", "report_date"]
    per_key = parsed.withColumn("_ok", key_ok).groupBy(*group, "_ok").agg(F.count(F.lit(1)).alias("n"))
    if spec.code_col:
        codes = domain.select("state_code", F.lit(True).alias("_listed"))
        per_key = per_key.join(codes, on="state_code", how="left").withColumn(
            "_known", F.col("_ok") & F.coalesce(F.col("_listed"), F.lit(False))
        )
    else:
        per_key = per_key.withColumn("_known", F.col("_ok"))
    return per_key.agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.when(~F.col("_ok"), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("_ok") & ~F.col("_known"), F.col("n")).otherwise(0)).alias("unknown_codes"),
        F.sum(F.when(F.col("_known"), F.col("n") - 1).otherwise(0)).alias("duplicates_removed"),
        F.count(F.when(F.col("_known"), F.lit(1))).alias("rows_out"),
    ).select(
        F.lit(spec.name).alias("feed"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("rows_read", "null_keys", "unknown_codes", "duplicates_removed", "rows_out")],
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def clean_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cases from the landed ``case_reports`` table."""
    return clean_cases(read_table(spark, data_dir, CASES.table), locations(spark, data_dir))


def clean_vax_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned state vaccinations from the landed ``vax_state_reports`` table."""
    return clean_vax_state(read_table(spark, data_dir, VAX_STATE.table), locations(spark, data_dir))


def clean_vax_national_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned national series from the landed ``vax_national_reports`` table."""
    return clean_vax_national(read_table(spark, data_dir, VAX_NATIONAL.table))


def build_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension derived from the cleaned cases."""
    return build_dimension(clean_cases_job(spark, data_dir))
