"""Reports that follow locations through time: surges, weekly doses, rates by vaccination progress.

All work on the cleaned tables, which have one row per location and calendar day. Their windows by
location are bounded by the calendar, whatever number of deliveries a location sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.formatting import monday_on_or_before
from panelspark.operators.cleaning import exclude_code
from panelspark.operators.timeseries import ordered_window
from panelspark.plans.reports import ROLLUP_CODE, CleanTables

SURGE_WEEKLY_PER_100K = 100


def surge_periods(cases: DataFrame, weekly_per_100k: float = SURGE_WEEKLY_PER_100K) -> DataFrame:
    """Unbroken stretches of high case rates per location, with their size and peak.

    A row is high if its 7-day mean makes ``weekly_per_100k`` weekly cases per 100,000 people. Rows
    that are not high, a missing mean among them, end a surge; missing days do not. The number of
    such breaks before a row tells the surges of a location apart.
    """
    populated = cases.where(F.col("population") > 0)
    high = F.col("new_cases_7d_avg") * 7 * 100_000 >= F.lit(weekly_per_100k) * F.col("population")
    w = ordered_window(["state_code"], "report_date")
    marked = populated.withColumn("_high", F.coalesce(high, F.lit(False))).withColumns(
        {
            "_breaks": F.count_if(~F.col("_high")).over(w),
            "_last_date": F.max("report_date").over(Window.partitionBy("state_code")),
        }
    )
    peak = F.max(F.struct("new_cases_7d_avg", -F.unix_date("report_date"), "report_date"))
    surges = marked.where("_high").groupBy("state_code", "_breaks").agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.count("*").alias("days_reported"),
        F.sum("new_cases").alias("new_cases"),
        peak.alias("_peak"),
        F.max("_last_date").alias("_last_date"),
    )
    return surges.select(
        "state_code",
        "start_date",
        "end_date",
        "days_reported",
        "new_cases",
        F.col("_peak.new_cases_7d_avg").alias("peak_7d_avg"),
        F.col("_peak.report_date").alias("peak_date"),
        (F.col("end_date") == F.col("_last_date")).alias("ongoing"),
    )


def case_rate_by_vax_level(cases: DataFrame, vax_state: DataFrame) -> DataFrame:
    """Case and death rates by month and by how far vaccination had progressed on each day.

    Each case row takes the latest known percentage of its location on or before its day. Both
    tables are put in one order, vaccinations first, and the last value so far is carried along,
    so no row is joined with earlier ones.
    """
    counted = exclude_code(cases, ROLLUP_CODE).where(
        (F.col("population") > 0) & F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull()
    )
    progress = vax_state.where(F.col("pct_fully_vaccinated").isNotNull())
    both = counted.select(
        "state_code", "report_date", F.lit(True).alias("is_case"), "population", "new_cases", "new_deaths"
    ).unionByName(
        progress.select("state_code", "report_date", F.lit(False).alias("is_case"), "pct_fully_vaccinated"),
        allowMissingColumns=True,
    )
    w = ordered_window(["state_code"], "report_date", "is_case")
    known = both.withColumn("pct", F.last("pct_fully_vaccinated", ignorenulls=True).over(w)).where("is_case")
    level = F.least(F.floor(F.col("pct") / 10) * 10, F.lit(90)).cast("string")
    sums = known.groupBy(
        F.trunc("report_date", "month").alias("month"),
        F.when(F.col("pct").isNull(), F.lit("unknown")).otherwise(level).alias("vax_level"),
    ).agg(
        F.count("*").alias("code_days"),
        F.sum("population").alias("person_days"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
    )
    return sums.withColumns(
        {
            "cases_per_100k": F.col("new_cases") / F.col("person_days") * 100_000,
            "deaths_per_100k": F.col("new_deaths") / F.col("person_days") * 100_000,
        }
    )


def weekly_doses(vax_state: DataFrame) -> DataFrame:
    """Vaccine doses per location and week (from Monday), from the cumulative counts.

    A week's total is its latest known count. New doses are counted from the latest earlier week
    that has a total, ``weeks_covered`` weeks before, and are never negative.
    """
    weeks = vax_state.groupBy("state_code", monday_on_or_before("report_date").alias("week_start")).agg(
        F.max_by("doses_administered", F.when(F.col("doses_administered").isNotNull(), F.col("report_date"))).alias(
            "total_doses"
        ),
        F.count("*").alias("days_reported"),
    )
    earlier = ordered_window(["state_code"], "week_start").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("total_doses").isNotNull(), F.struct("total_doses", "week_start"))
    weeks = weeks.withColumn("_before", F.last(known, ignorenulls=True).over(earlier))
    new_doses = F.greatest(F.col("total_doses") - F.col("_before.total_doses"), F.lit(0.0))
    has_both = F.col("total_doses").isNotNull() & F.col("_before").isNotNull()
    covered = F.date_diff("week_start", F.col("_before.week_start")) / 7
    return weeks.select(
        "state_code",
        "week_start",
        "total_doses",
        F.when(has_both, new_doses).alias("new_doses"),
        F.when(has_both, covered.cast("int")).alias("weeks_covered"),
        "days_reported",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def surge_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surges of every location with a population."""
    return surge_periods(CleanTables(spark, data_dir).cases)


def case_rate_by_vax_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and death rates by month and vaccination level."""
    tables = CleanTables(spark, data_dir)
    return case_rate_by_vax_level(tables.cases, tables.vax_state)


def weekly_doses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly vaccine doses of every location."""
    return weekly_doses(CleanTables(spark, data_dir).vax_state)
