"""Trend, ranking, snapshot and summary reports over the cleaned tables.

Every function takes cleaned DataFrames and returns a lazy DataFrame; the
``*_job`` functions build the cleaned tables from a folder of landed feeds
first. Nothing is collected to the driver.

Snapshots use the table's global latest report day: a location that did not
report on that day is absent from the snapshot, even if it reported the day
before. Reports that rank or snapshot by location are bounded by the number
of locations, not by the number of delivered rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.formatting import format_count, monday_on_or_before
from panelspark.functions.numeric import round_half_even, safe_ratio_pct
from panelspark.operators.cleaning import complete_rows, date_range, exclude_code
from panelspark.operators.ordering import with_global_rank
from panelspark.operators.timeseries import ordered_window, preceding_mean, running_total
from panelspark.plans.cleaning import (
    build_dimension,
    clean_cases,
    clean_vax_national,
    clean_vax_state,
)
from panelspark.session import ensure_checkpoint_dir
from panelspark.sources.feeds import CASES, VAX_NATIONAL, VAX_STATE
from panelspark.sources.tables import locations, read_table

ROLLUP_CODE = "US"
# Kinds of top-level jurisdiction whose figures add up to the national rollup.
PART_KINDS = ("state", "district", "territory")
DEFAULT_STATE = "CA"


@dataclass
class CleanTables:
    """The cleaned tables of one folder of landed feeds, built lazily."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def domain(self) -> DataFrame:
        return locations(self.spark, self.data_dir)

    @cached_property
    def jurisdictions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "jurisdictions")

    @cached_property
    def cases(self) -> DataFrame:
        return clean_cases(read_table(self.spark, self.data_dir, CASES.table), self.domain)

    @cached_property
    def vax_state(self) -> DataFrame:
        return clean_vax_state(read_table(self.spark, self.data_dir, VAX_STATE.table), self.domain)

    @cached_property
    def vax_national(self) -> DataFrame:
        return clean_vax_national(read_table(self.spark, self.data_dir, VAX_NATIONAL.table))

    @cached_property
    def dimension(self) -> DataFrame:
        return build_dimension(self.cases)

    def checkpointed(self) -> CleanTables:
        """The same tables computed once and written to the checkpoint folder.

        For jobs that build many results from the cleaned tables: each is
        cleaned once, and every later plan reads the written rows (the
        lineage is cut, so a lost executor does not re-run the cleaning).
        """
        ensure_checkpoint_dir(self.spark)
        done = CleanTables(self.spark, self.data_dir)
        for name in ("cases", "vax_state", "vax_national"):
            done.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return done


def on_latest_day(df: DataFrame) -> DataFrame:
    """Rows on the table's greatest report_date (none when the table is empty).

    A join with the one-row maximum (broadcast: one row is a proven bound)
    keeps both sides in one plan, so Spark computes ``df`` once and reuses
    its shuffles for the maximum.
    """
    latest = df.agg(F.max("report_date").alias("report_date"))
    return df.join(F.broadcast(latest), on="report_date", how="inner")


def _exact_mean_of_1dp(c: str) -> Column:
    """Mean of values already rounded to 1 dp, summed as whole tenths.

    Summing integers is exact and order-independent, so the mean does not
    depend on how rows are split across tasks.
    """
    tenths = F.rint(F.col(c) * F.lit(10.0))
    return F.sum(tenths) / F.count(F.col(c)) / F.lit(10.0)


# ---------------------------------------------------------------------------
# The five named report queries and the dashboard's views of them
# ---------------------------------------------------------------------------


def national_cases_trend(cases: DataFrame, start=None, end=None) -> DataFrame:
    """Per report day: total new cases, and the mean of the locations' 7-day means.

    The two differ in scale on purpose: one sums, the other averages. The
    rollup ``US`` and sub-state units are included as delivered.
    """
    return (
        date_range(cases, start, end)
        .groupBy("report_date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            _exact_mean_of_1dp("new_cases_7d_avg").alias("new_cases_7d_avg"),
        )
        .orderBy("report_date")
    )


def top_states_cases(cases: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` locations with the largest maximum cumulative cases.

    The two maxima may come from different days. NULL ranks last.
    """
    per_code = cases.groupBy("state_code").agg(
        F.max("total_cases").alias("total_cases"), F.max("total_deaths").alias("total_deaths")
    )
    return per_code.orderBy(F.desc_nulls_last("total_cases"), F.asc("state_code")).limit(k)


def national_vax_trend(vax_national: DataFrame, start=None, end=None) -> DataFrame:
    """The national series by day; daily values come from the whole series."""
    return date_range(vax_national, start, end).select(
        "report_date",
        "doses_administered",
        "fully_vaccinated",
        "boosters",
        "daily_doses_7d_avg",
        "daily_doses",
    ).orderBy("report_date")


def latest_vax_by_state(vax_state: DataFrame, dimension: DataFrame) -> DataFrame:
    """Percent fully vaccinated on the table's latest day, for dimension codes."""
    latest = on_latest_day(vax_state)
    return (
        latest.select("state_code", "pct_fully_vaccinated", "fully_vaccinated")
        .join(dimension.select("state_code", "population"), on="state_code", how="inner")
        .orderBy(F.desc_nulls_last("pct_fully_vaccinated"), F.asc("state_code"))
    )


def state_cases_vs_vax(cases: DataFrame, vax_state: DataFrame) -> DataFrame:
    """Highest case and death rates per location beside its latest percent vaccinated.

    Aggregates before joining; the rollup is excluded; codes only in the
    vaccination table are absent. No correlation is computed here.
    """
    rates = exclude_code(cases, ROLLUP_CODE).groupBy("state_code").agg(
        F.max("total_cases_per_100k").alias("total_cases_per_100k"),
        F.max("total_deaths_per_100k").alias("total_deaths_per_100k"),
    )
    latest = on_latest_day(vax_state).select("state_code", "pct_fully_vaccinated")
    return rates.join(latest, on="state_code", how="left").orderBy(
        F.desc_nulls_last("total_cases_per_100k"), F.asc("state_code")
    )


def state_series(cases: DataFrame, code: str = DEFAULT_STATE, start=None, end=None) -> DataFrame:
    """One location's daily series; 7-day means come from its whole history.

    The code filter is on the windows' partition key, so Spark pushes it to
    the scan; the date range is applied after the windows.
    """
    one = cases.where(F.col("state_code") == F.lit(code))
    return date_range(one, start, end).select(
        "report_date", "new_cases", "new_cases_7d_avg", "new_deaths", "new_deaths_7d_avg"
    ).orderBy("report_date")


def kpi_totals(cases: DataFrame, vax_national: DataFrame) -> DataFrame:
    """Headline figures: all-time daily sums without the rollup, national maxima."""
    totals = exclude_code(cases, ROLLUP_CODE).agg(
        F.sum("new_cases").alias("total_new_cases"), F.sum("new_deaths").alias("total_new_deaths")
    )
    national = vax_national.select(
        F.struct(F.max("doses_administered").alias("d"), F.max("fully_vaccinated").alias("f"))
    ).scalar()
    return totals.select(
        "total_new_cases",
        "total_new_deaths",
        national.getField("d").alias("total_doses"),
        national.getField("f").alias("total_fully_vax"),
    )


def top_vax_states(vax_state: DataFrame, dimension: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` highest percents of the latest-day snapshot; NULL ranks last."""
    return latest_vax_by_state(vax_state, dimension).limit(k)


def cases_vs_vax_complete(cases: DataFrame, vax_state: DataFrame) -> DataFrame:
    """The comparison restricted to locations with all three values, as plotted."""
    return complete_rows(state_cases_vs_vax(cases, vax_state))


SUMMARY_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe(df: DataFrame, cols: list[str], digits: int = 1) -> DataFrame:
    """Eight summary rows per column, like a data-frame ``describe``.

    Quartiles interpolate linearly at p·(n-1); the deviation is the sample
    one (NULL for fewer than two values); all rounded half-even. One
    aggregation pass; the eight rows come from ``stack``.
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).cast("double").alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.percentile(c, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, name in enumerate(SUMMARY_STATISTICS):
        vals = []
        for c in cols:
            if name in ("25%", "50%", "75%"):
                v = F.col(f"{c}__q")[("25%", "50%", "75%").index(name)]
            else:
                v = F.col(f"{c}__{name}")
            vals.append(round_half_even(v, digits))
        rows.append(F.struct(F.lit(i).alias("i"), F.lit(name).alias("statistic"), *[
            v.alias(c) for v, c in zip(vals, cols)
        ]))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.statistic", *[f"r.{c}" for c in cols])


def state_summary(cases: DataFrame, code: str = DEFAULT_STATE, start=None, end=None) -> DataFrame:
    """Summary statistics of one location's daily new cases and deaths in a range."""
    return describe(state_series(cases, code, start, end), ["new_cases", "new_deaths"])


def date_bounds(cases: DataFrame) -> DataFrame:
    """Earliest and latest report day of the cleaned cases (default date range)."""
    return cases.agg(F.min("report_date").alias("min_date"), F.max("report_date").alias("max_date"))


def reporting_locations(cases: DataFrame) -> DataFrame:
    """Distinct codes of the cleaned cases, ascending in code-point order."""
    return cases.select("state_code").distinct().orderBy("state_code")


def kpi_display(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text: ``1,234,567``, or ``N/A`` for NULL and zero."""
    return kpis.select(
        format_count("total_new_cases").alias("cases"),
        format_count("total_new_deaths").alias("deaths"),
        format_count("total_doses").alias("doses"),
        format_count("total_fully_vax").alias("fully_vaccinated"),
    )


# ---------------------------------------------------------------------------
# Consistency and monitoring reports
# ---------------------------------------------------------------------------


def _part_codes(jurisdictions: DataFrame) -> DataFrame:
    """Top-level codes whose figures should add up to the rollup.

    The jurisdiction list is fixed and small, so it is broadcast.
    """
    return F.broadcast(
        jurisdictions.where(F.col("kind").isin(*PART_KINDS))
        .select(F.col("jurisdiction_code").alias("state_code"))
        .distinct()
        .withColumn("_part", F.lit(True))
    )


def rollup_reconciliation(cases: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Per day with a rollup row: its new cases beside the sum over its parts."""
    tagged = cases.join(_part_codes(jurisdictions), on="state_code", how="left")
    is_part = F.coalesce(F.col("_part"), F.lit(False))
    is_us = F.col("state_code") == F.lit(ROLLUP_CODE)
    per_day = tagged.groupBy("report_date").agg(
        F.max(is_us).alias("_has_us"),
        F.max(F.when(is_us, F.col("new_cases"))).alias("us_new_cases"),
        F.sum(F.when(is_part, F.col("new_cases"))).alias("parts_new_cases"),
        F.count(F.when(is_part, F.lit(1))).alias("parts_reporting"),
    )
    return per_day.where(F.col("_has_us")).select(
        "report_date",
        "us_new_cases",
        "parts_new_cases",
        "parts_reporting",
        (F.col("us_new_cases") - F.col("parts_new_cases")).alias("difference"),
    )


def parent_rollup(cases: DataFrame, units: DataFrame) -> DataFrame:
    """Sub-state reporting units summed to their parent state per day.

    ``units`` is the reporting-unit table; it grows with the data, so Spark
    chooses between broadcast and shuffle from its measured size.
    """
    unit_info = units.select(
        F.col("unit_code").alias("state_code"), F.col("parent_code").alias("_parent")
    ).dropDuplicates(["state_code"])
    joined = cases.join(unit_info, on="state_code", how="inner")
    return joined.groupBy(F.col("_parent").alias("parent_code"), "report_date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("units_reporting"),
        F.sum("population").alias("population"),
    )


def weekly_totals(cases: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per location, weeks starting on Monday."""
    return (
        cases.withColumn("week_start", monday_on_or_before("report_date"))
        .groupBy("state_code", "week_start")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count(F.lit(1)).alias("days_reported"),
        )
    )


def week_over_week_change(cases: DataFrame) -> DataFrame:
    """7-day mean of new cases at each location's latest day vs seven days before."""
    with_latest = cases.withColumn("_latest", F.max("report_date").over(Window.partitionBy("state_code")))
    per_code = with_latest.groupBy("state_code").agg(
        F.max("_latest").alias("latest_date"),
        F.max(F.when(F.col("report_date") == F.col("_latest"), F.col("new_cases_7d_avg"))).alias("current"),
        F.max(
            F.when(F.col("report_date") == F.date_sub(F.col("_latest"), 7), F.col("new_cases_7d_avg"))
        ).alias("previous"),
    )
    return per_code.withColumn(
        "pct_change",
        F.when(
            F.col("previous") != 0,
            round_half_even((F.col("current") - F.col("previous")) / F.col("previous") * 100.0, 1),
        ),
    )


def rate_ranking(comparison: DataFrame) -> DataFrame:
    """Rank locations (rollup excluded) by their highest cases per 100k.

    Equal values share a rank and gaps follow. The rank comes from a
    distributed range sort, so the number of locations is not limited by
    what one task can hold.
    """
    ranked = comparison.where(F.col("total_cases_per_100k").isNotNull()).select(
        "state_code", "total_cases_per_100k"
    )
    return with_global_rank(ranked, "total_cases_per_100k", descending=True)


def vax_milestone_dates(vax_state: DataFrame) -> DataFrame:
    """First day each location reached 50% and 70% fully vaccinated."""
    pct = F.col("pct_fully_vaccinated")
    return vax_state.groupBy("state_code").agg(
        F.min(F.when(pct >= 50, F.col("report_date"))).alias("reached_50"),
        F.min(F.when(pct >= 70, F.col("report_date"))).alias("reached_70"),
        F.max(pct).alias("max_pct"),
    )


def dose_mix_share(vax_state: DataFrame) -> DataFrame:
    """Share of doses by maker per location on the latest report day."""
    latest = on_latest_day(vax_state)
    total = F.col("doses_janssen") + F.col("doses_moderna") + F.col("doses_pfizer")
    out = latest.select("state_code", "doses_janssen", "doses_moderna", "doses_pfizer", total.alias("maker_total"))
    return out.select(
        "state_code",
        "maker_total",
        *[safe_ratio_pct(f"doses_{m}", "maker_total", 2).alias(f"{m}_pct") for m in ("janssen", "moderna", "pfizer")],
    )


def peak_case_days(cases: DataFrame) -> DataFrame:
    """Day of the highest 7-day mean of new cases per location (earliest on ties)."""
    ranked = cases.where(F.col("new_cases_7d_avg").isNotNull())
    order = F.struct(-F.col("new_cases_7d_avg"), F.col("report_date"))
    return ranked.groupBy("state_code").agg(
        F.min_by("report_date", order).alias("peak_date"),
        F.max("new_cases_7d_avg").alias("peak_value"),
    )


def case_fatality_ratio(cases: DataFrame) -> DataFrame:
    """Deaths per hundred cases per location, from its highest cumulative counts."""
    per_code = cases.groupBy("state_code").agg(
        F.max("total_cases").alias("max_cases"), F.max("total_deaths").alias("max_deaths")
    )
    return per_code.withColumn("cfr_pct", safe_ratio_pct("max_deaths", "max_cases", 2))


def state_national_dose_gap(
    vax_national: DataFrame, vax_state: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """National cumulative doses per day beside the sum over top-level parts."""
    parts = vax_state.join(_part_codes(jurisdictions), on="state_code", how="inner")
    per_day = parts.groupBy("report_date").agg(
        F.sum("doses_administered").alias("parts_doses"),
        F.count(F.lit(1)).alias("parts_reporting"),
    )
    return (
        vax_national.select("report_date", F.col("doses_administered").alias("national_doses"))
        .join(per_day, on="report_date", how="left")
        .select(
            "report_date",
            "national_doses",
            "parts_doses",
            F.coalesce(F.col("parts_reporting"), F.lit(0)).cast("bigint").alias("parts_reporting"),
            (F.col("national_doses") - F.col("parts_doses")).alias("gap"),
        )
    )


def daily_anomaly_flags(cases: DataFrame, min_cases: float = 50, factor: float = 3) -> DataFrame:
    """Days whose new cases jump far above the mean of the 7 preceding reports."""
    w = ordered_window(["state_code"], "report_date")
    with_base = cases.withColumn("baseline", preceding_mean("new_cases", w, 7))
    flagged = with_base.where(
        F.col("new_cases").isNotNull()
        & F.col("baseline").isNotNull()
        & (F.col("new_cases") >= F.lit(float(min_cases)))
        & (F.col("new_cases") > F.lit(float(factor)) * F.col("baseline"))
    )
    return flagged.select(
        "state_code",
        "report_date",
        "new_cases",
        "baseline",
        F.when(F.col("baseline") != 0, F.col("new_cases") / F.col("baseline")).alias("ratio"),
    )


def cumulative_decreases(cases: DataFrame) -> DataFrame:
    """Days on which a location's cleaned cumulative cases fall below the previous row."""
    w = ordered_window(["state_code"], "report_date")
    prev = cases.withColumn("previous_total", F.lag("total_cases").over(w))
    return prev.where(F.col("total_cases") < F.col("previous_total")).select(
        "state_code",
        "report_date",
        "total_cases",
        "previous_total",
        (F.col("previous_total") - F.col("total_cases")).alias("decrease"),
    )


def missing_report_days(cases: DataFrame) -> DataFrame:
    """Calendar days without a row strictly inside each location's reporting span.

    Each row looks only at the next reported day and emits the gap between,
    so the work is proportional to the output, with no calendar grid.
    """
    w = ordered_window(["state_code"], "report_date")
    nxt = cases.select("state_code", "report_date").withColumn("_next", F.lead("report_date").over(w))
    gaps = nxt.where(F.datediff("_next", "report_date") > 1)
    days = F.sequence(F.date_add("report_date", 1), F.date_sub("_next", 1))
    return gaps.select("state_code", F.explode(days).alias("report_date"))


def stale_reporters(cases: DataFrame, as_of: str = "2023-06-30", silent_days: int = 14) -> DataFrame:
    """Locations whose latest report up to ``as_of`` is over ``silent_days`` older."""
    ref = F.lit(as_of).cast("date")
    last = cases.where(F.col("report_date") <= ref).groupBy("state_code").agg(
        F.max("report_date").alias("last_report_date")
    )
    return last.where(F.col("last_report_date") < F.date_sub(ref, silent_days)).select(
        "state_code", "last_report_date", F.datediff(ref, F.col("last_report_date")).alias("days_silent")
    )


def population_gaps(cases: DataFrame, vax_state: DataFrame) -> DataFrame:
    """Codes in either cleaned table without a population, with row counts."""
    c = cases.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("case_rows"), F.max("population").alias("_pc"),
        F.max(F.col("population").isNull()).alias("_nc")
    )
    v = vax_state.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("vax_rows"), F.max("population").alias("_pv"),
        F.max(F.col("population").isNull()).alias("_nv")
    )
    both = c.join(v, on="state_code", how="full")
    missing = F.coalesce(F.col("_nc"), F.lit(False)) | F.coalesce(F.col("_nv"), F.lit(False))
    return both.where(missing).select(
        "state_code",
        F.coalesce(F.col("case_rows"), F.lit(0)).cast("bigint").alias("case_rows"),
        F.coalesce(F.col("vax_rows"), F.lit(0)).cast("bigint").alias("vax_rows"),
    )


def reporting_coverage(cases: DataFrame) -> DataFrame:
    """Per location: first and last day, days reported and share of the span covered."""
    per_code = cases.groupBy("state_code").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return per_code.withColumn("span_days", span).withColumn(
        "coverage_pct", round_half_even(F.col("days_reported") / F.col("span_days") * 100.0, 1)
    )


def running_total_cases(cases: DataFrame) -> DataFrame:
    """Cumulative cases rebuilt from the daily counts, beside the reported totals."""
    w = ordered_window(["state_code"], "report_date")
    return cases.select(
        "state_code",
        "report_date",
        "new_cases",
        "total_cases",
        running_total("new_cases", w).alias("running_new_cases"),
    )


def cumulative_consistency(cases: DataFrame) -> DataFrame:
    """Growth of reported cumulative cases against the sum of daily cases.

    Positive gaps show daily counts exceeding growth, as after corrections.
    """
    whole = Window.partitionBy("state_code")
    has_total = F.col("total_cases").isNotNull()
    marked = cases.withColumns(
        {
            "_first": F.min(F.when(has_total, F.col("report_date"))).over(whole),
            "_last": F.max(F.when(has_total, F.col("report_date"))).over(whole),
        }
    )
    inside = (F.col("report_date") > F.col("_first")) & (F.col("report_date") <= F.col("_last"))
    per_code = marked.groupBy("state_code").agg(
        F.max(F.when(F.col("report_date") == F.col("_first"), F.col("total_cases"))).alias("first_total"),
        F.max(F.when(F.col("report_date") == F.col("_last"), F.col("total_cases"))).alias("last_total"),
        F.sum(F.when(inside, F.col("new_cases"))).alias("daily_sum"),
    )
    return per_code.withColumn(
        "gap", F.col("daily_sum") - (F.col("last_total") - F.col("first_total"))
    )


def cases_vs_vax_regression(points: DataFrame) -> DataFrame:
    """Least-squares line of case rate per 100k on percent vaccinated, and Pearson r."""
    x, y = F.col("pct_fully_vaccinated"), F.col("total_cases_per_100k")
    stats = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.corr(x, y).alias("_r"),
        (F.min(x) < F.max(x)).alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
    )
    fit_ok = (F.col("n") >= 2) & F.coalesce(F.col("_x_varies"), F.lit(False))
    return stats.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(fit_ok, F.col("_slope")).alias("slope"),
        F.when(fit_ok, F.col("_intercept")).alias("intercept"),
        F.when(fit_ok & F.coalesce(F.col("_y_varies"), F.lit(False)), F.col("_r")).alias("r"),
    )


def approx_state_summary(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of daily new cases per location, exact n/min/max.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so the cost does not grow with a location's row count.
    """
    valued = cases.where(F.col("new_cases").isNotNull())
    return valued.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("new_cases", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.min("new_cases").alias("min_value"),
        F.max("new_cases").alias("max_value"),
    ).select(
        "state_code",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "min_value",
        "max_value",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed feeds: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def national_cases_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_cases_trend(CleanTables(spark, data_dir).cases)


def top_states_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_states_cases(CleanTables(spark, data_dir).cases)


def national_vax_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_vax_trend(CleanTables(spark, data_dir).vax_national)


def latest_vax_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return latest_vax_by_state(t.vax_state, t.dimension)


def state_cases_vs_vax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return state_cases_vs_vax(t.cases, t.vax_state)


def state_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_series(CleanTables(spark, data_dir).cases)


def kpi_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return kpi_totals(t.cases, t.vax_national)


def top_vax_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return top_vax_states(t.vax_state, t.dimension)


def cases_vs_vax_complete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return cases_vs_vax_complete(t.cases, t.vax_state)


def state_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_summary(CleanTables(spark, data_dir).cases)


def date_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_bounds(CleanTables(spark, data_dir).cases)


def reporting_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_locations(CleanTables(spark, data_dir).cases)


def kpi_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_display(kpi_totals_job(spark, data_dir))


def rollup_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return rollup_reconciliation(t.cases, t.jurisdictions)


def parent_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return parent_rollup(t.cases, read_table(spark, data_dir, "reporting_units"))


def weekly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_totals(CleanTables(spark, data_dir).cases)


def week_over_week_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_over_week_change(CleanTables(spark, data_dir).cases)


def rate_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return rate_ranking(state_cases_vs_vax(t.cases, t.vax_state))


def vax_milestone_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vax_milestone_dates(CleanTables(spark, data_dir).vax_state)


def dose_mix_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dose_mix_share(CleanTables(spark, data_dir).vax_state)


def peak_case_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_case_days(CleanTables(spark, data_dir).cases)


def case_fatality_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_fatality_ratio(CleanTables(spark, data_dir).cases)


def state_national_dose_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return state_national_dose_gap(t.vax_national, t.vax_state, t.jurisdictions)


def daily_anomaly_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_anomaly_flags(CleanTables(spark, data_dir).cases)


def cumulative_decreases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_decreases(CleanTables(spark, data_dir).cases)


def missing_report_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_report_days(CleanTables(spark, data_dir).cases)


def stale_reporters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_reporters(CleanTables(spark, data_dir).cases)


def population_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return population_gaps(t.cases, t.vax_state)


def reporting_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_coverage(CleanTables(spark, data_dir).cases)


def running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_total_cases(CleanTables(spark, data_dir).cases)


def cumulative_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_consistency(CleanTables(spark, data_dir).cases)


def cases_vs_vax_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return cases_vs_vax_regression(cases_vs_vax_complete(t.cases, t.vax_state))


def approx_state_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_state_summary(CleanTables(spark, data_dir).cases)
