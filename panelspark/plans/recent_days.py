"""What was known at a point in time: estimates of recent days, and training rows for forecasts.

Reports of a day keep arriving for weeks. Both jobs use, for each reference day, only what had
landed by then, so that neither an estimate nor a model trained on these rows sees the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.formatting import utc_date
from panelspark.operators.cleaning import exclude_code
from panelspark.operators.timeseries import ordered_window
from panelspark.plans.cleaning import parse_feed, parse_valid_cases
from panelspark.plans.history import KEY, known_changes
from panelspark.plans.reports import ROLLUP_CODE
from panelspark.sources.feeds import CASES, VAX_STATE
from panelspark.sources.tables import locations, read_table

SETTLED_DAYS = 28  # after so many days a report day serves as a yardstick
BASE_DAYS = 56  # report days that make up the yardstick


def nowcast(feed: DataFrame, domain: DataFrame, first: str = "2021-06-30", last: str = "2023-06-30") -> DataFrame:
    """New cases of the last 27 report days before each month's end, scaled up to what they will become.

    A day is scaled by the share that earlier days had reached at the same age. ``final_cases``, what
    the day did become, is the track record; it alone uses reports that landed after ``as_of``.
    ``first`` and ``last`` are days of the first and last month.
    """
    lag = F.col("lag_days")
    known = [F.sum(F.when(lag <= age, F.col("cases")).otherwise(0)) for age in range(1, SETTLED_DAYS + 1)]
    by_day = known_changes(feed, domain).groupBy("report_date").agg(
        F.array(*known).alias("known"), F.sum("cases").alias("final")
    )
    months = F.sequence(*[F.trunc(F.lit(day).cast("date"), "month") for day in (first, last)], F.expr("interval 1 month"))
    as_of = feed.sparkSession.range(1).select(F.explode(months).alias("month")).select(F.last_day("month").alias("as_of"))
    span = F.sequence(F.date_sub("as_of", SETTLED_DAYS + BASE_DAYS - 1), F.date_sub("as_of", 1))
    days = as_of.select("as_of", F.explode(span).alias("report_date")).join(by_day, "report_date", "left")
    days = days.withColumn("age", F.date_diff("as_of", "report_date"))

    settled = F.col("age") >= SETTLED_DAYS
    at_its_age = F.get("known", F.col("age") - 1)
    recent = F.struct(
        "report_date",
        "age",
        F.coalesce(at_its_age, F.lit(0.0)).alias("known_cases"),
        F.coalesce("final", F.lit(0.0)).alias("final_cases"),
    )
    per_month = days.groupBy("as_of").agg(
        F.array(*[F.sum(F.when(settled, F.get("known", F.lit(i)))) for i in range(SETTLED_DAYS)]).alias("base"),
        F.collect_list(F.when(~settled, recent)).alias("recent"),  # 27 days
    )
    whole = F.get("base", F.lit(SETTLED_DAYS - 1))
    share = F.when(whole != 0, F.get("base", F.col("age") - 1) / whole)
    shared = per_month.select("as_of", "base", F.inline("recent")).withColumn("known_share", share)
    estimate = F.when(F.col("known_share") != 0, F.col("known_cases") / F.col("known_share"))
    return shared.select("as_of", "report_date", "known_cases", "known_share", estimate.alias("estimated_cases"), "final_cases")


def _weeks_around(feed: DataFrame, first: str, last: str) -> DataFrame:
    """Per Monday and code: cases of the two weeks before as known then, and of the week after."""
    monday = F.next_day("report_date", "MON")  # the first one after the report day
    parsed = exclude_code(parse_valid_cases(feed, keep=["fetched_at"]), ROLLUP_CODE)
    rows = parsed.select(*KEY, "src_seq", "new_cases", utc_date("fetched_at").alias("landed"))

    def latest_before(day: F.Column) -> F.Column:
        return F.max_by("new_cases", F.when(F.col("landed") < day, F.col("src_seq")))

    # One row per report day and code, before it is handed to the three Mondays.
    by_day = rows.groupBy(*KEY).agg(
        F.max_by("new_cases", "src_seq").alias("target"),
        latest_before(monday).alias("week1"),
        latest_before(F.date_add(monday, 7)).alias("week2"),
    )
    uses = F.array(
        F.struct(F.date_sub(monday, 7).alias("as_of"), F.lit("target").alias("week"), F.col("target").alias("cases")),
        F.struct(monday.alias("as_of"), F.lit("week1").alias("week"), F.col("week1").alias("cases")),
        F.struct(F.date_add(monday, 7).alias("as_of"), F.lit("week2").alias("week"), F.col("week2").alias("cases")),
    )
    latest = by_day.select("state_code", F.inline(uses))
    latest = latest.where(F.col("as_of").between(F.lit(first).cast("date"), F.lit(last).cast("date")))

    def cases(week: str) -> F.Column:
        return F.when(F.col("week") == week, F.col("cases"))

    return latest.groupBy("as_of", "state_code").agg(
        F.sum(cases("week1")).alias("cases_week1"),
        F.sum(cases("week2")).alias("cases_week2"),
        (F.count(cases("week1")) + F.count(cases("week2"))).cast("int").alias("days_known"),
        F.sum(cases("target")).alias("target_cases"),
        F.count(cases("target")).cast("int").alias("target_days"),
    )


def forecast_features(
    feed: DataFrame, vax_state: DataFrame, domain: DataFrame, first: str = "2021-02-01", last: str = "2023-06-19"
) -> DataFrame:
    """One training row per Monday and location: what was known then, and the cases that followed.

    Every report day matters to three Mondays only, so deliveries are handed to these instead of
    being joined with all. A vaccination count is handed to the first Monday that could know it,
    and carried on from there. ``first`` and ``last`` are Mondays.
    """
    start = F.lit(first).cast("date")
    vax = parse_feed(vax_state, VAX_STATE, keep=["fetched_at"]).where("fully_vaccinated IS NOT NULL")
    known_from = F.greatest(F.next_day(F.greatest("report_date", utc_date("fetched_at")), "MON"), start)
    count = F.struct("report_date", "src_seq", "fully_vaccinated")
    vax = vax.where("report_date IS NOT NULL AND state_code IS NOT NULL").groupBy(known_from.alias("as_of"), "state_code")
    both = _weeks_around(feed, first, last).join(vax.agg(F.max(count).alias("vax")), ["as_of", "state_code"], "full")
    so_far = ordered_window(["state_code"], "as_of").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("fully_vaccinated", F.max("vax").over(so_far)["fully_vaccinated"]).where("days_known > 0")
    return known.join(domain.select("state_code", "population"), "state_code").select(
        "as_of", "state_code", "cases_week1", "cases_week2", "days_known", "fully_vaccinated", "population",
        "target_cases", "target_days",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the days before each month's end, from the landed cases."""
    return nowcast(read_table(spark, data_dir, CASES.table), locations(spark, data_dir))


def forecast_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows from the landed cases and state vaccinations."""
    feeds = [read_table(spark, data_dir, feed.table) for feed in (CASES, VAX_STATE)]
    return forecast_features(*feeds, locations(spark, data_dir))
