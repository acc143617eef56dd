"""What was reported when: versions, corrections and rebuilt tables.

The cleaned tables keep the last delivery of each location and day. The jobs here use all
deliveries: how a day's figure filled in, each version of a report with its period of validity,
the cases table as the archived API responses would have built it, and where the API and the
landed fallback feeds disagree.

A location may hold a large share of all rows. Deliveries are therefore grouped by location and
day (a group has at most one delivery per landing run), never by location alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelspark.functions.formatting import utc_date
from panelspark.operators.cleaning import exclude_code, keep_known_codes
from panelspark.operators.timeseries import last_rows_per_group, ordered_window
from panelspark.plans.cleaning import cases_from_parsed, parse_feed, parse_valid_cases
from panelspark.plans.reports import ROLLUP_CODE
from panelspark.plans.warehouse import FACT_CASES
from panelspark.session import new_work_dir
from panelspark.sources.api_pages import fallback_tables, paged_json_records
from panelspark.sources.feeds import CASES, FEEDS, FeedSpec
from panelspark.sources.table_store import TableSpec, TableStore, upsert
from panelspark.sources.tables import locations, read_table

log = logging.getLogger("panelspark")

KEY = ["report_date", "state_code"]

# The cases table with the fetch attempt that each row comes from.
REBUILT_CASES = TableSpec(
    name="rebuilt_cases",
    schema=StructType([*FACT_CASES.schema.fields, StructField("attempt_id", LongType(), False)]),
    keys=FACT_CASES.keys,
    partition_col=FACT_CASES.partition_col,
    partition_sql=FACT_CASES.partition_sql,
)


def known_changes(feed: DataFrame, domain: DataFrame) -> DataFrame:
    """By how much each day's landings change what is known of a report day, without the rollup.

    Only deliveries that raise a code's greatest ``src_seq`` change what is known. Columns:
    ``report_date``, ``lag_days`` and the changes of ``cases``, ``values`` (codes with a number)
    and ``codes``. Sums up to a lag give what was known by then.
    """
    parsed = exclude_code(parse_valid_cases(feed, keep=["fetched_at"]), ROLLUP_CODE)
    lag_days = F.date_diff(utc_date("fetched_at"), F.col("report_date")).alias("lag_days")
    landed = parsed.groupBy(*KEY, lag_days).agg(F.max(F.struct("src_seq", "new_cases")).alias("last"))
    landed = keep_known_codes(landed, "state_code", domain)

    by_lag = ordered_window(KEY, "lag_days")
    before = F.max("last").over(by_lag.rowsBetween(Window.unboundedPreceding, -1))
    raised = F.col("before").isNull() | (F.col("last.src_seq") > F.col("before.src_seq"))

    def change(now: F.Column, earlier: F.Column) -> F.Column:
        return F.sum(F.when(raised, F.coalesce(now, F.lit(0)) - F.coalesce(earlier, F.lit(0))).otherwise(0))

    return landed.withColumn("before", before).groupBy("report_date", "lag_days").agg(
        change(F.col("last.new_cases"), F.col("before.new_cases")).alias("cases"),
        change(F.col("last.new_cases").isNotNull().cast("int"), F.col("before.new_cases").isNotNull().cast("int")).alias(
            "values"
        ),
        F.count_if(F.col("before").isNull()).alias("codes"),
    )


def reporting_triangle(feed: DataFrame, domain: DataFrame) -> DataFrame:
    """New cases of each report day as known after each number of days, without the rollup.

    A delivery counts from its landing day on, until one with a greater ``src_seq`` lands. The
    changes per report day and lag are added up, so no lag is joined with earlier ones.
    """
    changes = known_changes(feed, domain)
    so_far = ordered_window(["report_date"], "lag_days").rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select(
        "report_date",
        "lag_days",
        F.when(F.sum("values").over(so_far) > 0, F.sum("cases").over(so_far)).alias("known_cases"),
        F.sum("codes").over(so_far).alias("codes_known"),
    )
    final = F.last("known_cases").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.withColumn("final_cases", final).withColumn(
        "known_share", F.when(F.col("final_cases") != 0, F.col("known_cases") / F.col("final_cases"))
    )


def case_report_versions(feed: DataFrame, domain: DataFrame) -> DataFrame:
    """Every version of the reported figures per location and day, with its period of validity.

    A version begins where any measure differs from the delivery before, so figures that change
    and change back make three versions. ``valid_to`` is NULL for the current one.
    """
    measures = CASES.clean_measures
    known = keep_known_codes(parse_valid_cases(feed, keep=["fetched_at"]), "state_code", domain)
    w = ordered_window(KEY, "src_seq")
    figures = F.struct(*measures)
    # Copies of a delivery share src_seq and follow each other, so they never begin a version.
    numbered = known.withColumns({"delivery": F.dense_rank().over(w), "changed": ~F.lag(figures).over(w).eqNullSafe(figures)})
    numbered = numbered.withColumn("deliveries", F.max("delivery").over(Window.partitionBy(*KEY)))
    starts = numbered.where("changed")
    return starts.select(
        *KEY,
        F.row_number().over(w).alias("version"),
        *measures,
        (F.coalesce(F.lead("delivery").over(w), F.col("deliveries") + 1) - F.col("delivery")).cast("long").alias("deliveries"),
        F.col("src_seq").alias("first_src_seq"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
    )


def attempt_order(pages: DataFrame) -> DataFrame:
    """When each fetch attempt began: ``attempt_id`` and the time of its first page."""
    first = pages.where(F.col("page_offset") == 0)
    return first.groupBy("attempt_id").agg(F.max("fetched_at").alias("began_at"))


def cases_from_attempts(pages: DataFrame, domain: DataFrame) -> DataFrame:
    """The cases table after cleaning and upserting each successful attempt by itself, in order.

    The attempt is one more key of the cleaning windows, so all attempts are cleaned in one plan
    and never see each other; of each location and day the row of the last attempt stays, whole.
    """
    records = paged_json_records(pages).where(F.col("endpoint") == CASES.name)
    cleaned = cases_from_parsed(parse_valid_cases(records, keep=["attempt_id"]), domain, series=["attempt_id"])
    ordered = cleaned.join(attempt_order(pages), on="attempt_id").withColumn("_order", F.struct("began_at", "attempt_id"))
    return last_rows_per_group(ordered, KEY, "_order", 1).select(*REBUILT_CASES.schema.fieldNames())


def rebuild_cases(spark: SparkSession, pages: DataFrame, domain: DataFrame, root: str) -> DataFrame:
    """Write the rebuilt cases table below ``root`` and return its rows; doing so again changes nothing."""
    store = TableStore(spark, root)
    store.create_if_absent([REBUILT_CASES])
    upsert(store, REBUILT_CASES, cases_from_attempts(pages, domain))
    return store.read(REBUILT_CASES)


def _last_values(parsed: DataFrame, spec: FeedSpec, order: F.Column, domain: DataFrame) -> DataFrame:
    """Per location and day the measures of the last row by ``order``, as the struct ``last``."""
    if not spec.code_col:
        parsed = parsed.withColumn("state_code", F.lit(ROLLUP_CODE))
    keyed = parsed.where(F.col("report_date").isNotNull() & F.col("state_code").isNotNull())
    last = keyed.groupBy(*KEY).agg(F.max_by(F.struct(*spec.clean_measures), order).alias("last"))
    return keep_known_codes(last, "state_code", domain) if spec.code_col else last


def compared_feed(
    spec: FeedSpec, records: DataFrame, began: DataFrame, fallback: DataFrame, domain: DataFrame
) -> DataFrame:
    """Every value of the API's newest records beside the fallback's: one row per key and measure.

    ``differs`` is true for values that differ, and for all values of keys that the fallback lacks.
    """
    own = records.where(F.col("endpoint") == spec.name).join(began, on="attempt_id")
    api = parse_feed(own, spec, keep=["began_at", "attempt_id"])
    newest = _last_values(api, spec, F.struct("began_at", "attempt_id", "src_seq"), domain)
    landed = _last_values(parse_feed(fallback, spec), spec, F.col("src_seq"), domain)
    both = newest.join(landed.select(*KEY, F.col("last").alias("other")), on=KEY, how="left")
    values = F.array(
        *[
            F.struct(F.lit(c).alias("measure"), F.col(f"last.{c}").alias("api_value"), F.col(f"other.{c}").alias("fallback_value"))
            for c in spec.clean_measures
        ]
    )
    in_fallback = F.col("other").isNotNull().alias("in_fallback")
    long = both.select(F.lit(spec.name).alias("feed"), *KEY, F.inline(values), in_fallback)
    same = F.col("in_fallback") & F.col("api_value").eqNullSafe(F.col("fallback_value"))
    return long.withColumn("differs", ~same)


def fallback_drift(spark: SparkSession, pages: DataFrame, fallbacks: dict[str, DataFrame], domain: DataFrame) -> DataFrame:
    """The values in which the API's newest records and the fallback feeds differ.

    Logs per feed how many values were compared and how many differ. The comparison is written
    once to the shared folder, so counting does not repeat it.
    """
    records, began = paged_json_records(pages), attempt_order(pages)
    path = new_work_dir(spark, "fallback_drift")
    for spec in FEEDS:
        compared_feed(spec, records, began, fallbacks[spec.name], domain).write.mode("append").parquet(path)
    compared = spark.read.parquet(path)
    counts = compared.groupBy("feed").agg(F.count("*").alias("values"), F.count_if("differs").alias("differing"))
    for row in counts.orderBy("feed").collect():  # one row per feed
        log.info("%s: %d values compared with the fallback, %d differ", row.feed, row["values"], row.differing)
    return compared.where("differs").drop("differs")


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def reporting_triangle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each report day's new cases filled in, from the landed cases."""
    return reporting_triangle(read_table(spark, data_dir, CASES.table), locations(spark, data_dir))


def case_report_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of all landed case reports, stored as a table of their own and read from it."""
    path = new_work_dir(spark, "case_report_versions")
    case_report_versions(read_table(spark, data_dir, CASES.table), locations(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rebuild_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cases table rebuilt from the archived API responses into the shared folder."""
    root = new_work_dir(spark, "rebuilt_cases")
    return rebuild_cases(spark, read_table(spark, data_dir, "api_pages"), locations(spark, data_dir), root)


def fallback_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the archived API records and the landed feeds."""
    pages = read_table(spark, data_dir, "api_pages")
    return fallback_drift(spark, pages, fallback_tables(spark, data_dir), locations(spark, data_dir))
