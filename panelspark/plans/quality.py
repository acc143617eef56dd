"""Constraint checks, value profiles and delivery monitoring.

The checks return the violating rows as a DataFrame, so a load can fail on
them before it writes anything (``require_empty``). The profiles count NULL,
junk and negative values; the monitoring reports look at repeated and late
deliveries of the raw feeds.

Grouping by location and day is always done in two steps where a group may
be large: first per delivery (copies of a delivery merge map-side), then per
key, so a location that resends old days every run is combined before the
shuffle rather than inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.formatting import utc_date
from panelspark.functions.numeric import round_half_even
from panelspark.functions.parsing import parse_iso_day, parse_measure
from panelspark.operators.cleaning import ensure_columns, keep_known_codes
from panelspark.plans.cleaning import parse_feed
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES, FEEDS, FeedSpec
from panelspark.sources.tables import locations, read_table


class ConstraintViolation(RuntimeError):
    """Raised when a check finds violating rows before a load."""


def require_empty(check: DataFrame, what: str, sample: int = 5) -> None:
    """Fail when ``check`` has any row; the message shows a few of them."""
    rows = check.take(sample)
    if rows:
        raise ConstraintViolation(f"{what}: violations found, e.g. {[r.asDict() for r in rows]}")


def keyed_rows(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parsed rows with a day and a code, negatives included.

    Whether a code is known is looked up after grouping: a code may hold a large share of all rows.
    """
    return parse_feed(feed, spec, keep_negatives=True).where(
        F.col("report_date").isNotNull() & F.col("state_code").isNotNull()
    )


# ---------------------------------------------------------------------------
# Constraint checks
# ---------------------------------------------------------------------------


def check_not_null(feed: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """Raw rows whose natural key is missing after parsing, with which key."""
    feed = ensure_columns(feed, spec.raw_columns)
    no_day = parse_iso_day(spec.date_col).isNull()
    no_code = F.col(spec.code_col).isNull()
    which = (
        F.when(no_day & no_code, F.lit("both"))
        .when(no_day, F.lit("report_date"))
        .when(no_code, F.lit("state_code"))
    )
    return feed.select(
        F.col("src_seq").cast("bigint").alias("src_seq"),
        F.col(spec.date_col).alias("submission_date"),
        F.col(spec.code_col).alias("state"),
        which.alias("which_key"),
    ).where(F.col("which_key").isNotNull())


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Natural keys held by more than one row of a table, with the row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_unique(feed: DataFrame, domain: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """Keys held by two or more rows of the parsed feed, before keep-last.

    n_rows counts every row (copies included); n_deliveries counts distinct
    deliveries (src_seq).
    """
    rows = keyed_rows(feed, spec)
    per_delivery = rows.groupBy("report_date", "state_code", "src_seq").agg(F.count(F.lit(1)).alias("_n"))
    repeated = (
        per_delivery.groupBy("report_date", "state_code")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_deliveries"))
        .where(F.col("n_rows") > 1)
    )
    return keep_known_codes(repeated, "state_code", domain)


def check_foreign_key(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes of ``facts`` missing from the dimension, with their row counts.

    Counts first, so the anti join sees one row per code.
    """
    per_code = facts.groupBy("state_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_code.join(dimension.select("state_code"), on="state_code", how="left_anti")


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------


def null_profile(df: DataFrame, digits: int = 1) -> DataFrame:
    """NULL share per column in percent, only where it rounds above zero.

    One aggregation pass over the table; an empty table gives no rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
    ]
    counts = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_nulls")) for c in df.columns]
    long = counts.select("_rows", F.explode(F.array(*pairs)).alias("p")).select("_rows", "p.*")
    pct = round_half_even(F.col("_nulls") / F.col("_rows") * 100.0, digits)
    return long.select("column_name", F.when(F.col("_rows") > 0, pct).alias("null_pct")).where(
        F.col("null_pct") > 0
    )


def negative_counts(feed: DataFrame, domain: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """Negative parsed values per measure among rows with a valid, known key.

    Every measure gets a row, zero included; text that does not parse never
    counts.
    """
    per_code = keyed_rows(feed, spec).groupBy("state_code").agg(
        *[F.count_if(F.col(c) < 0).alias(c) for c in spec.clean_measures]
    )
    known = keep_known_codes(per_code, "state_code", domain)
    counts = known.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in spec.clean_measures])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("negatives"))
             for c in spec.clean_measures]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def feed_quality(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per raw measure column of one feed: rows, NULLs, junk text and negatives."""
    feed = ensure_columns(feed, spec.raw_columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for raw, _ in spec.measures:
        value = parse_measure(raw)
        aggs += [
            F.count_if(F.col(raw).isNull()).alias(f"{raw}__nulls"),
            F.count_if(F.col(raw).isNotNull() & value.isNull()).alias(f"{raw}__unparsable"),
            F.count_if(value < 0).alias(f"{raw}__negatives"),
        ]
    counts = feed.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(raw).alias("column_name"),
            F.col(f"{raw}__nulls").alias("nulls"),
            F.col(f"{raw}__unparsable").alias("unparsable"),
            F.col(f"{raw}__negatives").alias("negatives"),
        )
        for raw, _ in spec.measures
    ]
    return counts.select("_rows", F.explode(F.array(*pairs)).alias("p")).select(
        F.lit(spec.table).alias("feed"),
        "p.column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("p.nulls").cast("bigint").alias("nulls"),
        F.col("p.unparsable").cast("bigint").alias("unparsable"),
        F.col("p.negatives").cast("bigint").alias("negatives"),
    )


# ---------------------------------------------------------------------------
# Quarantine of rows that cleaning drops or alters
# ---------------------------------------------------------------------------

QUARANTINE_REASONS = (
    "null_date",
    "bad_date",
    "null_code",
    "unknown_code",
    "bad_number",
    "negative",
    "superseded",
)


def quarantine_bad_rows(feed: DataFrame, domain: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """Every raw row that cleaning drops or alters, once per (src_seq, reason).

    A row is superseded when its key is valid and a later delivery exists for
    the same day and code; the latest delivery per key is found by an
    aggregate (combined map-side) and joined back.
    """
    feed = ensure_columns(feed, spec.raw_columns)
    raw_cols = [spec.date_col, spec.code_col] + [r for r, _ in spec.measures]
    day = parse_iso_day(spec.date_col)
    code = F.col(spec.code_col)
    known_codes = domain.select(F.col("state_code").alias("_code"), F.lit(True).alias("_known"))
    base = feed.select(
        F.col("src_seq").cast("bigint").alias("src_seq"), *raw_cols, day.alias("_day")
    ).join(known_codes, F.col(spec.code_col) == F.col("_code"), "left")
    valid_key = F.col("_day").isNotNull() & code.isNotNull() & F.coalesce(F.col("_known"), F.lit(False))
    latest = (
        base.where(valid_key)
        .groupBy("_day", F.col(spec.code_col).alias("_c"))
        .agg(F.max("src_seq").alias("_latest"))
    )
    joined = base.join(
        latest.withColumnRenamed("_day", "_l_day"),
        (F.col("_day") == F.col("_l_day")) & (code == F.col("_c")),
        "left",
    )
    values = [parse_measure(r) for r, _ in spec.measures]
    bad_number = F.lit(False)
    negative = F.lit(False)
    for (raw, _), v in zip(spec.measures, values):
        bad_number = bad_number | (F.col(raw).isNotNull() & v.isNull())
        negative = negative | F.coalesce(v < 0, F.lit(False))
    flags = [
        (F.col(spec.date_col).isNull(), "null_date"),
        (F.col(spec.date_col).isNotNull() & F.col("_day").isNull(), "bad_date"),
        (code.isNull(), "null_code"),
        (code.isNotNull() & ~F.coalesce(F.col("_known"), F.lit(False)), "unknown_code"),
        (bad_number, "bad_number"),
        (negative, "negative"),
        (valid_key & (F.col("src_seq") < F.col("_latest")), "superseded"),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in flags]), lambda r: r.isNotNull()
    )
    tagged = joined.select(
        "src_seq",
        F.explode(reasons).alias("reason"),
        F.col(spec.date_col).alias("submission_date"),
        F.col(spec.code_col).alias("state"),
        *[F.col(r) for r, _ in spec.measures],
    )
    return tagged.dropDuplicates(["src_seq", "reason"])


# ---------------------------------------------------------------------------
# Delivery monitoring
# ---------------------------------------------------------------------------


def _per_delivery(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per (report_date, state_code, src_seq); copies merged map-side, codes not yet checked."""
    return keyed_rows(feed, spec).groupBy("report_date", "state_code", "src_seq").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in spec.clean_measures]
    )


def duplicate_deliveries(feed: DataFrame, domain: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """Location-days delivered more than once, and how many distinct versions."""
    deliveries = _per_delivery(feed, spec)
    version = F.struct(*[F.col(c) for c in spec.clean_measures])
    repeated = (
        deliveries.groupBy("report_date", "state_code")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(version).alias("versions"),
            F.min("src_seq").alias("first_src_seq"),
            F.max("src_seq").alias("last_src_seq"),
        )
        .where(F.col("deliveries") >= 2)
    )
    return keep_known_codes(repeated, "state_code", domain)


def report_revisions(feed: DataFrame, domain: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """First and last delivered cumulative cases of repeated location-days.

    Copies of a delivery share their ``src_seq``, so they need no grouping of their own.
    """
    per_key = (
        keyed_rows(feed, spec).groupBy("report_date", "state_code")
        .agg(
            F.min("src_seq").alias("_first"),
            F.max("src_seq").alias("_last"),
            F.min_by("total_cases", "src_seq").alias("first_total_cases"),
            F.max_by("total_cases", "src_seq").alias("last_total_cases"),
        )
        .where(F.col("_first") < F.col("_last"))
    )
    return keep_known_codes(per_key, "state_code", domain).select(
        "report_date",
        "state_code",
        "first_total_cases",
        "last_total_cases",
        (F.col("last_total_cases") - F.col("first_total_cases")).alias("revision"),
    )


def late_report_lag(
    feed: DataFrame, domain: DataFrame, spec: FeedSpec = CASES, late_after_days: int = 7
) -> DataFrame:
    """How late each location's deliveries land after the report day.

    The median is the lower median, found from counts per distinct lag, so no
    location's lags are ever gathered in one place.
    """
    feed = ensure_columns(feed, spec.raw_columns)
    rows = feed.select(
        F.col("src_seq").cast("bigint").alias("src_seq"),
        F.col(spec.code_col).alias("state_code"),
        parse_iso_day(spec.date_col).alias("report_date"),
        F.col("fetched_at"),
    ).where(F.col("report_date").isNotNull() & F.col("state_code").isNotNull())
    lag = F.datediff(utc_date("fetched_at"), F.col("report_date")).cast("int")
    once = rows.groupBy("state_code", "src_seq").agg(F.first(lag).alias("lag_days"))
    per_lag = once.groupBy("state_code", "lag_days").agg(F.count(F.lit(1)).alias("_n"))
    per_lag = keep_known_codes(per_lag, "state_code", domain)
    w = Window.partitionBy("state_code").orderBy("lag_days")
    code_total = Window.partitionBy("state_code")
    ranked = per_lag.withColumns(
        {
            "_cum": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_total": F.sum("_n").over(code_total),
        }
    )
    median_pos = F.floor((F.col("_total") - 1) / 2) + 1  # 1-based position of the lower median
    return ranked.groupBy("state_code").agg(
        F.sum("_n").alias("deliveries"),
        F.max("lag_days").alias("max_lag_days"),
        F.sum(F.when(F.col("lag_days") > late_after_days, F.col("_n")).otherwise(0)).cast("bigint").alias(
            "late_deliveries"
        ),
        F.min(F.when(F.col("_cum") >= median_pos, F.col("lag_days"))).alias("median_lag_days"),
    )


def approx_distinct_reporters(feed: DataFrame, spec: FeedSpec = CASES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct location texts per report day (HyperLogLog++)."""
    feed = ensure_columns(feed, spec.raw_columns)
    rows = feed.select(
        parse_iso_day(spec.date_col).alias("report_date"), F.col(spec.code_col).alias("_code")
    ).where(F.col("report_date").isNotNull() & F.col("_code").isNotNull())
    return rows.groupBy("report_date").agg(F.approx_count_distinct("_code", rsd).alias("distinct_codes"))


def heavy_reporters(feed: DataFrame, spec: FeedSpec = CASES, share: float = 0.01) -> DataFrame:
    """Location texts (NULL included) holding at least ``share`` of all rows.

    Counts are exact: a grouped count is combined map-side, so even a code
    holding a third of all rows costs one small partial count per task.
    """
    per_code = feed.groupBy(F.col(spec.code_col).alias("state")).agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = feed.select(F.count(F.lit(1))).scalar()
    return per_code.where(F.col("rows_estimate") >= F.lit(share) * total)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed feeds: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASES.table)


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(_cases(spark, data_dir))


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique(_cases(spark, data_dir), locations(spark, data_dir))


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelspark.plans.reports import CleanTables

    t = CleanTables(spark, data_dir)
    return check_foreign_key(t.vax_state, t.dimension)


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelspark.plans.cleaning import clean_cases_job

    return null_profile(clean_cases_job(spark, data_dir))


def negative_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_counts(_cases(spark, data_dir), locations(spark, data_dir))


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [feed_quality(read_table(spark, data_dir, f.table), f) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows, written to their own table and read back from it."""
    path = new_work_dir(spark, "quarantine_cases")
    quarantine_bad_rows(_cases(spark, data_dir), locations(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_deliveries(_cases(spark, data_dir), locations(spark, data_dir))


def report_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_revisions(_cases(spark, data_dir), locations(spark, data_dir))


def late_report_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_report_lag(_cases(spark, data_dir), locations(spark, data_dir))


def approx_distinct_reporters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_reporters(_cases(spark, data_dir))


def approx_heavy_reporters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_reporters(_cases(spark, data_dir))

