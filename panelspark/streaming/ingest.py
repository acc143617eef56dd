"""Structured Streaming jobs over landed feed files.

Landed feed rows arrive as Parquet files in a folder. Each job reads them
with a file-stream source, checkpoints its progress in the shared folder,
and writes through ``foreachBatch`` into a versioned table store whose
commit records the stream's batch id: a batch replayed after a restart is
recognised and skipped, so no row is lost or counted twice.

* ``stream_case_ingest`` keeps the cleaned cases fact table current (late
  rows re-derive the days after them) and quarantines rows that fail
  validation in the same commit.
* ``stream_arrivals_per_hour`` counts landed rows per feed and UTC hour.
* ``stream_latest_by_location`` keeps each location's latest valid report.
* ``stream_late_rows`` emits rows landing more than a week after their day.
* ``stream_kpi_totals`` keeps the headline figures current.
* ``stream_watermarked_daily_cases`` sums the latest on-time delivery of each
  location per report day and closes each day after a lateness allowance,
  dropping rows that arrive later.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelspark.functions.formatting import utc_date, utc_hour_start
from panelspark.functions.parsing import parse_iso_day, parse_measure
from panelspark.operators.cleaning import null_negatives
from panelspark.plans.cleaning import clean_vax_national
from panelspark.plans.incremental import CasesMaintainer
from panelspark.plans.reports import kpi_totals
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES, FEEDS, VAX_NATIONAL, FeedSpec
from panelspark.sources.table_store import TableSpec, TableStore, new_version_id, stage_upsert
from panelspark.sources.tables import locations, read_table

log = logging.getLogger("panelspark")


def feed_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _applied(store: TableStore, batch_id: int) -> bool:
    last = store.last_tag()
    return last is not None and batch_id <= last


# ---------------------------------------------------------------------------
# Cleaned cases kept current
# ---------------------------------------------------------------------------

STREAM_QUARANTINE = TableSpec(
    name="quarantine",
    schema=StructType(
        [
            StructField("batch", LongType(), False),
            StructField("src_seq", LongType(), True),
            StructField("reason", StringType(), True),
            *[StructField(c, StringType(), True) for c in CASES.raw_columns],
        ]
    ),
    keys=("src_seq", "reason"),
    partition_col="batch_part",
    partition_sql="cast(batch as string)",
)


def row_failures(raw: DataFrame, domain: DataFrame, spec: FeedSpec = CASES) -> DataFrame:
    """Rows failing validation on their own (no other row needed), with reasons."""
    codes = domain.select(F.col("state_code").alias("_code"), F.lit(True).alias("_known"))
    # Each text is parsed once, before the rules that look at its value.
    values = {f"_{clean_col}": parse_measure(raw_col) for raw_col, clean_col in spec.measures}
    parsed = raw.withColumns({"_day": parse_iso_day(spec.date_col), **values})
    tagged = parsed.join(codes, F.col(spec.code_col) == F.col("_code"), "left")
    day = F.col("_day")
    known = F.coalesce(F.col("_known"), F.lit(False))
    bad_number = F.lit(False)
    negative = F.lit(False)
    for raw_col, clean_col in spec.measures:
        v = F.col(f"_{clean_col}")
        bad_number = bad_number | (F.col(raw_col).isNotNull() & v.isNull())
        negative = negative | F.coalesce(v < 0, F.lit(False))
    flags = [
        (F.col(spec.date_col).isNull(), "null_date"),
        (F.col(spec.date_col).isNotNull() & day.isNull(), "bad_date"),
        (F.col(spec.code_col).isNull(), "null_code"),
        (F.col(spec.code_col).isNotNull() & ~known, "unknown_code"),
        (bad_number, "bad_number"),
        (negative, "negative"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in flags]), lambda r: r.isNotNull())
    return tagged.select(
        F.col("src_seq").cast("bigint").alias("src_seq"),
        F.explode(reasons).alias("reason"),
        *spec.raw_columns,
    )


def stream_case_ingest(
    spark: SparkSession, stream: DataFrame, domain: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Keep the cleaned cases fact table at ``root`` current from a stream of raw rows.

    Returns the maintained table after everything available was consumed.
    """
    maintainer = CasesMaintainer(spark, root, domain)
    store = maintainer.store

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _applied(store, batch_id):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        bad = (
            row_failures(batch, domain)
            .dropDuplicates(["src_seq", "reason"])
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            version = new_version_id()
            staged = [store.stage(STREAM_QUARANTINE, bad, version)]
            store.commit(version, staged)
            maintainer.apply(batch, tag=batch_id)
        finally:
            bad.unpersist()
            batch.unpersist()

    run_to_end(stream, handle, checkpoint)
    return maintainer.facts()


# ---------------------------------------------------------------------------
# Monitors
# ---------------------------------------------------------------------------

ARRIVALS = TableSpec(
    name="arrivals_per_hour",
    schema=StructType(
        [
            StructField("feed", StringType(), False),
            StructField("window_start", TimestampType(), False),
            StructField("rows", LongType(), True),
            StructField("late_rows", LongType(), True),
        ]
    ),
    keys=("feed", "window_start"),
)


def arrivals_per_hour(stream: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Running count of landed rows per feed and UTC hour of landing time.

    ``stream`` carries a ``feed`` column, ``fetched_at`` and the raw report
    day text in ``day_text``. No watermark: nothing is dropped for lateness;
    the state holds one small row per (feed, hour).
    """
    day = parse_iso_day("day_text")
    late = day < F.date_sub(utc_date("fetched_at"), late_after_days)
    return stream.groupBy("feed", utc_hour_start("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def upsert_updates(store: TableStore, spec: TableSpec) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler upserting each batch's changed rows by key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _applied(store, batch_id):
            return
        version = new_version_id()
        if batch.isEmpty():
            store.commit(version, [], batch_id)
            return
        staged = stage_upsert(store, spec, batch, version)
        store.commit(version, [staged], batch_id)

    return handle


def stream_arrivals_per_hour(spark: SparkSession, streams: dict[str, DataFrame], root: str, checkpoint: str) -> DataFrame:
    """Arrivals per (feed, hour) from one stream per feed, kept in a table."""
    unified = None
    for feed in FEEDS:
        s = streams[feed.name].select(
            F.lit(feed.table).alias("feed"), "fetched_at", F.col(feed.date_col).alias("day_text")
        )
        unified = s if unified is None else unified.unionByName(s)
    store = TableStore(spark, root)
    store.create_if_absent([ARRIVALS])
    query = (
        arrivals_per_hour(unified)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_updates(store, ARRIVALS))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return TableStore(spark, root).read(ARRIVALS)


LATEST_BY_LOCATION = TableSpec(
    name="latest_by_location",
    schema=StructType(
        [
            StructField("state_code", StringType(), False),
            StructField("src_seq", LongType(), True),
            StructField("report_date", DateType(), True),
            *[StructField(c, DoubleType(), True) for c in CASES.clean_measures],
        ]
    ),
    keys=("state_code",),
)


def _valid_parsed(stream: DataFrame, domain: DataFrame) -> DataFrame:
    parsed = stream.select(
        F.col("src_seq").cast("bigint").alias("src_seq"),
        F.col("fetched_at"),
        parse_iso_day(CASES.date_col).alias("report_date"),
        F.col(CASES.code_col).alias("state_code"),
        *[parse_measure(r).alias(c) for r, c in CASES.measures],
    ).where(F.col("report_date").isNotNull() & F.col("state_code").isNotNull())
    parsed = null_negatives(parsed, CASES.clean_measures)
    return parsed.join(domain.select("state_code"), on="state_code", how="left_semi")


def stream_latest_by_location(
    spark: SparkSession, stream: DataFrame, domain: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Each location's most recently arrived valid report, kept as keyed state."""
    latest = _valid_parsed(stream, domain).groupBy("state_code").agg(
        F.max_by(F.struct("src_seq", "report_date", *CASES.clean_measures), "src_seq").alias("r")
    ).select("state_code", "r.*")
    store = TableStore(spark, root)
    store.create_if_absent([LATEST_BY_LOCATION])
    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert_updates(store, LATEST_BY_LOCATION))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return TableStore(spark, root).read(LATEST_BY_LOCATION)


LATE_ROWS = TableSpec(
    name="late_rows",
    schema=StructType(
        [
            StructField("src_seq", LongType(), False),
            StructField("state_code", StringType(), True),
            StructField("report_date", DateType(), True),
            StructField("fetched_at", TimestampType(), True),
            StructField("lag_days", IntegerType(), True),
        ]
    ),
    keys=("src_seq",),
    partition_col="report_month",
    partition_sql="date_format(report_date, 'yyyy-MM')",
)


def stream_late_rows(
    spark: SparkSession, stream: DataFrame, domain: DataFrame, root: str, checkpoint: str, late_after_days: int = 7
) -> DataFrame:
    """Rows landing more than ``late_after_days`` after their report day, as they arrive.

    Stateless: the sink upserts by src_seq, so copies and replays collapse.
    """
    parsed = _valid_parsed(stream, domain)
    lag = F.datediff(utc_date("fetched_at"), F.col("report_date")).cast("int")
    late = parsed.select("src_seq", "state_code", "report_date", "fetched_at", lag.alias("lag_days")).where(
        F.col("lag_days") > late_after_days
    )
    store = TableStore(spark, root)
    store.create_if_absent([LATE_ROWS])
    run_to_end(late, upsert_updates(store, LATE_ROWS), checkpoint)
    return TableStore(spark, root).read(LATE_ROWS)


NATIONAL_RAW = TableSpec(
    name="vax_national_raw",
    schema=StructType(
        [
            StructField("batch", LongType(), False),
            StructField("src_seq", LongType(), True),
            *[StructField(c, StringType(), True) for c in VAX_NATIONAL.raw_columns],
        ]
    ),
    keys=("batch", "src_seq"),
    partition_col="batch_part",
    partition_sql="cast(batch as string)",
)
KPI = TableSpec(
    name="kpi_totals",
    schema=StructType(
        [StructField(c, DoubleType(), True) for c in ("total_new_cases", "total_new_deaths", "total_doses", "total_fully_vax")]
        + [StructField("one", BooleanType(), False)]
    ),
    keys=("one",),
)


def stream_kpi_totals(
    spark: SparkSession,
    cases_stream: DataFrame,
    national_stream: DataFrame,
    domain: DataFrame,
    root: str,
    checkpoint: str,
) -> DataFrame:
    """Headline totals kept current from case and national vaccination streams.

    Case rows go through the cases maintainer (corrections replace earlier
    values). National rows, a single short series, are kept raw (copies
    included) and cleaned whole. After each batch the one-row totals table
    is refreshed.
    """
    cases_root, national_root = f"{root}/cases", f"{root}/national"
    maintainer = CasesMaintainer(spark, cases_root, domain)
    national = TableStore(spark, national_root)
    national.create_if_absent([NATIONAL_RAW, KPI])

    def national_rows() -> DataFrame:
        return national.read(NATIONAL_RAW).drop("batch")

    def refresh() -> None:
        kpis = kpi_totals(maintainer.facts(), clean_vax_national(national_rows())).withColumn("one", F.lit(True))
        version = new_version_id()
        national.commit(version, [stage_upsert(national, KPI, kpis, version)], national.last_tag())

    def handle_cases(batch: DataFrame, batch_id: int) -> None:
        maintainer.apply(batch, tag=batch_id)
        refresh()

    def handle_national(batch: DataFrame, batch_id: int) -> None:
        if not _applied(national, batch_id):
            rows = batch.select("src_seq", *VAX_NATIONAL.raw_columns).withColumn("batch", F.lit(batch_id).cast("bigint"))
            version = new_version_id()
            national.commit(version, [national.stage(NATIONAL_RAW, rows, version)], batch_id)
        refresh()

    run_to_end(national_stream, handle_national, f"{checkpoint}/national")
    run_to_end(cases_stream, handle_cases, f"{checkpoint}/cases")
    return TableStore(spark, national_root).read(KPI).drop("one")


def watermarked_daily_cases(stream: DataFrame, domain: DataFrame, allowed_days: int = 14) -> DataFrame:
    """New cases per report day, closed ``allowed_days`` after the day.

    Event time is the report day; the watermark trails the newest report day
    by ``allowed_days``. Each (day, location) counts its latest on-time
    delivery (by src_seq, as the cleaning keeps the last); when the watermark
    passes the day, the per-location values are emitted once to a second
    aggregation that sums them per day. A row landing more than
    ``allowed_days`` after its report day, or dated after its landing day, is
    dropped on arrival, so the result does not depend on how rows fall into
    micro-batches.
    """
    parsed = _valid_parsed(stream, domain).withColumn("event_time", F.col("report_date").cast("timestamp"))
    # a report day after its own landing day (a mistyped year) would push the
    # watermark far ahead and close every real day early: such rows are dropped
    on_time = parsed.where(
        F.datediff(utc_date("fetched_at"), F.col("report_date")).between(0, allowed_days)
    )
    per_location = (
        on_time.withWatermark("event_time", f"{allowed_days} days")
        .groupBy(F.window("event_time", "1 day"), "state_code")
        .agg(F.max_by("new_cases", "src_seq").alias("new_cases"))
    )
    per_day = per_location.groupBy(F.window(F.window_time("window"), "1 day").alias("day")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.count(F.lit(1)).alias("locations_reporting"),
    )
    return per_day.select(F.col("day.start").cast("date").alias("report_date"), "new_cases", "locations_reporting")


DAILY_CASES = TableSpec(
    name="watermarked_daily_cases",
    schema=StructType(
        [
            StructField("report_date", DateType(), False),
            StructField("new_cases", DoubleType(), True),
            StructField("locations_reporting", LongType(), True),
        ]
    ),
    keys=("report_date",),
)


def stream_watermarked_daily_cases(
    spark: SparkSession, stream: DataFrame, domain: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Closed daily totals, appended as each day closes."""
    store = TableStore(spark, root)
    store.create_if_absent([DAILY_CASES])
    query = (
        watermarked_daily_cases(stream, domain)
        .writeStream.outputMode("append")
        .foreachBatch(upsert_updates(store, DAILY_CASES))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return TableStore(spark, root).read(DAILY_CASES)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def _table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, data_dir, table).schema
    # The pattern finds a table kept as one file as well as one kept as a folder of files.
    return feed_stream(spark, f"{data_dir.rstrip('/')}/{table}.parquet*", schema)


def stream_case_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_case_ingest")
    return stream_case_ingest(
        spark, _table_stream(spark, data_dir, CASES.table), locations(spark, data_dir), f"{work}/store", f"{work}/checkpoint"
    )


def stream_arrivals_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_arrivals")
    streams = {f.name: _table_stream(spark, data_dir, f.table) for f in FEEDS}
    return stream_arrivals_per_hour(spark, streams, f"{work}/store", f"{work}/checkpoint")


def stream_latest_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_latest")
    return stream_latest_by_location(
        spark, _table_stream(spark, data_dir, CASES.table), locations(spark, data_dir), f"{work}/store", f"{work}/checkpoint"
    )


def stream_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_late_rows")
    return stream_late_rows(
        spark, _table_stream(spark, data_dir, CASES.table), locations(spark, data_dir), f"{work}/store", f"{work}/checkpoint"
    )


def stream_kpi_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_kpi")
    return stream_kpi_totals(
        spark,
        _table_stream(spark, data_dir, CASES.table),
        _table_stream(spark, data_dir, VAX_NATIONAL.table),
        locations(spark, data_dir),
        f"{work}/store",
        f"{work}/checkpoint",
    )


def stream_watermarked_daily_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_cases")
    return stream_watermarked_daily_cases(
        spark, _table_stream(spark, data_dir, CASES.table), locations(spark, data_dir), f"{work}/store", f"{work}/checkpoint"
    )

