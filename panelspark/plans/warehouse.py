"""The reporting star schema: one location dimension and three fact tables.

``load_star_schema`` checks every batch (keys present, keys unique, every
vaccination code in the merged dimension) before it writes anything, then
upserts the four tables by natural key and makes all four visible with one
commit. Fact tables are stored by report month and sorted by location and
day, so a read of one location over a date range touches few files.

``run_etl`` runs extract → clean → load end to end and reports per-feed row
accounting.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from panelspark.plans.cleaning import (
    build_dimension,
    clean_cases,
    clean_vax_national,
    clean_vax_state,
    cleaning_audit,
)
from panelspark.plans.cleaning_runs import log_dropped_rows, log_missing_values
from panelspark.plans.quality import (
    ConstraintViolation,
    check_foreign_key,
    find_duplicate_keys,
    require_empty,
)
from panelspark.session import new_work_dir
from panelspark.sources.api_pages import extract_to, feed_from_bundle
from panelspark.sources.feeds import CASES, VAX_NATIONAL, VAX_STATE
from panelspark.sources.table_store import (
    TableSpec,
    TableStore,
    new_version_id,
    stage_upsert,
)
from panelspark.sources.tables import locations, read_table

log = logging.getLogger("panelspark")

MONTH_SQL = "date_format(report_date, 'yyyy-MM')"


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


DIM_STATE = TableSpec(
    name="dim_state",
    schema=_schema(("state_code", StringType(), False), ("population", LongType(), True)),
    keys=("state_code",),
)
FACT_CASES = TableSpec(
    name="fact_cases",
    schema=_schema(
        ("report_date", DateType(), False),
        ("state_code", StringType(), False),
        *[(c, DoubleType(), True) for c in (
            "total_cases", "new_cases", "total_deaths", "new_deaths", "new_cases_7d_avg",
            "new_deaths_7d_avg", "total_cases_per_100k", "total_deaths_per_100k",
        )],
    ),
    keys=("state_code", "report_date"),
    partition_col="report_month",
    partition_sql=MONTH_SQL,
)
FACT_VAX_STATE = TableSpec(
    name="fact_vax_state",
    schema=_schema(
        ("report_date", DateType(), False),
        ("state_code", StringType(), False),
        *[(c, DoubleType(), True) for c in (*VAX_STATE.clean_measures, "pct_fully_vaccinated")],
    ),
    keys=("state_code", "report_date"),
    partition_col="report_month",
    partition_sql=MONTH_SQL,
)
FACT_VAX_NATIONAL = TableSpec(
    name="fact_vax_national",
    schema=_schema(
        ("report_date", DateType(), False),
        *[(c, DoubleType(), True) for c in (*VAX_NATIONAL.clean_measures, "daily_doses", "daily_doses_7d_avg")],
    ),
    keys=("report_date",),
)
STAR_TABLES = (DIM_STATE, FACT_CASES, FACT_VAX_STATE, FACT_VAX_NATIONAL)


def load_star_schema(
    spark: SparkSession,
    root: str,
    cases: DataFrame,
    vax_state: DataFrame,
    vax_national: DataFrame,
) -> DataFrame:
    """Upsert cleaned batches into the star schema at ``root``; one row per table.

    Creates missing tables (existing data stays), conforms each batch to its
    table, checks keys not NULL, unique and referencing the dimension, and
    fails before writing anything when a check finds a row (a batch with a
    repeated key fails rather than being deduplicated). Returns (table_name,
    rows_written); an empty batch writes nothing.
    """
    store = TableStore(spark, root)
    store.create_if_absent(STAR_TABLES)
    specs = {s.name: s for s in STAR_TABLES}
    # The cases are kept before the dimension is derived from them, so they are cleaned once.
    batches = {
        FACT_CASES.name: cases.persist(StorageLevel.MEMORY_AND_DISK),
        DIM_STATE.name: build_dimension(cases).persist(StorageLevel.MEMORY_AND_DISK),
        FACT_VAX_STATE.name: vax_state.persist(StorageLevel.MEMORY_AND_DISK),
        FACT_VAX_NATIONAL.name: vax_national.persist(StorageLevel.MEMORY_AND_DISK),
    }
    try:
        for name, df in batches.items():
            keys = specs[name].keys
            null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
            # one pass per table finds both NULL and repeated keys
            bad = find_duplicate_keys(df, keys).unionByName(
                df.where(null_key).select(*keys).withColumn("n_rows", F.lit(1).cast("bigint"))
            )
            require_empty(bad, f"{name}: NULL or repeated natural key")
        merged_dim = store.read(DIM_STATE).select("state_code").unionByName(
            batches[DIM_STATE.name].select("state_code")
        )
        require_empty(
            check_foreign_key(batches[FACT_VAX_STATE.name], merged_dim),
            "fact_vax_state: code missing from dim_state",
        )
        require_empty(
            check_foreign_key(batches[FACT_CASES.name], merged_dim),
            "fact_cases: code missing from dim_state",
        )
        counts = {name: df.count() for name, df in batches.items()}
        version = new_version_id()
        staged = [
            stage_upsert(store, specs[name], df, version, unique=True)
            for name, df in batches.items()
            if counts[name] > 0
        ]
        if staged:
            store.commit(version, staged)
    finally:
        for df in batches.values():
            df.unpersist()
    rows = [(s.name, counts[s.name]) for s in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def read_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of one star-schema table."""
    spec = {s.name: s for s in STAR_TABLES}[name]
    return TableStore(spark, root).read(spec)


def clustered_write(df: DataFrame, path: str) -> None:
    """Store cleaned cases by report month, sorted by location and day.

    Range partitioning on (month, code, day) spreads a large month over
    several tasks, each writing sorted, non-overlapping files, so Parquet
    statistics let a per-location read skip most row groups.
    """
    (
        df.withColumn("report_month", F.expr(MONTH_SQL))
        .repartitionByRange("report_month", "state_code", "report_date")
        .sortWithinPartitions("report_month", "state_code", "report_date")
        .write.partitionBy("report_month")
        .parquet(path)
    )


def read_clustered(
    spark: SparkSession, path: str, schema: StructType, code: str | None = None, start=None, end=None
) -> DataFrame:
    """Read a clustered folder; a date range also prunes month folders."""
    full = StructType([*schema.fields, StructField("report_month", StringType(), True)])
    df = spark.read.schema(full).parquet(path)
    if code is not None:
        df = df.where(F.col("state_code") == F.lit(code))
    if start is not None:
        df = df.where(
            (F.col("report_month") >= F.date_format(F.lit(start).cast("date"), "yyyy-MM"))
            & (F.col("report_date") >= F.lit(start).cast("date"))
        )
    if end is not None:
        df = df.where(
            (F.col("report_month") <= F.date_format(F.lit(end).cast("date"), "yyyy-MM"))
            & (F.col("report_date") <= F.lit(end).cast("date"))
        )
    return df


def run_etl(spark: SparkSession, data_dir: str, out_root: str, work_dir: str | None = None) -> DataFrame:
    """Extract (API with fallback) → clean three feeds → load the star schema.

    The extracted bundle is written once to a staging folder so that the
    pages are parsed once and every later step reads the same rows.
    Returns per-feed row accounting: rows_read = null_keys + unknown_codes +
    duplicates_removed + rows_out. ``loaded`` is false where a check refused
    the load; then no row is written, and the log names the check and its keys.
    """
    started = time.time()
    work_dir = work_dir or new_work_dir(spark, "etl_staging")
    bundle = extract_to(spark, data_dir, f"{work_dir}/raw_bundle")
    log.info("extracted in %.1fs", time.time() - started)
    domain = locations(spark, data_dir)
    raw = {f.name: feed_from_bundle(bundle, f.name) for f in (CASES, VAX_STATE, VAX_NATIONAL)}
    cases = clean_cases(raw[CASES.name], domain)
    vax_state = clean_vax_state(raw[VAX_STATE.name], domain)
    vax_national = clean_vax_national(raw[VAX_NATIONAL.name])
    for df in (cases, vax_state, vax_national):
        df.persist(StorageLevel.MEMORY_AND_DISK)  # until the load has ended
    audit = (
        cleaning_audit(raw[CASES.name], CASES, domain)
        .unionByName(cleaning_audit(raw[VAX_STATE.name], VAX_STATE, domain))
        .unionByName(cleaning_audit(raw[VAX_NATIONAL.name], VAX_NATIONAL, None))
    )
    audit = spark.createDataFrame(audit.collect(), audit.schema)  # one row per feed
    log_dropped_rows(audit)
    for name, df in (("cases", cases), ("vax_state", vax_state), ("vax_national", vax_national)):
        log_missing_values(name, df)
    loaded = True
    try:
        written = load_star_schema(spark, out_root, cases, vax_state, vax_national)
        for r in written.collect():
            log.info("loaded %s: %d rows", r.table_name, r.rows_written)
    except ConstraintViolation as refused:
        loaded = False
        log.error("load refused, nothing written: %s", refused)
    log.info("ETL finished in %.1fs", time.time() - started)
    return audit.withColumn("loaded", F.lit(loaded))


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def load_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned landed feeds into a new star schema in the shared folder."""
    from panelspark.plans.reports import CleanTables

    t = CleanTables(spark, data_dir)
    return load_star_schema(spark, new_work_dir(spark, "star_schema"), t.cases, t.vax_state, t.vax_national)


def clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned cases clustered by month and read the folder back."""
    from panelspark.plans.cleaning import CLEAN_CASES_COLUMNS, clean_cases_job

    path = new_work_dir(spark, "clustered_cases")
    cases = clean_cases_job(spark, data_dir)
    clustered_write(cases, path)
    return read_clustered(spark, path, cases.schema).select(*CLEAN_CASES_COLUMNS, "report_month")


def run_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end run into a new star schema in the shared folder."""
    return run_etl(spark, data_dir, new_work_dir(spark, "etl_star_schema"))

