"""Taking back landing runs that proved wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.cleaning import clean_cases, clean_cases_job
from panelspark.plans.history import KEY
from panelspark.plans.warehouse import FACT_CASES
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES
from panelspark.sources.table_store import TableStore, new_version_id, upsert
from panelspark.sources.tables import locations, read_table

WRONG_RUNS = (600, 606)


def withdraw_landing_runs(
    spark: SparkSession, root: str, feed: DataFrame, domain: DataFrame, first_run: int, last_run: int
) -> DataFrame:
    """Bring the stored cases below ``root`` to what they would be without some landing runs.

    Earlier deliveries of the same days count again, and repaired values and means follow. Returns
    each value that changes: ``before_value``, ``after_value``, and whether its row is ``removed``.
    Only months with a change are written anew, all of them by one commit; doing so again changes
    nothing. The cleaned rows are kept in the shared folder, so they are computed once.
    """
    store = TableStore(spark, root)
    work = new_work_dir(spark, "withdrawn_runs")
    withdrawn = F.coalesce(F.col("load_run").between(first_run, last_run), F.lit(False))
    clean_cases(feed.where(~withdrawn), domain).write.parquet(f"{work}/cases")
    after = spark.read.parquet(f"{work}/cases")

    measures = [name for name in FACT_CASES.schema.fieldNames() if name not in KEY]
    old, new = (df.select(*KEY, F.struct(*measures).alias(name)) for df, name in ((store.read(FACT_CASES), "old"), (after, "new")))
    values = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("before_value"), F.col(f"new.{m}").alias("after_value"))
            for m in measures
        ]
    )
    both = old.join(new, on=KEY, how="left").select(*KEY, F.inline(values), F.col("new").isNull().alias("removed"))
    both.where("removed OR NOT before_value <=> after_value").write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    month = FACT_CASES.partition_value()
    months = [r[0] for r in changes.select(month).distinct().collect()]  # one per report month
    if months:
        version = new_version_id()
        rows = after.where(month.isin(months))
        left = {r[0] for r in rows.select(month).distinct().collect()}
        emptied = store.stage_empty(FACT_CASES, [m for m in months if m not in left], version)
        store.commit(version, [store.stage(FACT_CASES, rows, version, parts=sorted(left)), emptied])
    return changes


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def withdraw_landing_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned cases, then take back a week of landing runs."""
    root = new_work_dir(spark, "cases_with_wrong_runs")
    store = TableStore(spark, root)
    store.create_if_absent([FACT_CASES])
    upsert(store, FACT_CASES, clean_cases_job(spark, data_dir))
    feed = read_table(spark, data_dir, CASES.table)
    return withdraw_landing_runs(spark, root, feed, locations(spark, data_dir), *WRONG_RUNS)
