"""Land the records of completed API fetch attempts into an append-only table.

Attempts are taken in ascending id, a group of whole attempts per commit.
Each attempt's records go to their own partition, and the commit that makes
them visible also records every attempt of the group (completed or failed,
with the reason) in a side table. A rerun skips every attempt already
recorded, so after any number of stops and restarts each record is landed
exactly once, and failed attempts land nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelspark.session import new_work_dir
from panelspark.sources.api_pages import RAW_COLUMNS, attempt_outcomes, classify_pages, page_records
from panelspark.sources.table_store import TableSpec, TableStore, new_version_id, stage_upsert
from panelspark.sources.tables import read_table

log = logging.getLogger("panelspark")

LANDED_RECORDS = TableSpec(
    name="api_records",
    schema=StructType(
        [
            StructField("attempt_id", LongType(), False),
            StructField("endpoint", StringType(), True),
            StructField("src_seq", LongType(), False),
            *[StructField(c, StringType(), True) for c in RAW_COLUMNS],
        ]
    ),
    keys=("attempt_id", "src_seq"),
    partition_col="attempt",
    partition_sql="cast(attempt_id as string)",
)
LANDED_ATTEMPTS = TableSpec(
    name="api_attempts",
    schema=StructType(
        [
            StructField("attempt_id", LongType(), False),
            StructField("endpoint", StringType(), True),
            StructField("status", StringType(), True),
            StructField("bad_page_offset", LongType(), True),
            StructField("reason", StringType(), True),
        ]
    ),
    keys=("attempt_id",),
)


def land_api_records(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    attempts_per_commit: int = 50,
    stop_after: int | None = None,
) -> DataFrame:
    """Land completed attempts' records at ``root``; returns the landed table.

    ``stop_after`` ends the run after that many commits, as a stop would.
    """
    store = TableStore(spark, root)
    store.create_if_absent([LANDED_RECORDS, LANDED_ATTEMPTS])
    done = store.read(LANDED_ATTEMPTS).select("attempt_id")
    # one id per attempt: metadata, bounded by the number of fetch attempts
    pending = sorted(
        r[0]
        for r in pages.select(F.col("attempt_id").cast("bigint").alias("attempt_id"))
        .distinct()
        .join(done, "attempt_id", "left_anti")
        .collect()
    )
    groups = [pending[i : i + attempts_per_commit] for i in range(0, len(pending), attempts_per_commit)]
    for n, group in enumerate(groups):
        if stop_after is not None and n >= stop_after:
            break
        chunk = classify_pages(pages.where(F.col("attempt_id").isin(group)))
        outcomes = attempt_outcomes(chunk)
        records = page_records(chunk, outcomes)
        attempts = outcomes.select(
            F.col("attempt_id").cast("bigint").alias("attempt_id"),
            "endpoint",
            "status",
            F.when(~F.col("succeeded"), F.col("first_bad_offset")).cast("bigint").alias("bad_page_offset"),
            F.when(~F.col("succeeded"), F.coalesce("first_bad_reason", F.lit("no_short_page"))).alias("reason"),
        )
        version = new_version_id()
        staged = [
            store.stage(LANDED_RECORDS, records, version),
            stage_upsert(store, LANDED_ATTEMPTS, attempts, version),
        ]
        store.commit(version, staged, tag=max(group))
        log.info("landed attempts %d-%d", group[0], group[-1])
    return store.read(LANDED_RECORDS)


def land_api_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every completed attempt of ``api_pages`` into a new landing table."""
    return land_api_records(spark, read_table(spark, data_dir, "api_pages"), new_work_dir(spark, "api_landing"))
