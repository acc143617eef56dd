"""Keep the cleaned cases fact table current as new deliveries land.

The cleaning rules only ever look at the last few deliveries of each
(location, day): the repair reaches back a fixed number of rows. That tail
of deliveries is therefore a complete, bounded state. Each batch of landed
rows is merged into the stored tail; every location the batch touches is
recomputed from its first changed day on (late rows change later imputed
values and 7-day means too; earlier days cannot change), with a few earlier
days as context; and only the fact rows that changed are upserted. Tail and facts move together in one commit that also records
the batch's tag (the landing run, or the stream's batch id), so a restart
resumes after the last commit and never applies a batch twice.

The tail is stored by a hash bucket of the location code, so a batch reads
and rewrites only the buckets of the locations it touches; the fact table
is stored by report month.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelspark.operators.timeseries import last_rows_per_group
from panelspark.plans.cleaning import (
    CASES_TAIL_ROWS,
    CLEAN_CASES_COLUMNS,
    cases_from_parsed,
    parse_valid_cases,
)
from panelspark.plans.warehouse import MONTH_SQL
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES
from panelspark.sources.table_store import EMPTY_PART, TableSpec, TableStore, new_version_id, stage_upsert
from panelspark.sources.tables import locations, read_table

log = logging.getLogger("panelspark")

# Hash buckets of the tail: a batch rewrites only the buckets of the codes it
# touches. Raise it with the number of codes; 16 keeps listing cheap here.
TAIL_BUCKETS = 16
# Reported days before a location's first changed day that a recomputation
# needs: the 7-day mean of that day spans the six kept rows before it, and
# the oldest of those needs the delivery before it (a seventh day at most)
# for its imputed daily value. The repairs reach back three deliveries, and
# every reported day holds at least one.
CONTEXT_DAYS = 7
_BUCKET_SQL = f"cast(pmod(hash(state_code), {TAIL_BUCKETS}) as string)"

CASES_TAIL = TableSpec(
    name="cases_tail",
    schema=StructType(
        [
            StructField("state_code", StringType(), False),
            StructField("report_date", DateType(), False),
            StructField("_slot", IntegerType(), False),
            StructField("src_seq", LongType(), True),
            *[StructField(c, DoubleType(), True) for c in CASES.clean_measures],
        ]
    ),
    keys=("state_code", "report_date", "_slot"),
    partition_col="code_bucket",
    partition_sql=_BUCKET_SQL,
)
CURRENT_CASES = TableSpec(
    name="fact_cases",
    schema=StructType(
        [
            StructField("report_date", DateType(), False),
            StructField("state_code", StringType(), False),
            *[
                StructField(c, LongType() if c == "population" else DoubleType(), True)
                for c in CLEAN_CASES_COLUMNS[2:]
            ],
        ]
    ),
    keys=("state_code", "report_date"),
    partition_col="report_month",
    partition_sql=MONTH_SQL,
)


class CasesMaintainer:
    """The cases tail and fact table in one store, updated batch by batch."""

    def __init__(self, spark: SparkSession, root: str, domain: DataFrame):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.domain = domain
        self.store.create_if_absent([CASES_TAIL, CURRENT_CASES])

    def last_tag(self) -> int | None:
        """Tag of the last committed batch, or None before the first."""
        return self.store.last_tag()

    def _has_rows(self, spec: TableSpec) -> bool:
        return any(p != EMPTY_PART for p in self.store.current_versions(spec.name))

    def facts(self) -> DataFrame:
        return self.store.read(CURRENT_CASES).select(*CLEAN_CASES_COLUMNS)

    def apply(self, raw_rows: DataFrame, tag: int) -> int:
        """Merge one batch of raw case rows; returns the fact rows changed.

        A batch whose tag is not above the last commit is skipped, so
        replaying a batch after a stop changes nothing.
        """
        last = self.last_tag()
        if last is not None and tag <= last:
            log.info("batch %s already applied (last %s); skipped", tag, last)
            return 0
        parsed = parse_valid_cases(raw_rows)
        fresh = last_rows_per_group(parsed, ["state_code", "report_date"], "src_seq", CASES_TAIL_ROWS).drop("_slot")
        fresh = fresh.join(self.domain.select("state_code"), on="state_code", how="left_semi")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._merge(fresh, tag)
        finally:
            fresh.unpersist()

    def _merge(self, fresh: DataFrame, tag: int) -> int:
        version = new_version_id()
        buckets = [r[0] for r in fresh.select(F.expr(_BUCKET_SQL)).distinct().collect()]
        if not buckets:
            self.store.commit(version, [], tag)
            return 0
        codes = fresh.select("state_code").distinct()
        keys = fresh.select("state_code", "report_date").distinct()
        old_tail = self.store.read(CASES_TAIL, parts=buckets).join(codes, "state_code", "left_semi")
        touched_old = old_tail.join(keys, ["state_code", "report_date"], "left_semi").drop("_slot")
        new_groups = last_rows_per_group(
            touched_old.unionByName(fresh), ["state_code", "report_date"], "src_seq", CASES_TAIL_ROWS
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first = fresh.groupBy("state_code").agg(F.min("report_date").alias("_d0"))
            recomputed = self._recompute_from(first, old_tail, keys, new_groups)
            if self._has_rows(CURRENT_CASES):
                old_facts = (
                    self.store.read(CURRENT_CASES)
                    .join(first, "state_code")
                    .where(F.col("report_date") >= F.col("_d0"))
                )
                changed = recomputed.subtract(old_facts.select(*CLEAN_CASES_COLUMNS))
            else:  # first commit: every recomputed row is new
                changed = recomputed
            changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                counts = {
                    r[0]: r[1]
                    for r in changed.groupBy(CURRENT_CASES.partition_value().alias("_p")).count().collect()
                }
                staged = [stage_upsert(self.store, CASES_TAIL, new_groups, version, unique=True, parts=buckets)]
                if counts:
                    staged.append(
                        stage_upsert(self.store, CURRENT_CASES, changed, version, unique=True, parts=list(counts))
                    )
                self.store.commit(version, staged, tag)
            finally:
                changed.unpersist()
        finally:
            new_groups.unpersist()
        return sum(counts.values())


    def _recompute_from(
        self, first: DataFrame, old_tail: DataFrame, keys: DataFrame, new_groups: DataFrame
    ) -> DataFrame:
        """Cleaned rows of each touched code from its first changed day on.

        Rows before that day cannot change (every rule looks backwards). The
        recomputation needs, as context, the deliveries of the code's last
        ``CONTEXT_DAYS`` reported days before it: they hold the deliveries the
        repairs reach back to and the kept rows the 7-day mean spans. Context
        rows are used, not emitted. ``first`` holds each code's first changed
        day (``_d0``).
        """
        tail = old_tail.join(keys, ["state_code", "report_date"], "left_anti").join(first, "state_code")
        before = tail.where(F.col("report_date") < F.col("_d0"))
        recent = before.select("state_code", "report_date").distinct().withColumn(
            "_rank", F.row_number().over(Window.partitionBy("state_code").orderBy(F.desc("report_date")))
        ).where(F.col("_rank") <= CONTEXT_DAYS)
        context = before.join(recent, ["state_code", "report_date"], "left_semi")
        after = tail.where(F.col("report_date") >= F.col("_d0"))
        history = context.unionByName(after).drop("_d0").unionByName(new_groups)
        recomputed = cases_from_parsed(history.drop("_slot"), self.domain)
        return recomputed.join(first, "state_code").where(F.col("report_date") >= F.col("_d0")).select(
            *CLEAN_CASES_COLUMNS
        )


def run_ranges(runs: Iterable[int], per_commit: int, single_last: int = 0) -> list[tuple[int, int]]:
    """Consecutive groups of landing runs in ascending order.

    The last ``single_last`` runs get one commit each (daily increments);
    the runs before them are grouped ``per_commit`` at a time (a backfill).
    """
    runs = sorted(set(runs))
    split = max(0, len(runs) - single_last)
    head, tail = runs[:split], runs[split:]
    groups = [(head[i], head[min(i + per_commit, len(head)) - 1]) for i in range(0, len(head), per_commit)]
    return groups + [(r, r) for r in tail]


def incremental_fetch_upsert(
    spark: SparkSession,
    feed: DataFrame,
    domain: DataFrame,
    root: str,
    runs_per_commit: int = 1,
    single_last: int = 0,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply landed case rows in ascending landing runs to a cases fact table.

    After the commit tagged r, the table equals the cleaned cases of all rows
    with load_run <= r. A rerun resumes after the last committed run. With
    ``runs_per_commit`` > 1, consecutive runs share a commit (a backfill);
    the last ``single_last`` runs are then applied one commit per run.
    ``stop_after`` ends the run after that many commits, as a stop would.
    """
    maintainer = CasesMaintainer(spark, root, domain)
    last = maintainer.last_tag()
    pending = feed.select("load_run").distinct()
    if last is not None:
        pending = pending.where(F.col("load_run") > F.lit(last))
    # one number per landing run: bounded by the calendar, not by the rows
    runs = [r[0] for r in pending.collect()]
    for i, (first, last_run) in enumerate(run_ranges(runs, runs_per_commit, single_last)):
        if stop_after is not None and i >= stop_after:
            break
        batch = feed.where(F.col("load_run").between(first, last_run))
        changed = maintainer.apply(batch, tag=last_run)
        log.info("runs %d-%d committed; %d fact rows changed", first, last_run, changed)
    return maintainer.facts()


def incremental_fetch_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``case_reports`` one landing run at a time, each as its own commit."""
    return incremental_fetch_upsert(
        spark,
        read_table(spark, data_dir, CASES.table),
        locations(spark, data_dir),
        new_work_dir(spark, "incremental_cases"),
    )
