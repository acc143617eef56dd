"""Properties: results do not depend on partitioning; writes are idempotent;
stopped runs resume to the same result; streams equal the batch result."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from panelspark.plans import cleaning, incremental
from panelspark.plans.warehouse import FACT_CASES, load_star_schema, read_star_table
from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES
from panelspark.sources.table_store import TableStore, upsert
from panelspark.sources.tables import locations, read_table
from panelspark.streaming import ingest


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def feed(spark, data):
    return read_table(spark, data, CASES.table)


@pytest.fixture(scope="module")
def domain(spark, data):
    return locations(spark, data)


@pytest.fixture(scope="module")
def expected_cases(feed, domain):
    return spark_rows(cleaning.clean_cases(feed, domain))


def test_cleaning_does_not_depend_on_partitioning(spark, feed, domain, expected_cases):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = feed.repartition(5, "src_seq").sortWithinPartitions(F.rand(7))
        got = spark_rows(cleaning.clean_cases(shuffled, domain))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows(got, expected_cases, "repartitioned input")


def test_upsert_is_idempotent_and_whole_row(spark, feed, domain):
    store = TableStore(spark, new_work_dir(spark, "test_upsert"))
    store.create_if_absent([FACT_CASES])
    cases = cleaning.clean_cases(feed, domain)
    assert upsert(store, FACT_CASES, cases.limit(0)) == 0  # an empty batch writes nothing
    n = upsert(store, FACT_CASES, cases)
    first = spark_rows(store.read(FACT_CASES))
    assert n == len(first)
    assert upsert(store, FACT_CASES, cases) == n
    assert_same_rows(spark_rows(TableStore(spark, store.root).read(FACT_CASES)), first, "second upsert")
    # a NULL in the batch replaces the stored value (whole-row replace)
    one = cases.where(F.col("new_cases").isNotNull()).limit(1).withColumn("new_cases", F.lit(None).cast("double"))
    key = one.select("state_code", "report_date").collect()[0]
    upsert(store, FACT_CASES, one)
    row = (
        TableStore(spark, store.root)
        .read(FACT_CASES)
        .where((F.col("state_code") == key[0]) & (F.col("report_date") == key[1]))
        .collect()
    )
    assert len(row) == 1 and row[0].new_cases is None


def test_star_schema_load_twice_is_unchanged_and_checked(spark, data):
    from panelspark.plans.reports import CleanTables
    from panelspark.plans.quality import ConstraintViolation

    t = CleanTables(spark, data)
    root = new_work_dir(spark, "test_star")
    load_star_schema(spark, root, t.cases, t.vax_state, t.vax_national)
    before = {n: spark_rows(read_star_table(spark, root, n)) for n in ("dim_state", "fact_cases", "fact_vax_state")}
    load_star_schema(spark, root, t.cases, t.vax_state, t.vax_national)
    for n, rows in before.items():
        assert_same_rows(spark_rows(read_star_table(spark, root, n)), rows, n)
    # a vaccination code missing from the dimension stops the load before any write
    bad = t.vax_state.limit(1).withColumn("state_code", F.lit("TX-99-99999"))
    with pytest.raises(ConstraintViolation):
        load_star_schema(spark, root, t.cases, t.vax_state.unionByName(bad), t.vax_national)
    assert_same_rows(spark_rows(read_star_table(spark, root, "fact_cases")), before["fact_cases"], "after failure")
    # a batch holding a key twice fails the checks too
    with pytest.raises(ConstraintViolation):
        load_star_schema(spark, root, t.cases.unionByName(t.cases.limit(1)), t.vax_state, t.vax_national)
    assert_same_rows(spark_rows(read_star_table(spark, root, "fact_cases")), before["fact_cases"], "after repeat")


def test_incremental_resumes_after_stop(spark, feed, domain, expected_cases):
    root = new_work_dir(spark, "test_incremental")
    incremental.incremental_fetch_upsert(spark, feed, domain, root, runs_per_commit=200, stop_after=2)
    # the table as of the last commit equals cleaning the runs committed so far
    committed = TableStore(spark, root).last_tag()
    partial = incremental.CasesMaintainer(spark, root, domain).facts()
    upto = cleaning.clean_cases(feed.where(F.col("load_run") <= committed), domain)
    assert_same_rows(spark_rows(partial), spark_rows(upto), "after stop")
    final = incremental.incremental_fetch_upsert(spark, feed, domain, root, runs_per_commit=200)
    assert_same_rows(spark_rows(final), expected_cases, "after resume")


def test_single_run_commits_equal_one_cleaning(spark, feed, domain):
    early = feed.where(F.col("load_run") <= 4)
    facts = incremental.incremental_fetch_upsert(spark, early, domain, new_work_dir(spark, "test_single_runs"))
    assert_same_rows(spark_rows(facts), spark_rows(cleaning.clean_cases(early, domain)), "four commits")


def test_stream_in_many_batches_equals_batch(spark, feed, domain, expected_cases):
    """Landed rows arrive as several files; late rows still re-derive later days."""
    work = new_work_dir(spark, "test_stream")
    landing = f"{work}/landing"
    for lo, hi in ((0, 300), (301, 600), (601, 2000)):
        feed.where(F.col("load_run").between(lo, hi)).coalesce(1).write.parquet(f"{landing}/runs_{lo}")
    stream = ingest.feed_stream(spark, f"{landing}/*", feed.schema, files_per_batch=1)
    got = ingest.stream_case_ingest(spark, stream, domain, f"{work}/store", f"{work}/checkpoint")
    assert_same_rows(spark_rows(got), expected_cases, "streamed")
    # a restart with the same checkpoint finds nothing new and changes nothing
    stream = ingest.feed_stream(spark, f"{landing}/*", feed.schema, files_per_batch=1)
    again = ingest.stream_case_ingest(spark, stream, domain, f"{work}/store", f"{work}/checkpoint")
    assert_same_rows(spark_rows(again), expected_cases, "restarted")
