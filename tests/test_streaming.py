"""Streaming jobs on landed files that arrive batch by batch.

The feed rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES
from panelspark.streaming import ingest

SCHEMA = "src_seq long, load_run long, fetched_at timestamp, " + ", ".join(f"{c} string" for c in CASES.raw_columns)


def day_text(d: dt.date) -> str:
    return d.isoformat() + "T00:00:00.000"


def row(seq: int, d: dt.date, code: str, new_case: str, landed: dt.date):
    fetched = dt.datetime.combine(landed, dt.time(6, 0))
    return (seq, seq, fetched, day_text(d), code, "100", new_case, "1", "0")


def test_watermarked_daily_cases_close_days_and_drop_late_rows(spark):
    d1 = dt.date(2022, 3, 1)
    domain = spark.createDataFrame([("AA", 100), ("BB", 200)], "state_code string, population bigint")
    batches = [
        [row(1, d1, "AA", "5", d1), row(2, d1, "BB", "7", d1), row(3, d1 + dt.timedelta(1), "AA", "4", d1 + dt.timedelta(1)),
         row(4, d1, "AA", "50", d1)],  # a second delivery of (AA, d1): the latest counts
        [row(5, d1 + dt.timedelta(30), "AA", "9", d1 + dt.timedelta(30))],  # moves the watermark on
        [row(6, d1 + dt.timedelta(1), "BB", "11", d1 + dt.timedelta(31))],  # its day closed already: dropped
    ]
    work = new_work_dir(spark, "test_watermark")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{work}/landing/batch_{i}")
    stream = ingest.feed_stream(spark, f"{work}/landing/*", spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    out = ingest.stream_watermarked_daily_cases(spark, stream, domain, f"{work}/store", f"{work}/checkpoint")
    got = {r.report_date: (r.new_cases, r.locations_reporting) for r in out.collect()}
    assert got == {d1: (57.0, 2), d1 + dt.timedelta(1): (4.0, 1)}


def test_latest_by_location_keeps_the_newest_delivery(spark):
    d1 = dt.date(2022, 3, 1)
    domain = spark.createDataFrame([("AA", 100)], "state_code string, population bigint")
    batches = [
        [row(1, d1, "AA", "5", d1), row(2, d1 + dt.timedelta(1), "AA", "6", d1)],
        [row(3, d1, "AA", "-2", d1 + dt.timedelta(2)), row(4, d1, "ZZ", "9", d1 + dt.timedelta(2))],
    ]
    work = new_work_dir(spark, "test_latest")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{work}/landing/batch_{i}")
    stream = ingest.feed_stream(spark, f"{work}/landing/*", spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    out = ingest.stream_latest_by_location(spark, stream, domain, f"{work}/store", f"{work}/checkpoint").collect()
    assert [(r.state_code, r.src_seq, r.report_date, r.new_cases) for r in out] == [("AA", 3, d1, None)]


def test_stream_ingest_quarantines_failing_rows(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from panelspark.plans.quality import quarantine_bad_rows
    from panelspark.sources.table_store import TableStore
    from panelspark.sources.tables import locations, read_table

    data = os.path.join(data_root, "odd")
    feed = read_table(spark, data, CASES.table)
    domain = locations(spark, data)
    work = new_work_dir(spark, "test_stream_quarantine")
    feed.where("load_run <= 400").coalesce(1).write.parquet(f"{work}/landing/a")
    feed.where("load_run > 400").coalesce(1).write.parquet(f"{work}/landing/b")
    stream = ingest.feed_stream(spark, f"{work}/landing/*", feed.schema, files_per_batch=1)
    ingest.stream_case_ingest(spark, stream, domain, f"{work}/store", f"{work}/checkpoint")
    got = TableStore(spark, f"{work}/store").read(ingest.STREAM_QUARANTINE).select("src_seq", "reason")
    want = quarantine_bad_rows(feed, domain).where(F.col("reason") != "superseded").select("src_seq", "reason")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_table_of_many_files_streams_like_one_file(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/case_reports.parquet")
    folder = new_work_dir(spark, "test_folder_table")
    table.repartition(3).write.parquet(f"{folder}/case_reports.parquet")
    counts = []
    for data_dir in (f"{data_root}/sf0.001", folder):
        counts.append(0)

        def count(batch, _):
            counts[-1] += batch.count()

        stream = ingest._table_stream(spark, data_dir, "case_reports")
        ingest.run_to_end(stream, count, new_work_dir(spark, "test_folder_checkpoint"))
    assert counts == [table.count()] * 2


def test_validation_parses_each_measure_once(spark):
    from panelspark.functions.parsing import DECIMAL_PATTERN
    from panelspark.sources.feeds import CASES
    from panelspark.streaming.ingest import row_failures

    raw = spark.createDataFrame([], ", ".join(["src_seq long", *[f"{c} string" for c in CASES.raw_columns]]))
    failures = row_failures(raw, spark.createDataFrame([], "state_code string"))
    assert failures._jdf.queryExecution().executedPlan().toString().count(DECIMAL_PATTERN) == len(CASES.measures)
