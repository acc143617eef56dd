"""Paged JSON API responses: validation of fetch attempts and their records.

A collector requests an endpoint page by page (offset 0, limit, 2·limit, …)
and lands every response as one row: status, time and raw body. An attempt
succeeds when every page up to and including the first short page (fewer
objects than the limit, possibly ``[]``) came back with status 200 and a
body that is a JSON array of objects; pages after that page are ignored.
An attempt whose pages are all full never finished and fails.

Bodies are parsed on the executors with ``from_json``; nothing about a page
goes through the driver. Per-attempt outcomes are small aggregates (one row
per attempt) that are joined back to the pages, so an attempt with a very
large number of pages is never gathered into one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import new_work_dir
from panelspark.sources.feeds import FEEDS, all_raw_columns
from panelspark.sources.tables import read_table

log = logging.getLogger("panelspark")

RAW_COLUMNS = all_raw_columns()
RECORD_SCHEMA = "struct<" + ",".join(f"`{c}`:string" for c in RAW_COLUMNS) + ">"
DECLARED = {f.name: f.raw_columns for f in FEEDS}


def classify_pages(pages: DataFrame) -> DataFrame:
    """One row per (attempt_id, page_offset) with the body parsed and judged.

    Adds ``_elems`` (array of element JSON texts, NULL unless the body is a
    JSON array), ``is_array``, ``all_objects``, ``n_objects``, ``valid``
    (status 200 and an array of objects) and ``short`` (valid and fewer
    objects than the page limit). Copies of a page row are merged.
    """
    pages = pages.dropDuplicates(["attempt_id", "page_offset"])
    elems = F.from_json(F.col("body"), "array<string>")
    parsed = pages.withColumn("_elems", elems)
    keys = F.transform(F.col("_elems"), lambda e: F.json_object_keys(e))
    # from_json is lenient about text after the array, and about texts that hold an object. A body
    # must therefore parse as the value of a key and as the only element of an array.
    objects, strict_json = "array<map<string,string>>", {"allowSingleQuotes": "false"}
    as_value = F.from_json(F.concat(F.lit('{"a":'), F.col("body"), F.lit("}")), f"struct<a:{objects}>", strict_json)["a"]
    as_element = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<{objects}>", strict_json)
    strict = as_value.isNotNull() & (F.coalesce(F.size(as_element), F.lit(0)) == 1)
    ok = F.col("http_status") == 200
    return parsed.withColumns(
        {
            "is_array": F.col("_elems").isNotNull(),
            "all_objects": F.coalesce(F.forall(keys, lambda k: k.isNotNull()), F.lit(False)),
            "n_objects": F.coalesce(F.size(F.filter(keys, lambda k: k.isNotNull())), F.lit(0)),
        }
    ).withColumns(
        {
            "valid": ok & F.col("is_array") & F.col("all_objects") & strict,
        }
    ).withColumn("short", F.col("valid") & (F.size("_elems") < F.col("page_limit")))


def attempt_outcomes(classified: DataFrame) -> DataFrame:
    """One row per attempt: its pages, time span, records and outcome.

    ``stop_offset`` is the offset of the first page that is either short or
    invalid; the attempt succeeds when that page exists and is valid.
    ``status`` is ``ok``, ``http_error`` (some page not 200) or ``bad_body``.
    """
    stop_or_bad = ~F.col("valid") | F.col("short")
    agg = classified.groupBy("attempt_id").agg(
        F.max("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.sum(
            F.when((F.col("http_status") == 200) & F.col("is_array"), F.col("n_objects")).otherwise(0)
        ).cast("bigint").alias("records"),
        F.min(F.when(stop_or_bad, F.col("page_offset"))).alias("stop_offset"),
        F.min(F.when(~F.col("valid"), F.col("page_offset"))).alias("first_bad_offset"),
        F.max(F.col("http_status") != 200).alias("_http_error"),
        F.min_by(
            F.when(F.col("http_status") != 200, F.lit("http_error")).otherwise(F.lit("bad_body")),
            F.when(~F.col("valid"), F.col("page_offset")),
        ).alias("first_bad_reason"),
    )
    succeeded = F.col("stop_offset").isNotNull() & (
        F.col("first_bad_offset").isNull() | (F.col("first_bad_offset") > F.col("stop_offset"))
    )
    return agg.withColumn("succeeded", succeeded).withColumn(
        "status",
        F.when(F.col("succeeded"), F.lit("ok"))
        .when(F.col("_http_error"), F.lit("http_error"))
        .otherwise(F.lit("bad_body")),
    ).drop("_http_error")


def _record_columns(endpoint: F.Column, rec: F.Column) -> list[F.Column]:
    """The raw string columns of a parsed object; NULL where the endpoint lacks one."""
    cols = []
    for c in RAW_COLUMNS:
        owners = [name for name, declared in DECLARED.items() if c in declared]
        cols.append(F.when(endpoint.isin(*owners), rec[c]).alias(c))
    return cols


def page_records(classified: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records of successful attempts with their arrival position ``src_seq``.

    Pages after the closing short page are skipped. ``src_seq`` is the page
    offset plus the 0-based position of the object in its page.
    """
    ok = outcomes.where(F.col("succeeded")).select("attempt_id", F.col("stop_offset").alias("_stop"))
    read = classified.join(ok, on="attempt_id", how="inner").where(F.col("page_offset") <= F.col("_stop"))
    exploded = read.select(
        "attempt_id",
        "endpoint",
        "page_offset",
        F.posexplode("_elems").alias("_pos", "_elem"),
    )
    rec = F.from_json(F.col("_elem"), RECORD_SCHEMA)
    return exploded.select(
        F.col("attempt_id").cast("bigint").alias("attempt_id"),
        "endpoint",
        (F.col("page_offset") + F.col("_pos")).cast("bigint").alias("src_seq"),
        rec.alias("_rec"),
    ).select("attempt_id", "endpoint", "src_seq", *_record_columns(F.col("endpoint"), F.col("_rec")))


def paged_json_records(pages: DataFrame) -> DataFrame:
    """All records of the successful attempts in a table of landed pages."""
    classified = classify_pages(pages)
    return page_records(classified, attempt_outcomes(classified))


def fetch_attempt_summary(pages: DataFrame) -> DataFrame:
    """One monitoring line per fetch attempt."""
    return attempt_outcomes(classify_pages(pages)).select(
        F.col("attempt_id").cast("bigint").alias("attempt_id"),
        "endpoint",
        F.col("pages").cast("bigint").alias("pages"),
        "started_at",
        "ended_at",
        "records",
        "status",
    )


def failed_attempts(pages: DataFrame) -> DataFrame:
    """Failed attempts with the first bad page and its reason."""
    return attempt_outcomes(classify_pages(pages)).where(~F.col("succeeded")).select(
        "attempt_id",
        "endpoint",
        F.col("first_bad_offset").alias("bad_page_offset"),
        F.coalesce(F.col("first_bad_reason"), F.lit("no_short_page")).alias("reason"),
    )


def log_failed_attempts(pages: DataFrame) -> None:
    """Log each failed attempt; they are fetched part by part, so any number of them may exist."""
    for r in failed_attempts(pages).toLocalIterator():
        log.warning("attempt %s (%s) failed: %s, first bad page %s", r.attempt_id, r.endpoint, r.reason, r.bad_page_offset)


def bad_pages(pages: DataFrame) -> DataFrame:
    """Pages that are not 200, or 200 with a body that is not an array of objects."""
    classified = classify_pages(pages)
    reason = F.when(F.col("http_status") != 200, F.lit("http_error")).when(
        ~F.col("valid"), F.lit("bad_body")
    )
    return classified.select(
        F.col("attempt_id").cast("bigint").alias("attempt_id"),
        F.col("page_offset").cast("bigint").alias("page_offset"),
        F.col("http_status").cast("int").alias("http_status"),
        reason.alias("reason"),
        "body",
    ).where(F.col("reason").isNotNull())


def page_schema_drift(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Fields the API sends that the declared schema lacks, and declared ones it omits.

    Counts objects holding each key, per endpoint, over every 200 page whose
    body is a JSON array. The declared list is a constant of a few rows.
    """
    classified = classify_pages(pages).where((F.col("http_status") == 200) & F.col("is_array"))
    objects = classified.select("endpoint", F.explode("_elems").alias("_elem")).select(
        "endpoint", F.array_distinct(F.json_object_keys("_elem")).alias("_keys")
    ).where(F.col("_keys").isNotNull())
    records = objects.groupBy("endpoint").agg(F.count(F.lit(1)).alias("records"))
    seen = objects.select("endpoint", F.explode("_keys").alias("field")).groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("records_with_field")
    )
    declared = spark.createDataFrame(
        [(name, c) for name, cols in DECLARED.items() for c in cols], "endpoint string, field string"
    ).withColumn("declared", F.lit(True))
    fields = seen.join(declared, on=["endpoint", "field"], how="full")
    return fields.join(records, on="endpoint", how="left").select(
        "endpoint",
        "field",
        F.coalesce(F.col("records_with_field"), F.lit(0)).cast("bigint").alias("records_with_field"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
    )


def newest_attempts(pages: DataFrame) -> DataFrame:
    """Per endpoint, its newest attempt: latest first-page time, then larger id."""
    first_pages = pages.where(F.col("page_offset") == 0)
    return first_pages.groupBy("endpoint").agg(
        F.max_by("attempt_id", F.struct("fetched_at", "attempt_id")).alias("attempt_id")
    )


def extract_feeds(pages: DataFrame, fallbacks: dict[str, DataFrame]) -> DataFrame:
    """The raw bundle: per feed, its newest API attempt if it succeeded, else the fallback.

    An empty successful attempt gives no rows and no fallback. ``fallbacks``
    maps feed name → landed table; their rows are all kept, repeats included.
    The decision is a join with at most one row per endpoint, so it stays
    on the executors like everything else.
    """
    classified = classify_pages(pages)
    outcomes = attempt_outcomes(classified)
    chosen = newest_attempts(pages).join(
        outcomes.select("attempt_id", "succeeded"), on="attempt_id", how="inner"
    )
    api_ok = chosen.where(F.col("succeeded")).select("attempt_id", F.col("endpoint").alias("feed"))
    from_api = page_records(classified, outcomes).join(
        F.broadcast(api_ok.select("attempt_id")), on="attempt_id", how="left_semi"
    ).select(
        F.col("endpoint").alias("feed"), F.lit("api").alias("source"), "src_seq", *RAW_COLUMNS
    )
    out = from_api
    for feed in FEEDS:
        table = fallbacks[feed.name]
        cols = [
            (F.col(c) if c in feed.raw_columns and c in table.columns else F.lit(None).cast("string")).alias(c)
            for c in RAW_COLUMNS
        ]
        rows = table.select(
            F.lit(feed.name).alias("feed"),
            F.lit("fallback").alias("source"),
            F.col("src_seq").cast("bigint").alias("src_seq"),
            *cols,
        )
        # at most one row per endpoint: a proven bound, so broadcast
        rows = rows.join(F.broadcast(api_ok.select("feed")), on="feed", how="left_anti")
        out = out.unionByName(rows)
    return out


def feed_from_bundle(bundle: DataFrame, feed: str) -> DataFrame:
    """One feed of the raw bundle, as a raw feed table (src_seq and raw columns)."""
    return bundle.where(F.col("feed") == F.lit(feed)).drop("feed", "source")


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def fallback_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The landed feed tables that back each endpoint when the API fails."""
    return {f.name: read_table(spark, data_dir, f.table) for f in FEEDS}


def paged_json_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all successful attempts; the failed ones are logged."""
    pages = _pages(spark, data_dir)
    log_failed_attempts(pages)
    return paged_json_records(pages)


def fetch_attempt_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_attempt_summary(_pages(spark, data_dir))


def bad_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined pages, written to their own table and read back from it."""
    path = new_work_dir(spark, "bad_pages")
    bad_pages(_pages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def page_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_schema_drift(spark, _pages(spark, data_dir))


def extract_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the raw bundle to the new folder ``path``, by feed, and log the rows and source of each feed."""
    bundle = extract_feeds(_pages(spark, data_dir), fallback_tables(spark, data_dir))
    bundle.write.partitionBy("feed").parquet(path)
    written = spark.read.schema(bundle.schema).parquet(path).select(*bundle.columns)
    counts = {r.feed: r for r in written.groupBy("feed").agg(F.max("source").alias("source"), F.count("*").alias("n")).collect()}
    for feed in FEEDS:
        found = counts.get(feed.name)
        log.info("extracted %s: %d rows from %s", feed.name, found.n if found else 0, found.source if found else "no source")
    return written


def extract_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bundle of the newest attempts and fallbacks, written to the shared folder."""
    return extract_to(spark, data_dir, new_work_dir(spark, "raw_bundle"))
