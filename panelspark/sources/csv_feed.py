"""CSV export and import of raw feeds, used as the fallback source.

Values survive a round trip exactly: fields holding commas, quotes, tabs or
line breaks are quoted (quotes doubled), leading and trailing blanks are
kept, and NULL stays distinct from the empty string (an empty field is
NULL, a quoted ``""`` is the empty string).

A folder written by ``write_csv_feed`` holds versions; the newest committed
one is the feed. Writing again publishes a new version and leaves the old
files in place, so a reader of the previous version is never disturbed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import new_work_dir
from panelspark.sources.feeds import CASES
from panelspark.sources.table_store import UNPARTITIONED, Staged, TableStore, new_version_id
from panelspark.sources.tables import read_table

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A NUL character never occurs in feed text, so no real value reads as NULL;
# only an empty, unquoted field does.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
_FEED_TABLE = "feed"


def write_csv_feed(spark: SparkSession, df: DataFrame, folder: str) -> str:
    """Publish ``df`` as the folder's new CSV version; returns the version's path.

    Every row is written, repeats included, with a header line and no index.
    """
    version = new_version_id()
    path = f"{folder.rstrip('/')}/{_FEED_TABLE}/data/version={version}"
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)
    TableStore(spark, folder).commit(version, [Staged(_FEED_TABLE, [UNPARTITIONED])])
    return path


def current_csv_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed CSV version of a feed folder, if any."""
    versions = TableStore(spark, folder).current_versions(_FEED_TABLE)
    version = versions.get(UNPARTITIONED)
    return f"{folder.rstrip('/')}/{_FEED_TABLE}/data/version={version}" if version else None


def read_csv_feed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files by header name, every value as text.

    Columns are bound by name, never by position, so the file's column order
    does not matter; requested columns the file lacks are NULL and extra
    file columns are dropped.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    present = set(raw.columns)
    return raw.select(
        *[(F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def read_csv_feed_folder(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The newest version of a feed folder written by ``write_csv_feed``."""
    path = current_csv_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed CSV feed in {folder}")
    return read_csv_feed(spark, path, columns)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables: (spark, data_dir) → DataFrame
# ---------------------------------------------------------------------------

CASE_EXPORT_COLUMNS = ["src_seq", *CASES.raw_columns]


def csv_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed cases feed as the CSV fallback and read it back as text."""
    folder = new_work_dir(spark, "cases_csv")
    feed = read_table(spark, data_dir, CASES.table).select(
        F.col("src_seq").cast("string").alias("src_seq"), *CASES.raw_columns
    )
    write_csv_feed(spark, feed, folder)
    return read_csv_feed_folder(spark, folder, CASE_EXPORT_COLUMNS)
