"""Serving a landed feed the way the paged API does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.ordering import with_global_position
from panelspark.sources.feeds import CASES
from panelspark.sources.tables import read_table


def serve_newest_first(
    feed: DataFrame,
    columns: Sequence[str],
    date_col: str,
    code_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Only the requested columns, newest report-day text first, with positions.

    Order: day text descending (NULL last), code ascending (NULL last), then
    src_seq. ``position`` is the 0-based place in that order, as an API's
    offset would count it. The sort is a distributed range sort.
    """
    order = [F.col(date_col).desc_nulls_last(), F.col(code_col).asc_nulls_last(), F.col("src_seq").asc()]
    parts = num_partitions or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = with_global_position(feed.select("src_seq", *columns), order, parts)
    return ranked.select(F.col("position").cast("bigint").alias("position"), *columns)


def source_select_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed cases feed served newest day first with record positions."""
    return serve_newest_first(
        read_table(spark, data_dir, CASES.table), CASES.raw_columns, CASES.date_col, CASES.code_col
    )
