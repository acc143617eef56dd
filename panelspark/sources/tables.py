"""Reading the landed tables, and the location domain built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known reporting code with its population and where it sits.

    Columns: state_code, population, kind, parent_code, level. ``level`` is
    ``jurisdiction`` for the fixed top-level list and ``unit`` for sub-state
    reporting units. A code listed more than once keeps one row.
    """
    juris = read_table(spark, data_dir, "jurisdictions").select(
        F.col("jurisdiction_code").alias("state_code"),
        F.col("population").cast("bigint").alias("population"),
        F.col("kind"),
        F.col("parent_code"),
        F.lit("jurisdiction").alias("level"),
    )
    units = read_table(spark, data_dir, "reporting_units").select(
        F.col("unit_code").alias("state_code"),
        F.col("population").cast("bigint").alias("population"),
        F.col("unit_kind").alias("kind"),
        F.col("parent_code"),
        F.lit("unit").alias("level"),
    )
    return dedupe_locations(juris.unionByName(units))


def dedupe_locations(domain: DataFrame) -> DataFrame:
    """One row per non-NULL code; a repeated code keeps its largest values."""
    return (
        domain.where(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(
            F.max("population").alias("population"),
            F.max("kind").alias("kind"),
            F.max("parent_code").alias("parent_code"),
            F.min("level").alias("level"),
        )
    )
