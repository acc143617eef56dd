"""Row-level cleaning operators: renames, key checks, domain and range filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelspark.functions.parsing import null_if_negative


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by map; absent source columns are ignored, others kept."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing column as NULL text, so feeds lacking a field still clean."""
    missing = [n for n in names if n not in df.columns]
    if not missing:
        return df
    return df.withColumns({n: F.lit(None).cast(StringType()) for n in missing})


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    return df.na.drop(subset=list(keys)) if keys else df


def keep_known_codes(df: DataFrame, code_col: str, domain: DataFrame) -> DataFrame:
    """Keep rows whose code is exactly (case and blanks matter) in ``domain``.

    A semi join adds no columns and never duplicates a row.
    """
    codes = domain.select(F.col("state_code").alias(code_col))
    return df.join(codes, on=code_col, how="left_semi").select(*df.columns)


def null_negatives(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Set negative measures to NULL, keeping the row; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: null_if_negative(c) for c in present}) if present else df


def exclude_code(df: DataFrame, code: str, code_col: str = "state_code") -> DataFrame:
    """Remove the rows of one code, such as the national rollup ``US``."""
    return df.where(F.col(code_col) != F.lit(code))


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column."""
    return df.na.drop(how="any")


def date_range(df: DataFrame, start=None, end=None, col: str = "report_date") -> DataFrame:
    """Inclusive date range; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the target's columns in declared order and types.

    Extra columns are dropped; missing ones become NULL. Casts are ANSI-safe
    (``try_cast``), so a value that cannot be represented becomes NULL.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def string_schema(names: Iterable[str]) -> StructType:
    """A schema of nullable text columns."""
    return StructType([StructField(n, StringType(), True) for n in names])
