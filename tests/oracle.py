"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def spark_rows(sdf, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in sdf.collect()]


def sql_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    cur = con.execute(sql)
    return [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]


def assert_same_rows(left: list[tuple], right: list[tuple], label: str = "") -> None:
    """Equal as multisets; the message lists a few differing rows."""
    lc, rc = Counter(left), Counter(right)
    if lc == rc:
        return
    only_l = list((lc - rc).elements())[:8]
    only_r = list((rc - lc).elements())[:8]
    raise AssertionError(
        f"{label}: {len(left)} vs {len(right)} rows; only in first: {only_l}; only in second: {only_r}"
    )
