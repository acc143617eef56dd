"""Parquet tables that are replaced by new versions, never rewritten in place.

Parquet has no atomic replace, and overwriting a folder while reading from
it loses data. A ``TableStore`` therefore keeps each write in a new version
folder and makes it visible with one small commit record:

    <root>/<table>/data/[<part>=<value>/]version=<v>/part-*.parquet
    <root>/_commits/<v>/part-*.json      one row per (table, partition)

A reader takes, per table and partition value, the newest committed
version. A write that stops before its commit record leaves files nobody
reads; the next run writes a fresh version. One commit may cover several
tables, so related tables move together. Nothing is ever deleted.

Tables may be partitioned by a derived column (such as the report month):
an upsert then rewrites only the partitions its batch touches.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.operators.cleaning import conform_to_schema

_COMMIT_SCHEMA = "version string, table string, part string, tag bigint, committed_at string"
UNPARTITIONED = "__all__"
# Commit row marking a table as created before it holds any rows.
EMPTY_PART = "__empty__"


def new_version_id() -> str:
    """Sortable, unique version name: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int((now % 1) * 1e6):06d}"
    return f"v{stamp}{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns, natural key and optional partition column.

    ``partition_sql`` is the SQL expression deriving the partition value
    (a string) from a row.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    partition_col: str | None = None
    partition_sql: str | None = None

    def partition_value(self) -> F.Column:
        return F.expr(self.partition_sql)


@dataclass
class Staged:
    """Data written under a version but not yet committed."""

    table: str
    parts: list[str]


class TableStore:
    """A folder of versioned tables sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None

    # -- layout -----------------------------------------------------------

    def _data_dir(self, table: str) -> str:
        return f"{self.root}/{table}/data"

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    # -- commit log -------------------------------------------------------

    def commits(self) -> list[dict]:
        """Every commit row; the log is small metadata (one row per partition touched)."""
        if self._log is None:
            path = self._commit_dir()
            try:
                log = self.spark.read.option("recursiveFileLookup", "true").schema(_COMMIT_SCHEMA).json(path)
                self._log = [r.asDict() for r in log.collect()]
            except Exception as exc:  # no commit yet: the folder does not exist
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._log = []
        return self._log

    def current_versions(self, table: str) -> dict[str, str]:
        """Partition value → newest committed version of ``table``."""
        latest: dict[str, str] = {}
        for c in self.commits():
            if c["table"] == table and c["version"] > latest.get(c["part"], ""):
                latest[c["part"]] = c["version"]
        return latest

    def last_tag(self) -> int | None:
        """The highest tag committed so far (for example the last applied run).

        Tags only grow, so this is the tag of the newest tagged commit.
        """
        tags = [r["tag"] for r in self.commits() if r["tag"] is not None]
        return max(tags) if tags else None

    def exists(self, table: str) -> bool:
        return bool(self.current_versions(table))

    # -- reading ----------------------------------------------------------

    def read(self, spec: TableSpec, parts: Sequence[str] | None = None) -> DataFrame:
        """The committed rows of a table (optionally only some partitions)."""
        versions = {p: v for p, v in self.current_versions(spec.name).items() if p != EMPTY_PART}
        if parts is not None:
            versions = {p: v for p, v in versions.items() if p in set(parts)}
        if not versions:
            # The limit tells Spark that no rows can come, so it leaves out joins with them.
            return self.spark.createDataFrame([], spec.schema).limit(0)
        base = self._data_dir(spec.name)
        if spec.partition_col:
            paths = [f"{base}/{spec.partition_col}={p}/version={v}" for p, v in sorted(versions.items())]
        else:
            paths = [f"{base}/version={v}" for v in versions.values()]
        df = self.spark.read.option("basePath", base).schema(self._file_schema(spec)).parquet(*paths)
        return df.select(*spec.schema.fieldNames())

    def _file_schema(self, spec: TableSpec) -> StructType:
        schema = StructType(list(spec.schema.fields))
        if spec.partition_col and spec.partition_col not in schema.fieldNames():
            schema = schema.add(spec.partition_col, "string")
        return schema.add("version", "string")

    # -- writing ----------------------------------------------------------

    def stage(self, spec: TableSpec, rows: DataFrame, version: str, parts: list[str] | None = None) -> Staged:
        """Write ``rows`` as ``version`` of the given partitions (not yet visible).

        Within each file rows are sorted by the natural key, which clusters
        per-location reads when the key starts with the location code. Rows are
        dealt out by partition; Spark splits large partitions over several tasks.
        """
        rows = conform_to_schema(rows, spec.schema)
        out = rows.withColumn("version", F.lit(version))
        if spec.partition_col:
            out = out.withColumn(spec.partition_col, spec.partition_value())
            if parts is None:
                parts = [r[0] for r in out.select(spec.partition_col).distinct().collect()]
            out = out.hint("rebalance", F.col(spec.partition_col)).sortWithinPartitions(spec.partition_col, *spec.keys)
            out.write.mode("append").partitionBy(spec.partition_col, "version").parquet(
                self._data_dir(spec.name)
            )
        else:
            parts = [UNPARTITIONED]
            out.sortWithinPartitions(*spec.keys).write.mode("append").partitionBy("version").parquet(
                self._data_dir(spec.name)
            )
        return Staged(spec.name, list(parts))

    def stage_empty(self, spec: TableSpec, parts: Sequence[str], version: str) -> Staged:
        """Write partitions without rows as ``version``, so that a commit empties them."""
        for part in parts:
            path = f"{self._data_dir(spec.name)}/{spec.partition_col}={part}/version={version}"
            self.spark.createDataFrame([], spec.schema).write.parquet(path)
        return Staged(spec.name, list(parts))

    def commit(self, version: str, staged: Sequence[Staged], tag: int | None = None) -> None:
        """Make every staged table of ``version`` visible at once."""
        now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        rows = [(version, s.table, p, tag, now) for s in staged for p in s.parts]
        if not rows:
            rows = [(version, "", UNPARTITIONED, tag, now)]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.json(
            f"{self._commit_dir()}/{version}"
        )
        if self._log is not None:  # known rows are not read again with each commit
            self._log += [dict(zip(("version", "table", "part", "tag", "committed_at"), row, strict=True)) for row in rows]

    def create_if_absent(self, specs: Sequence[TableSpec]) -> None:
        """Give each missing table an empty committed version; existing data stays."""
        missing = [s for s in specs if not self.exists(s.name)]
        if not missing:
            return
        self.commit(new_version_id(), [Staged(spec.name, [EMPTY_PART]) for spec in missing])


def upsert_rows(old: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``old`` whose key is not in ``batch``, plus every batch row whole.

    A NULL in the batch replaces an old value; nothing is coalesced.
    """
    return old.join(batch.select(*keys), on=list(keys), how="left_anti").unionByName(batch)


def keep_last_per_key(batch: DataFrame, keys: Sequence[str], order_col: str | None = None) -> DataFrame:
    """One row per key: the last by ``order_col``, else the last read."""
    from pyspark.sql import Window

    order = F.col(order_col) if order_col else F.monotonically_increasing_id()
    w = Window.partitionBy(*keys).orderBy(order.desc())
    return batch.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def upsert(
    store: TableStore,
    spec: TableSpec,
    batch: DataFrame,
    tag: int | None = None,
    order_col: str | None = None,
) -> int:
    """Replace rows of a stored table by natural key with ``batch``; return its row count.

    The batch is reduced to its last row per key (by ``order_col``, else as
    read), conformed to the table's columns, and merged with the current rows
    of only the partitions it touches. The merged partitions are staged as a
    new version and made visible by one commit; an empty batch writes nothing
    and returns 0.
    """
    batch = conform_to_schema(keep_last_per_key(batch, spec.keys, order_col), spec.schema)
    batch = batch.persist()
    try:
        n = batch.count()
        if n == 0:
            return 0
        version = new_version_id()
        staged = stage_upsert(store, spec, batch, version, unique=True)
        store.commit(version, [staged], tag)
        return n
    finally:
        batch.unpersist()


def stage_upsert(
    store: TableStore,
    spec: TableSpec,
    batch: DataFrame,
    version: str,
    unique: bool = False,
    parts: Sequence[str] | None = None,
) -> Staged:
    """Stage the merge of ``batch`` into ``spec`` as ``version``; return what was staged.

    Unless ``unique`` says the batch already has one row per key, a repeated
    key keeps its last row as read. ``parts`` may name the partitions the
    batch touches when the caller already knows them.
    """
    if not unique:
        batch = keep_last_per_key(batch, spec.keys)
    batch = conform_to_schema(batch, spec.schema)
    if spec.partition_col:
        touched = sorted(parts) if parts is not None else sorted(
            r[0] for r in batch.select(spec.partition_value().alias("_p")).distinct().collect()
        )
        old = store.read(spec, parts=touched)
    else:
        touched = None
        old = store.read(spec)
    merged = upsert_rows(old, batch, spec.keys)
    return store.stage(spec, merged, version, parts=touched)
