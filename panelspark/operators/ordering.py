"""Sorting, top-k and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-task top-k, then a merge."""
    return df.orderBy(*order).limit(k)


def with_global_position(
    df: DataFrame, order: Sequence[Column], num_partitions: int, col: str = "position"
) -> DataFrame:
    """Sort ``df`` and number its rows 0, 1, 2, … in that order.

    The rows are range-partitioned and sorted in parallel; each partition's
    row count (one number per partition) gives its starting offset, so no
    task ever sees more than its own range. The sorted rows are checkpointed
    to the shared checkpoint folder, so counting and numbering read the same
    partitions, and a lost executor does not change them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumns(
        {
            "_pid": F.spark_partition_id(),
            "_idx": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    sizes = dict(tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(num_partitions):
        offsets.append(running)
        running += sizes.get(pid, 0)
    offset_of = F.array(*[F.lit(o).cast("bigint") for o in offsets])[F.col("_pid")]
    return tagged.withColumn(col, offset_of + F.col("_idx")).drop("_pid", "_idx")


def with_global_rank(
    df: DataFrame, value_col: str, descending: bool = True, num_partitions: int | None = None, col: str = "rank"
) -> DataFrame:
    """SQL ``rank()`` over the whole table, without a single-partition window.

    Rank = 1 + the number of rows ordered strictly before: rows are numbered
    by a distributed range sort, and each value takes the smallest number
    among its rows (equal values share a rank; gaps follow). Rows whose value
    is NULL are ranked after all others, as ``NULLS LAST``.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    positioned = with_global_position(df, [key], parts, col="_pos")
    first = positioned.groupBy(F.col(value_col).alias("_value")).agg(F.min("_pos").alias("_first"))
    ranked = positioned.join(first, on=F.col(value_col).eqNullSafe(F.col("_value")), how="inner")
    return ranked.select(*df.columns, (F.col("_first") + 1).cast("int").alias(col))
