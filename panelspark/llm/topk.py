"""Exact top-k search by inner product with the threshold algorithm.

Vectors are packed into blocks that hold, for every dimension, their rows sorted by value. A
query reads all these lists from their favourable end, in steps, and scores the rows that it
meets. What it has not met scores no more than the values it stands at would give together;
it stops when this bound is below its k-th best score. Each query meets each block, and the
best of all blocks are merged.

Defined results: vectors that are NULL or hold a NULL or non-finite component take no part,
nor do rows without id. An id stands for one vector: of rows that repeat an id, the smallest
vector counts. A shorter vector is filled up with zeros. Fewer candidates than k give fewer
results; ties go to the smaller id; an empty table gives an empty result. Scores are exact;
vectors whose scores could exceed 2^53 raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import read_table, stored

SCALE = 64
QUERY_STEP = 20
TOP = 20
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
FIRST_DEPTH = 32
EXACT_IN_DOUBLE = 2**53


def quantized(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """Valid vectors as integers, floor(scale * x): ``vec_id`` and ``vector``."""
    x = F.col(f"`{embedding}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    valid = vectors.filter(finite & F.col(f"`{vec_id}`").isNotNull())
    return valid.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), whole.alias("vector")).groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    )


def packed(vectors: DataFrame, block: Column, name: str) -> DataFrame:
    """One row per block: its number ``name`` and its ids and vectors as arrays of equal length."""
    rows = F.sort_array(F.collect_list(F.struct("vec_id", "vector")))
    return vectors.groupBy(block.alias(name)).agg(rows.alias("rows")).select(
        name, F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors")
    )


def _matrix(vectors: pa.ListScalar, width: int) -> np.ndarray:
    rows = vectors.values
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _width(vectors: pa.ListScalar) -> int:
    return int(np.diff(vectors.values.offsets.to_numpy()).max(initial=0))


class SortedLists:
    """A block of candidates with, per dimension, its rows in ascending order of their value.

    Lists are read from both ends, for queries of either sign. ``met`` holds the rows in the
    order in which that meets them, and ``depths`` the depth at which it does.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        n = len(ids)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
        depths = np.minimum(ranks, n - 1 - ranks).min(axis=1, initial=n) + 1
        self.met = np.argsort(depths, kind="stable")
        self.depths = depths[self.met]
        self.ids = ids[self.met]
        self.vectors = vectors[self.met]

    def best(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its k best rows but its own, best first."""
        n = len(self.ids)
        scores = np.full((len(queries), n), -np.inf)
        going = np.arange(len(queries))  # queries that an unmet row could still change
        seen, depth = 0, FIRST_DEPTH
        while seen < n and len(going):
            now = int(np.searchsorted(self.depths, depth, side="right"))
            scores[going, seen:now] = queries[going] @ self.vectors[seen:now].T
            own = self.ids[None, seen:now] == own_ids[going, None]
            scores[going, seen:now] = np.where(own, -np.inf, scores[going, seen:now])
            seen = now
            if k <= seen < n:
                asked = queries[going]
                bound = np.maximum(asked, 0) @ self.values[n - depth] + np.minimum(asked, 0) @ self.values[depth - 1]
                kth = np.partition(scores[going, :seen], seen - k, axis=1)[:, seen - k]
                going = going[bound >= kth]
            depth *= 4
        for row in scores:
            least = np.partition(row, n - k)[n - k] if n > k else -np.inf
            rows = np.flatnonzero((row >= least) & (row > -np.inf))
            rows = rows[np.lexsort((self.ids[rows], -row[rows]))][:k]
            yield self.ids[rows], row[rows]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, query_ids, queries = (batch.column(c)[row] for c in range(4))
                width = max(_width(vectors), _width(queries))
                a, q = _matrix(vectors, width), _matrix(queries, width)
                if float(np.abs(a).max(initial=0)) * float(np.abs(q).max(initial=0)) * width >= EXACT_IN_DOUBLE:
                    raise ValueError("components are too large for exact scores; use a smaller scale")
                own = query_ids.values.to_numpy()
                found = list(SortedLists(ids.values.to_numpy(), a).best(q, own, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return search


def top_matches(
    vectors: DataFrame,
    k: int = TOP,
    query_step: int = QUERY_STEP,
    scale: int = SCALE,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """The k best candidates of every query: query_id, rank, vec_id, score.

    Queries are the rows whose id is divisible by ``query_step``; candidates are all others.
    """
    every = stored(quantized(vectors, vec_id, embedding, scale), "vectors")
    asked = every.filter(F.col("vec_id") % query_step == 0)
    n_blocks = every.count() // CANDIDATES_PER_BLOCK + 1
    n_query_blocks = asked.count() // QUERIES_PER_BLOCK + 1
    candidates = packed(every, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)), "block")
    queries = packed(asked, F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)), "query_block").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    met = candidates.join(queries, "block").select("ids", "vectors", "query_ids", "queries")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches within the table ``embeddings``."""
    return top_matches(read_table(spark, data_dir, "embeddings"))
