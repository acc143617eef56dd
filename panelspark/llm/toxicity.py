"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

A text's features are its distinct character n-grams, hashed into a fixed number of buckets.
Each is scaled by the log ratio of how often toxic and other texts hold it, and a logistic
regression over the scaled features gives the score.

The model is fitted on at most ``MAX_TRAINING_ROWS`` labelled documents, the first by a hash of
their id, in one task; scoring covers every document in full. Defined results: NULL and empty
texts are scored like any text, without features; labels that are NULL teach nothing; a
document labelled twice counts as toxic if any label says so; repeated rows are each scored;
without any usable labels all scores are next to 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table

BUCKET_BITS = 20
SIZES = (5, 6)
MAX_TRAINING_ROWS = 12_000
THRESHOLD = 0.3
EPOCHS = 8
TEXTS_PER_STEP = 64
LEARNING_RATE = 0.05
SMOOTHING = 1.0
MIN_TEXTS = 3
HELD_OUT = 2
FOLDS = 4


def ngram_buckets(text: str) -> np.ndarray:
    """The distinct buckets of a text's character n-grams, letter case and kind of space aside."""
    text = " " + " ".join(text.lower().split()) + " "
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for size in SIZES:
        n = len(chars) - size + 1
        if n <= 0:
            continue
        code = np.full(n, size, dtype=np.uint64)
        for i in range(size):
            code = code * np.uint64(0x9E3779B97F4A7C15) + chars[i : i + n]
        code ^= code >> np.uint64(29)
        found.append(((code * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int32)


class Distinct:
    """Removes repeats from bucket numbers: of equal ones, only the last writer finds its mark."""

    def __init__(self) -> None:
        self.marks = np.zeros(1 << BUCKET_BITS, dtype=np.int32)

    def __call__(self, buckets: np.ndarray) -> np.ndarray:
        places = np.arange(len(buckets), dtype=np.int32)
        self.marks[buckets] = places
        return buckets[self.marks[buckets] == places]


def fit(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Weight of each bucket, and the intercept as the last value."""
    weights = np.zeros((1 << BUCKET_BITS) + 1)
    if not len(texts) or toxic.all() or not toxic.any():
        weights[-1] = 20.0 if len(texts) and toxic.all() else -20.0
        return weights
    distinct = Distinct()
    features = [distinct(ngram_buckets(t)) for t in texts]
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for buckets, label in zip(features, toxic, strict=True):
        counts[int(label), buckets] += 1
    # What a single text has teaches nothing about others; the rest is numbered anew.
    kept = np.flatnonzero(counts.sum(axis=0) >= MIN_TEXTS)
    number = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    number[kept] = np.arange(len(kept))
    features = [f[f >= 0] for f in (number[buckets] for buckets in features)]
    n = len(kept)
    shares = (counts[:, kept] + SMOOTHING) / (np.bincount(toxic, minlength=2)[:, None] + 2 * SMOOTHING)
    ratios = np.log(shares[1] / shares[0])
    # Logistic regression over the ratios of the present buckets, with AdaGrad steps.
    sizes = np.array([len(f) for f in features])
    slope = np.zeros(n)
    seen = np.full(n, 1e-4)
    intercept, seen_intercept = float(np.log(toxic.mean() / (1 - toxic.mean()))), 1e-4
    order = np.random.default_rng(7)
    rate = LEARNING_RATE
    for epoch in range(EPOCHS):
        for some in np.array_split(order.permutation(len(texts)), -(-len(texts) // TEXTS_PER_STEP)):
            buckets = np.concatenate([features[i] for i in some])
            rows = np.repeat(np.arange(len(some)), sizes[some])
            values = ratios[buckets]
            margin = intercept + np.bincount(rows, slope[buckets] * values, len(some))
            error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic[some]
            gradient = np.bincount(buckets, error[rows] * values, n) / len(some)
            seen += gradient**2
            slope -= rate / (1 + epoch) ** 0.5 * gradient / np.sqrt(seen)
            step = error.mean()
            seen_intercept += step**2
            intercept -= rate * step / seen_intercept**0.5
    weights[kept] = slope * ratios
    weights[-1] = intercept
    return weights


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id; a NULL id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit the classifier on labelled documents that are not held out.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic. Only the ``max_rows`` chosen
    labels are broadcast, so the documents are not shuffled.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = (
        usable.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(t or "", y) for b in batches for t, y in zip(b["text"].to_pylist(), b["toxic"].to_pylist(), strict=True)]
        table.sort()
        weights = fit([t for t, _ in table], np.array([y > 0 for _, y in table], dtype=bool))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()])], ["weights"])

    model = rows.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(1)
    fitted = model.mapInArrow(fit_all, "weights binary").first()
    if fitted is None:  # no labelled document, so no task had a row
        return fit([], np.zeros(0, dtype=bool)).astype(np.float32)
    return np.frombuffer(fitted["weights"], np.float32)


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """The score of each text between 0 and 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distinct = Distinct()
        for texts in batches:
            margins = [weights[distinct(ngram_buckets(t.as_py() or ""))].sum(dtype=np.float64) for t in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(margins) + weights[-1], -500, 500))))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of ``THRESHOLD`` on)."""
    weights = train(docs, labels)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``, learnt from the table ``labels``."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
