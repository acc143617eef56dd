"""Periodic runs of words: stretches that repeat a phrase at least twice, side by side.

A run is a stretch of words with a smallest period (words that far apart are equal) of at most half
its length, which no neighbouring word extends. All runs of a text are found with a dictionary of
basic factors: every stretch of 1, 2, 4, ... words gets a number, equal for equal stretches. The
next occurrences of a stretch within twice its length lie in arithmetic progressions, whose
distances propose periods. Each proposal is extended both ways by comparing numbers, and
proposals that lead to the same run are merged.

A run of period q and the largest power of two L up to q leave at least one stretch of L words,
within the run's first q words, that recurs q words on and not within L / 2 words. If there were
none, the run would have a smaller period. So only stretches that do not recur that soon need to
propose, and the proposals of one L grow in proportion to the words.

Defined results: NULL and empty texts have no words and no runs; texts of any length are searched
whole; repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelspark.llm.wordcodes import in_parts

MIN_WORDS = 12
RUN = StructType().add("start", "long").add("length", "long").add("period", "long")


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``values``, and where a new value begins in it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    opens = np.ones(len(values), dtype=bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    return order, opens


def _recurring(places: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose value occurs more than once, by value and place, with the number of the value."""
    order, opens = _numbered(values)
    again = ~(opens & np.append(opens[1:], True))
    return places[order[again]], (np.cumsum(opens) - 1)[again]


def _proposals(places: np.ndarray, numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which stretches of ``length`` words recur, as far as they can open a run."""
    span = int(places.max(initial=0)) + 2 * length + 1
    keys = numbers * span + places
    rows = np.arange(len(keys))
    later = np.searchsorted(keys, keys + length // 2, side="right") == rows + 1  # not again that soon
    rows = rows[later]
    first = np.searchsorted(keys, keys[rows] + length)
    counts = np.searchsorted(keys, keys[rows] + 2 * length) - first
    ends = np.cumsum(counts)
    others = np.repeat(first - (ends - counts), counts) + np.arange(counts.sum())
    starts = np.repeat(places[rows], counts)
    return starts, places[others] - starts


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``min_words``, by start, then period.

    ``words`` holds a number for each word.
    """
    n = len(words)
    places, numbers = _recurring(np.arange(n), words)
    factors, found = [], []
    length = 1
    while len(places):
        # Stretches that occur once, or reach beyond the end, get a number of their own.
        factor = -1 - np.arange(n)
        factor[places] = numbers
        factors.append(factor)
        found.append(_proposals(places, numbers, length))
        follow = places + length
        both = follow < n
        both[both] = factor[follow[both]] >= 0
        places, follow = places[both], follow[both]
        places, numbers = _recurring(places, factor[places] * n + factor[follow])
        length *= 2
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    starts, periods = (np.concatenate(part) for part in zip(*found, strict=True))
    # Neighbouring places with the same distance belong to the same run.
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (periods[1:] != periods[:-1]) | (starts[1:] > starts[:-1] + 1)
    starts, periods = starts[new], periods[new]
    begins, ends = starts.copy(), starts.copy()  # between them each word equals the one a period on
    for level in range(len(factors) - 1, -1, -1):
        step, factor = 1 << level, factors[level]
        inside = np.flatnonzero(ends + periods < n)
        same = inside[factor[ends[inside]] == factor[ends[inside] + periods[inside]]]
        ends[same] += step
        inside = np.flatnonzero(begins >= step)
        same = inside[factor[begins[inside] - step] == factor[begins[inside] - step + periods[inside]]]
        begins[same] -= step
    sizes = ends + periods - begins
    real = np.flatnonzero((sizes >= min_words) & (sizes >= 2 * periods))
    # Of all periods of the same stretch the smallest counts.
    real = real[np.lexsort((periods[real], sizes[real], begins[real]))]
    first = np.ones(len(real), dtype=bool)
    first[1:] = (begins[real][1:] != begins[real][:-1]) | (sizes[real][1:] != sizes[real][:-1])
    real = real[first]
    real = real[np.lexsort((periods[real], begins[real]))]
    return begins[real], sizes[real], periods[real]


def _searched(texts: pa.Array, min_words: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(flat, "")
    flat, owner = flat.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    # Words of different texts get different numbers, so no run goes beyond its text.
    words = flat.dictionary_encode().indices.to_numpy().astype(np.int64) * len(texts) + owner
    starts, lengths, periods = find_runs(words, min_words)

    opens = np.searchsorted(owner, np.arange(len(texts) + 1))
    bounds = np.searchsorted(starts, opens).astype(np.int32)
    within = starts - opens[owner[starts]]
    columns = [pa.array(x.astype(np.int64)) for x in (within, lengths, periods)]
    rows = pa.StructArray.from_arrays(columns, ["start", "length", "period"])

    depth = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(depth, starts + periods, 1)
    np.add.at(depth, starts + lengths, -1)
    kept = np.cumsum(depth[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[opens].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), flat.filter(pa.array(kept))), " ")
    return pa.ListArray.from_arrays(pa.array(bounds), rows), collapsed


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and period of each run, by start, then
    period. ``collapsed`` is the text with each run cut to its first period, words joined by spaces.
    """
    chosen = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = StructType([chosen.schema["doc_id"]]).add("runs", ArrayType(RUN)).add("collapsed", "string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in in_parts(batch.column("text")):
                keys = batch.column("doc_id").slice(done, len(part))
                yield pa.RecordBatch.from_arrays([keys, *_searched(part, min_words)], schema.names)
                done += len(part)

    return chosen.mapInArrow(search, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: the number of runs, the longest one, and digests of the rest.

    Of runs of equal length the first counts, then the one of smaller period. ``exponent_milli`` is
    a thousand times how often the longest run repeats its period, rounded down.
    """
    longest = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", 0),
        lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    summed = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * longest.length div longest.period")
    return summed.select(
        "doc_id", "n_runs", "longest.*", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
