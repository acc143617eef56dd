"""Near-duplicate documents by order min-hashing and banded alignment.

Texts are compared as lists of words, letter case and punctuation aside. Every run of five words is
hashed with a label that counts its occurrences. A text's sketch holds its smallest hashes in the
order in which they stand in the text. Two texts are candidates if two hashes, or one and an end of
the text, follow each other in both sketches; this takes common runs in a common order, as a small
number of edits leaves them. An alignment of the texts then decides: two documents are linked when at
most a fifth of the longer one's words are inserted, deleted or replaced. Documents connected by
links form one class.

Equal texts are merged first. Texts that share a pair of hashes form a group. In a group of up to
``SMALL_GROUP`` texts all are compared with each other. A larger one is divided by length, and each
member is compared with the most central one, which is in most of these groups. The comparisons thus
grow in proportion to the texts however large a group is. Members unlike their center may still be
near-duplicates of each other, as where many documents fill the same template, and of members that
are like it. All of these take new sketches from the runs that none of their centers has, and form new
groups by them; texts that are unlike a center but have no such run take all runs. That goes on until
no two texts share a pair.

A link can still be missed in two cases: where two texts share no pair, which becomes likely as they
near the least similarity, and in a large group where the center has all runs that they share.

Defined results: NULL and texts without words are equal to each other; texts of fewer than
five words are only grouped with equal ones; repeated rows fall into one class; long texts are
compared whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.text import read_table, spare_name, stored, whole, word_hashes

RUN_WORDS = 5
PICKS = 48  # hashes in a sketch
MIN_SIMILARITY = 0.8
SMALL_GROUP = 8  # texts of a group that are all compared with each other
STRIDE = 16  # words compared at once along a diagonal of the alignment


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """Hash of every run of ``RUN_WORDS`` words, where a repeated run differs by its occurrence."""
    n = len(words) - RUN_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(RUN_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        runs ^= runs >> np.uint64(31)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    repeats = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if len(repeats):
        starts = np.arange(n)
        starts[repeats] = 0
        occurrence = np.arange(n) - np.maximum.accumulate(starts)
        runs[order] += occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return runs


def ordered_pairs(runs: np.ndarray) -> list[int]:
    """A hash of each two neighbours in the sketch of a text, whose ends count as neighbours too.

    The sketch holds the ``PICKS`` smallest of the hashes ``runs``, in text order. A text without
    runs has no pairs.
    """
    if not len(runs):
        return []
    mixed = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    if len(mixed) > PICKS:
        mixed = mixed[np.sort(np.argpartition(mixed, PICKS)[:PICKS])]
    ends = np.concatenate([[np.uint64(1)], mixed, [np.uint64(2)]])
    pairs = ends[:-1] * np.uint64(0x9E3779B97F4A7C15) + ends[1:]
    return np.unique(pairs ^ (pairs >> np.uint64(31))).view(np.int64).tolist()


def edits_within(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """The least number of word edits that turn ``a`` into ``b``, or ``limit`` + 1 if it is more.

    For each number of edits, the furthest place on every diagonal of a band is kept; the band
    widens by one diagonal on either side with each edit, and never beyond ``limit``.
    """
    n, m = len(a), len(b)
    if abs(n - m) > limit:
        return limit + 1
    a = np.concatenate([a, np.zeros(STRIDE, a.dtype)])
    b = np.concatenate([b, np.zeros(STRIDE, b.dtype)])
    steps = np.arange(STRIDE)
    reach = np.zeros(1, dtype=np.int64)
    for edits in range(limit + 1):
        diagonals = np.arange(-edits, edits + 1)
        if edits:
            wide = np.full(2 * edits + 3, -1, dtype=np.int64)
            wide[2:-2] = reach
            # From the same diagonal and the one above a word of ``a`` is used up, from below none.
            reach = np.maximum(np.maximum(wide[1:-1], wide[2:]) + 1, wide[:-2])
        end = np.minimum(n, m - diagonals)
        reach = np.minimum(reach, end)
        active = np.flatnonzero((reach >= 0) & (reach + diagonals >= 0) & (reach < end))
        while len(active):
            at = reach[active]
            same = a[at[:, None] + steps] == b[(at + diagonals[active])[:, None] + steps]
            same &= steps < (end[active] - at)[:, None]
            run = np.where(same.all(axis=1), STRIDE, same.argmin(axis=1))
            reach[active] += run
            active = active[run == STRIDE]
        if abs(m - n) <= edits and reach[m - n + edits] >= n:
            return edits
    return limit + 1


def similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether the edits between two word lists leave a share of ``least`` of the longer one."""
    longer = max(len(a), len(b))
    limit = int((1 - least) * longer + 1e-9)
    # Words in common, in any order, bound what an alignment can match.
    values, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    if longer - np.minimum(counts[i], other_counts[j]).sum() > limit:
        return False
    return edits_within(a, b, limit) <= limit


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy()
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        yield values[begin:end]


def sketches(text: Column) -> Column:
    """The key of a text's words (equal for equal words), their number and the picks, as a struct."""

    @F.arrow_udf("struct<node:binary,length:int,picks:array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            keys, lengths, picks = [], [], []
            for words in _lists(lists):
                words = words.view(np.uint64)
                keys.append(blake2b(words.tobytes(), digest_size=16).digest())
                lengths.append(len(words))
                picks.append(ordered_pairs(labelled_runs(words)))
            yield pa.StructArray.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(lengths, pa.int32()), pa.array(picks, pa.list_(pa.int64()))],
                ["node", "length", "picks"],
            )

    return sketch(word_hashes(text))


def row_keys(doc_id: str, text: str) -> list[Column]:
    """Two hashes of id and text that find a document again without its text being compared."""
    parts = F.col(f"`{doc_id}`"), whole(F.col(f"`{text}`"))
    return [F.xxhash64(F.lit(seed), *parts).alias(f"key{seed}") for seed in (1, 2)]


def candidates(texts: DataFrame, least: float) -> DataFrame:
    """Pairs of texts to compare: ``node``, ``center``, ``near``, ``large``.

    ``texts`` has one row per different text: node, length and picks. In small groups each two texts
    make a pair; in large ones each text and the group's center do, and ``large`` is true. ``near`` is
    false where the lengths alone rule the similarity out.
    """
    picks = texts.select("node", "length", F.explode("picks").alias("pick"))
    # One text more than a small group holds tells a large one, whose other texts are not moved.
    place = F.row_number().over(Window.partitionBy("pick").orderBy("node"))
    few = picks.withColumn("place", place).filter(F.col("place") <= SMALL_GROUP + 1)
    groups = few.groupBy("pick").agg(F.array_sort(F.collect_list(F.struct("node", "length"))).alias("texts"))
    groups = stored(groups.filter(F.size("texts") > 1), "groups")
    small = groups.filter(F.size("texts") <= SMALL_GROUP).select("texts", F.posexplode("texts").alias("at", "a"))
    small = small.select("a", F.explode(F.slice("texts", F.col("at") + 2, SMALL_GROUP)).alias("b"))
    small = small.select(
        F.col("a.node").alias("node"), F.col("b.node").alias("center"), _near("a.length", "b.length", least), F.lit(False).alias("large")
    )
    large = groups.filter(F.size("texts") > SMALL_GROUP).select("pick")
    shared = picks.join(large, "pick").groupBy("node", "length").agg(
        F.count("*").alias("rank"), F.collect_set("pick").alias("picks")
    )
    # Each length belongs to two bands, so that texts which may be similar have one in common.
    band = F.floor(F.log(F.greatest("length", F.lit(1)).cast("double")) / -log(least) + 1e-9)
    members = stored(shared.withColumn("band", F.explode(F.array(band, band + 1))), "members")
    members = members.select("node", "length", "rank", "band", F.explode("picks").alias("pick"))
    centers = members.groupBy("pick", "band").agg(F.max(F.struct("rank", "node", "length")).alias("first"))
    centers = centers.select("pick", "band", F.col("first.node").alias("center"), F.col("first.length").alias("other"))
    met = members.join(stored(centers, "centers"), ["pick", "band"]).filter(F.col("node") != F.col("center"))
    met = met.select("node", "center", _near("length", "other", least), F.lit(True).alias("large"))
    pairs = small.filter("near").unionByName(met).groupBy("node", "center")
    return pairs.agg(F.max("near").alias("near"), F.max("large").alias("large"))


def _near(length: str, other: str, least: float) -> Column:
    return (F.least(length, other) >= least * F.greatest(length, other) - 1e-6).alias("near")


def _runs(words: np.ndarray) -> np.ndarray:
    return labelled_runs(words.view(np.uint32).astype(np.uint64))


def compared(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The pairs with ``alike``, whether the texts are similar, and for large groups ``lacking``.

    That has a bit for each run of the text, set where the center lacks it. ``words`` has node and words.
    """

    @F.arrow_udf("struct<alike:boolean,lacking:binary>")
    def check(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right, large in batches:
            alike, lacking = [], []
            for a, b, wanted in zip(_lists(left), _lists(right), large.to_pylist(), strict=True):
                alike.append(similar(a, b, least))
                lacking.append(np.packbits(~np.isin(_runs(a), _runs(b))).tobytes() if wanted else None)
            yield pa.StructArray.from_arrays(
                [pa.array(alike, pa.bool_()), pa.array(lacking, pa.binary())], ["alike", "lacking"]
            )

    centers = words.select(F.col("node").alias("center"), F.col("words").alias("b"))
    members = pairs.groupBy("node").agg(F.collect_list(F.struct("center", "large")).alias("centers"))
    members = words.join(members, "node").select("node", F.col("words").alias("a"), F.inline("centers"))
    return members.join(centers, "center").select("node", "center", "large", check("a", "b", "large").alias("c")).select(
        "node", "center", "large", "c.*"
    )


def regrouped(left_over: DataFrame, words: DataFrame) -> DataFrame:
    """New picks of texts from the runs that are set in all of ``lacking``: node, length, picks, lacking.

    Where no run is left, a text takes all of them, or none if it is ``alike`` all its centers.
    """

    @F.arrow_udf("struct<picks:array<long>,lacking:binary>")
    def pick(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lists, masks, alike in batches:
            picks, rest = [], []
            for a, lacking, settled in zip(_lists(lists), masks.to_pylist(), alike.to_pylist(), strict=True):
                runs = _runs(a)
                every = np.packbits(np.ones(len(runs), bool))
                left = np.bitwise_and.reduce([every, *(np.frombuffer(mask, np.uint8) for mask in lacking)])
                left = left if settled or left.any() else every
                picks.append(ordered_pairs(runs[np.unpackbits(left, count=len(runs)).astype(bool)]))
                rest.append(left.tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(picks, pa.list_(pa.int64())), pa.array(rest, pa.binary())], ["picks", "lacking"]
            )

    known = words.join(left_over, "node")
    known = known.select("node", F.size("words").alias("length"), pick("words", "lacking", "alike").alias("p"))
    return known.select("node", "length", "p.*")


def texts_words(docs: DataFrame, texts: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The words of ``texts`` (node, key1, key2) as short hashes: ``node``, ``words``.

    Repeated rows are dropped by the keys they are joined by, so the words are not shuffled for it.
    """
    keyed = docs.select(*row_keys(doc_id, text), F.col(f"`{text}`").alias("text"))
    keyed = keyed.join(texts.select("node", "key1", "key2"), ["key1", "key2"])
    # Half of each hash will do to tell words apart within two texts.
    short = F.transform(word_hashes(F.col("text")), lambda h: F.shiftright(h, 32).cast("int"))
    found = keyed.select("key1", "key2", "node", short.alias("words")).dropDuplicates(["key1", "key2"])
    return found.select("node", "words")


def links(docs: DataFrame, texts: DataFrame, doc_id: str, text: str, least: float) -> DataFrame:
    """The pairs of similar texts found in all groups: ``u``, ``v``."""
    pairs = stored(candidates(texts, least), "pairs")
    met = pairs.select(F.explode(F.array("node", "center")).alias("node")).distinct()
    words = stored(texts_words(docs, texts.join(met, "node"), doc_id, text), "words")
    earlier = None
    found = []
    while not pairs.isEmpty():
        results = stored(compared(pairs.filter("near"), words, least), "compared")
        found.append(results.filter("alike").select(F.col("node").alias("u"), F.col("center").alias("v")))
        # Texts of unlike length are not compared: the center leaves, and all runs of the text count.
        far = pairs.filter("NOT near").select("node", "center", F.lit(False).alias("alike"), F.lit(None).cast("binary").alias("lacking"))
        met = results.filter("large").select("node", "center", "alike", "lacking").unionByName(far)
        # Texts like their center may also be like those that are not, so both go on.
        divided = stored(met.filter("NOT alike").select("center").distinct(), "divided")
        left_over = met.join(divided, "center", "left_semi").drop("center")
        if earlier is not None:
            again = left_over.select("node").distinct()
            before = earlier.select("node", F.lit(True).alias("alike"), "lacking")
            left_over = left_over.unionByName(before.join(again, "node", "left_semi"))
        left_over = left_over.groupBy("node").agg(F.collect_list("lacking").alias("lacking"), F.min("alike").alias("alike"))
        left_over = stored(left_over, "left_over")
        words = stored(words.join(left_over.select("node"), "node", "left_semi"), "words")
        earlier = stored(regrouped(left_over, words), "regrouped")
        pairs = stored(candidates(earlier, least), "pairs")
    return reduce(DataFrame.unionByName, found) if found else pairs.selectExpr("node AS u", "center AS v")


def duplicate_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = MIN_SIMILARITY
) -> DataFrame:
    """One row per document: its id, two keys of id and text (``row_keys``) and ``class``.

    ``class`` is a binary key, equal for near-duplicates and for them alone.
    """
    sketch = sketches(F.col(f"`{text}`")).alias("sketch")
    found = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), *row_keys(doc_id, text), sketch)
    found = stored(found.select("doc_id", "key1", "key2", "sketch.*"), "sketches")
    texts = found.dropDuplicates(["node"]).drop("doc_id").withColumnRenamed("node", "digest")
    # While texts are compared, numbers stand for them: digests would fill most of what is shuffled.
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")
    classes = connected_components(links(docs, texts.drop("digest"), doc_id, text, least))
    roots = texts.select(F.col("node").alias("root"), F.col("digest").alias("class"))
    classes = classes.join(texts.select("node", "digest"), "node").join(roots, "root")
    return found.join(classes.select(F.col("digest").alias("node"), "class"), "node", "left").select(
        "doc_id", "key1", "key2", F.coalesce("class", "node").alias("class")
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id, with the columns of ``docs``."""
    classes = duplicate_classes(docs, doc_id, text)
    first = classes.groupBy("class").agg(F.min(F.struct("doc_id", "key1", "key2")).alias("first"))
    keys = [spare_name(docs, name) for name in ("key1", "key2")]
    keyed = docs.select("*", *[key.alias(name) for key, name in zip(row_keys(doc_id, text), keys, strict=True)])
    chosen = first.select(*[F.col(f"first.key{i}").alias(name) for i, name in enumerate(keys, 1)])
    return keyed.join(chosen, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the table ``documents``: doc_id, class_id (the least id of its class), class_size."""
    classes = stored(duplicate_classes(read_table(spark, data_dir, "documents")), "documents")
    named = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classes.join(stored(named, "named"), "class").select("doc_id", "class_id", "class_size")
