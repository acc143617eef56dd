"""Mixing of sources to target weights with a low-discrepancy schedule.

Golden-ratio points, mapped through the sources' cumulative weights, deal out the slots of the
mix, so that any stretch of it holds the sources in nearly their target shares. A source's
documents are shuffled and cut into blocks of equal size; its slots take these blocks in
order, again from the start once all are used, and end exactly at its target.

Defined results: sources are compared as texts, NULL is a source of its own and comes last;
NULL and empty texts have size 0 and are never taken; rows that repeat each other are dealt
with each on its own; an empty table gives an empty result. The same rows give the same mix,
however they are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import read_table, spare_name, stored, whole, words
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
# The golden-ratio sequence in 31-bit integers: the point of slot t is t * STEP mod 2^31.
CIRCLE = 1 << 31
STEP = 1327217885
# Every arc of the circle that is due n of N slots has met them among the first 2.62 N points.
SPARE_SLOTS = 2.7
SLOTS_PER_CHUNK = 1 << 14
CELLS = 1 << 10


def document_key(doc_id: str, text: str, source: str) -> Column:
    """A hash of id, text and source: the place of a document in the shuffled order."""
    return F.xxhash64(F.lit("order"), F.col(f"`{doc_id}`"), whole(F.col(f"`{text}`")), F.col(f"`{source}`"))


def document_sizes(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """Id, source, size in words and the key of the shuffled order of each document."""
    return docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.size(words(F.col(f"`{text}`"))).cast("long").alias("size"),
        document_key(doc_id, text, source).alias("place"),
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: number in order, size, weight and target in words.

    Targets are in proportion to the weights and add up to all sizes, but end at
    ``MAX_REPEATS`` times the size of the source; what is over goes to the others by weight.
    So a common factor times the weight is cut at each source's limit; sources are sorted by
    the factor at which they reach theirs to find it. One row per source is windowed here.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", (F.row_number().over(order) - 1).cast("long"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size").cast("double") * MAX_REPEATS)
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    all_rows = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weights_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factors = sources.withColumn("factor", left / weights_left).withColumn("turn", F.row_number().over(by_limit))
    fits = F.when(F.col("factor") * F.col("weight") <= F.col("limit"), F.struct("turn", "factor"))
    common = F.min(fits).over(all_rows)["factor"]
    return factors.select(
        "source",
        "number",
        "source_size",
        "weight",
        F.least("limit", common * F.col("weight")).alias("target"),
    )


def slots_due(targets: DataFrame, block_words: int) -> DataFrame:
    """``targets`` with the blocks of each source, the words to take and the slots that needs."""
    blocks = F.ceil(F.col("source_size") / block_words)
    rest = F.col("to_take") % F.greatest("source_size", F.lit(1))
    due = F.floor(F.col("to_take") / F.greatest("source_size", F.lit(1))) * blocks + F.ceil(rest / block_words)
    return targets.withColumn("to_take", F.round("target").cast("long")).select(
        "*", blocks.alias("blocks"), due.alias("due")
    )


def schedule(spark: SparkSession, sources: DataFrame, block_words: int) -> DataFrame:
    """The mix as slots in order: slot, source number, block, and the words taken of the block.

    ``sources`` is the result of ``slots_due``.
    """
    all_due = sources.agg(F.sum("due")).first()[0] or 0
    up_to = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("due").over(up_to)
    arcs = sources.filter("due > 0").select(
        *["number", "source_size", "to_take", "blocks", "due"],
        ((end - F.col("due")) / all_due * CIRCLE).alias("from"),
        (end / all_due * CIRCLE).alias("to"),
    )
    # Points find their arc through equal cells of the circle, which makes it an equi-join.
    cell = CIRCLE // CELLS
    in_cells = arcs.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / cell), F.floor(F.col("to") / cell))))
    slots = spark.range(int(all_due * SPARE_SLOTS) + 8).select(
        F.col("id").alias("slot"),
        (F.col("id") % CIRCLE * STEP % CIRCLE).alias("point"),
        F.floor(F.col("id") / SLOTS_PER_CHUNK).alias("chunk"),
    )
    dealt = slots.withColumn("cell", F.floor(F.col("point") / cell)).join(in_cells, "cell")
    dealt = dealt.filter((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
    # A slot's rank within its source: slots of earlier chunks, counted first, plus those before it in its own.
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        dealt.groupBy("number", "chunk")
        .agg(F.count("*").alias("slots"))
        .select("number", "chunk", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("number", "chunk").orderBy("slot")
    ranked = dealt.join(chunks, ["number", "chunk"]).withColumn(
        "rank", F.col("before") + F.row_number().over(within) - 1
    )
    begin = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.col("block") * block_words
    length = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    return (
        ranked.filter("rank < due")
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .select("slot", "number", "block", F.least(length, F.col("to_take") - begin).alias("words"))
    )


def place_documents(sizes: DataFrame, sources: DataFrame, n_docs: int) -> DataFrame:
    """Each document's first word within its source's shuffled stream of words, as ``start``.

    Running sums go over ranges of the order key, then over the ranges' totals, so no task
    gets a whole source; ranges and rows per range grow alike, with the root of the corpus.
    """
    ranges = max(1, int(n_docs**0.5))
    placed = sizes.join(sources.select("source", "number", "source_size", "target"), sizes["source"].eqNullSafe(sources["source"]))
    placed = placed.drop("source").withColumn("part", F.pmod(F.col("place"), F.lit(ranges)))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("number", "part")
        .agg(F.sum("size").alias("words"))
        .select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    )
    inside = (
        Window.partitionBy("number", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.join(parts, ["number", "part"]).withColumn(
        "start", F.col("words_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    )


def words_taken(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """``placed`` with ``taken``: the words that all slots together take from each document."""
    first, last = (F.floor(x / block_words) for x in (F.col("start"), F.col("start") + F.col("size") - 1))
    pieces = placed.filter("size > 0").select(
        *["number", "start", "size"], F.explode(F.sequence(first, last)).alias("block")
    )
    block_start = F.col("block") * block_words
    begin: Column = F.greatest("start", block_start)
    end: Column = F.least(F.col("start") + F.col("size"), block_start + F.col("words"))
    taken = (
        pieces.join(slots, ["number", "block"])
        .groupBy("number", "start")
        .agg(F.sum(F.greatest(end - begin, F.lit(0))).alias("taken"))
    )
    # Only documents without words share a start with another one.
    key = F.when(F.col("size") > 0, F.col("start"))
    return (
        placed.withColumn("key", key)
        .join(taken.withColumnRenamed("start", "key"), ["number", "key"], "left")
        .drop("key")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
    )


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source), taken, place (order key)."""
    spark = docs.sparkSession
    sizes = stored(document_sizes(docs, doc_id, text, source), "sizes")
    sources = stored(slots_due(source_targets(sizes), block_words), "sources")
    slots = schedule(spark, sources, block_words)
    mixed = words_taken(place_documents(sizes, sources, sizes.count()), slots, block_words)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "place")


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, whole and as often as it takes them, with the columns of ``docs``.

    A document of which the mix takes a part at the end of its source's share is counted in
    if that part is half of it or more.
    """
    place, times, copy = (spare_name(docs, name) for name in ("place", "times", "copy"))
    mixed = mix_sources(docs, doc_id, text, source)
    copies = (
        mixed.groupBy("place", "doc_id")
        .agg(F.sum(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias(times))
        .filter(F.col(times) > 0)
    )
    once = docs.withColumn(place, document_key(doc_id, text, source)).dropDuplicates([place, doc_id])
    chosen = once.join(copies, (once[place] == copies["place"]) & once[doc_id].eqNullSafe(copies["doc_id"]))
    return chosen.select(
        *[once[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), copies[times])).alias(copy)
    ).drop(copy)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of the table ``documents``."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("place")
