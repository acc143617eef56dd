"""How far the word use of each source departs from that of other sources and of its language.

Terms are runs of letters (A to Z in either case, and everything beyond ASCII), found by way of
chunks, the parts between white space. Chunks are counted per document, each different chunk is
taken apart into terms only once, and its terms are joined back to the counts. A language keeps the
terms that enough of its documents hold, and every source gives each of them a smoothed frequency.

A document may hold a term in several chunks ("The", "the,"). The documents of its most common
chunk and the sum over all its chunks bound a term's number of documents from below and above.
Most terms are decided by these bounds; for the others, whose chunks are all rare, the documents
themselves are counted. So no list of documents grows with a common word.

Defined results: NULL text, language or source count as empty ones; repeated rows count as
documents each; texts of any length are counted whole; a source without terms, and every source of
a language without terms, has equal frequencies for all terms; an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.text import read_table, stored, whole
from panelspark.llm.wordcodes import in_parts

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5  # added to every count
SCALE = 1_000_000_000  # a frequency of 1
BYTES_AT_ONCE = 16_000_000


def _chunk_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different chunks of the texts, and chunk, text and count of each chunk within each text."""
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(flat, "")
    coded = flat.filter(real).dictionary_encode()
    keys = coded.indices.to_numpy().astype(np.int64) * len(texts) + owner[real.to_numpy(zero_copy_only=False)]
    pairs, counts = np.unique(keys, return_counts=True)
    return coded.dictionary, pairs // len(texts), pairs % len(texts), counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in in_parts(batch.column("text"), BYTES_AT_ONCE):
            yield batch.slice(done, len(part))
            done += len(part)


def chunk_documents(docs: DataFrame) -> DataFrame:
    """In how many documents chunks occur: ``chunk``, ``lang``, ``n_docs``, to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            chunks, chunk, doc, _ = _chunk_counts(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[doc]
            pairs, n_docs = np.unique(chunk * len(langs.dictionary) + lang, return_counts=True)
            at, lang = np.divmod(pairs, max(1, len(langs.dictionary)))
            columns = [chunks.take(pa.array(at)), langs.dictionary.take(pa.array(lang)), pa.array(n_docs)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "lang", "n_docs"])

    return docs.select("lang", "text").mapInArrow(count, "chunk string, lang string, n_docs long")


def chunk_occurrences(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often chunks occur in each source: ``lang``, ``source``, ``chunk``, ``n``, to be summed.

    ``docs`` lists the documents, but is NULL for chunks in ``min_docs`` documents of the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            chunks, chunk, doc, counts = _chunk_counts(batch.column("text"))
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            lang = langs.indices.to_numpy()[doc].astype(np.int64)
            _, at, n_docs = np.unique(lang * len(chunks) + chunk, return_inverse=True, return_counts=True)
            # Rows of the same source lie together, which makes for small shuffle files.
            keys = (lang * len(sources.dictionary) + sources.indices.to_numpy()[doc]) * len(chunks) + chunk
            order = np.argsort(keys, kind="stable")
            chunk, doc, counts, listed = chunk[order], doc[order], counts[order], n_docs[at[order]] < min_docs
            firsts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            summed = np.add.reduceat(counts, firsts) if len(firsts) else counts
            ends = np.concatenate([[0], np.cumsum(listed)])[np.append(firsts, len(keys))].astype(np.int32)
            ids = batch.column("doc").take(pa.array(doc[listed]))
            lists = pa.ListArray.from_arrays(pa.array(ends), ids, mask=pa.array(~listed[firsts]))
            group = [batch.column(name).take(pa.array(doc[firsts])) for name in ("lang", "source")]
            columns = [*group, chunks.take(pa.array(chunk[firsts])), pa.array(summed), lists]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "chunk", "n", "docs"])

    numbered = docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("doc"))
    return numbered.mapInArrow(count, "lang string, source string, chunk string, n long, docs array<long>")


def terms(chunk: Column) -> Column:
    """The terms of a chunk in order, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(chunk, string.ascii_uppercase, string.ascii_lowercase), F.lit(TERM), F.lit(0))


def chunk_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """The terms of chunks, as far as ``min_docs`` documents of the language may hold them.

    Columns: ``lang``, ``chunk``, ``term``, ``times`` (within the chunk) and ``certain``, which is
    true where one chunk of the term alone is in that many documents.
    """
    # Dealt out by chunk once, both steps of grouping need no further shuffle.
    by_lang = chunk_documents(docs).repartition("chunk").groupBy("chunk", "lang").agg(F.sum("n_docs").alias("n_docs"))
    chunks = by_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "n_docs")).alias("langs"))
    chunks = stored(chunks.select("chunk", terms(F.col("chunk")).alias("terms"), "langs").filter("size(terms) > 0"), "chunks")
    counted = F.transform(
        F.array_distinct("terms"),
        lambda t: F.struct(t.alias("term"), F.size(F.filter("terms", lambda x: x == t)).alias("times")),
    )
    uses = chunks.select("chunk", "langs", F.explode(counted).alias("t")).select("chunk", "t.*", F.inline("langs"))
    bounds = uses.groupBy("lang", "term").agg(F.sum("n_docs").alias("most"), F.max("n_docs").alias("least"))
    likely = bounds.filter(F.col("most") >= min_docs).select("lang", "term", (F.col("least") >= min_docs).alias("certain"))
    found = uses.join(stored(likely, "likely_terms"), ["lang", "term"])
    return stored(found.select("lang", "chunk", "term", "times", "certain"), "chunk_terms")


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The terms in at least ``min_docs`` documents of a language, and their count in each source.

    ``docs`` has lang, source and text without NULLs. Columns: ``lang``, ``term`` and ``counts``,
    a map from source to count.
    """
    # The chunks grow with the corpus, so both sides are dealt out by chunk at every size.
    known = chunk_terms(docs, min_docs).hint("merge")
    found = chunk_occurrences(docs, min_docs).join(known, ["lang", "chunk"])
    documents = F.when(~F.col("certain"), F.col("docs"))
    found = found.select("lang", "source", "term", "times", "n", F.posexplode_outer(documents).alias("at", "doc"))
    once = F.when(F.coalesce("at", F.lit(0)) == 0, F.col("n") * F.col("times")).otherwise(0)
    by_doc = found.groupBy("lang", "source", "term", "doc").agg(F.sum(once).alias("n"))
    # A document has one language and source, so rows with a document count documents.
    by_source = by_doc.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.count("doc").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("docs").alias("docs")
    )
    return by_term.filter((F.col("docs") == 0) | (F.col("docs") >= min_docs)).select("lang", "term", "counts")


def _frequency(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of ``count`` in ``total`` as a whole number of 1 / ``SCALE``, at least 1."""
    scaled = (F.coalesce(count, F.lit(0)) + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE)
    return F.call_function("div", scaled, total + SMOOTHING * n_terms) + 1


def frequencies(docs: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sources of each language, and the frequencies of its terms in the same order.

    First ``lang`` and ``sources`` (names in code point order). Second ``lang``, ``term``, ``own``
    (frequency in each source), ``held`` (whether the source has the term) and ``all`` (in the language).
    """
    totals = counts.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "n")
    groups = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("groups"))
    sizes = counts.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = stored(groups.join(sizes, "lang", "left").fillna(0, "n_terms"), "groups")

    def own(group: Column) -> Column:
        return _frequency(F.try_element_at("counts", group["source"]), group["n"], F.col("n_terms"))

    def summed(numbers: Column) -> Column:
        return F.reduce(numbers, F.lit(0).cast("long"), lambda a, b: a + b)

    dense = counts.join(groups, "lang").select(
        "lang",
        "term",
        F.transform("groups", own).alias("own"),
        F.transform("groups", lambda g: F.map_contains_key("counts", g["source"])).alias("held"),
        _frequency(summed(F.map_values("counts")), summed(F.col("groups.n")), F.col("n_terms")).alias("all"),
    )
    return groups.select("lang", F.col("groups.source").alias("sources")), stored(dense, "frequencies")


def source_distances(dense: DataFrame) -> DataFrame:
    """For each two sources of a language: ``a``, ``b`` (positions) and the summed difference ``value``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                rows = pa.array(np.flatnonzero(langs.indices.to_numpy() == number))
                own = batch.column("own").take(rows).flatten().to_numpy().reshape(len(rows), -1)
                if lang not in sums:
                    sums[lang] = np.zeros((own.shape[1],) * 2, dtype=np.int64)
                for a in range(own.shape[1]):
                    sums[lang][a] += np.abs(own - own[:, a : a + 1]).sum(axis=0)
        for lang, values in sums.items():
            a, b = np.indices(values.shape).reshape(2, -1)
            columns = [pa.array([lang] * values.size, pa.string()), pa.array(a), pa.array(b), pa.array(values.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])

    partial = dense.select("lang", "own").mapInArrow(compare, "lang string, a long, b long, value long")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each language and source: its distance to the other sources, and the terms it overuses.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has every other source of the
    language with the sum of the differences of all term frequencies, farthest first. Part
    ``term`` has the ``top_terms`` terms by which the source exceeds its language most.
    """
    docs = docs.select(*[whole(F.col(c)).alias(c) for c in ("lang", "source", "text")])
    sources, dense = frequencies(docs, stored(term_counts(docs, min_docs), "term_counts"))
    named = sources.select("lang", "sources", F.posexplode("sources").alias("a", "source"))
    pairs = named.select("lang", "source", "a", F.posexplode("sources").alias("b", "item")).filter("a != b")
    pairs = pairs.join(source_distances(dense), ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    more = dense.select("lang", "term", "all", F.posexplode(F.arrays_zip("own", "held")).alias("a", "s"))
    more = more.filter("s.held AND s.own > all").select("lang", "a", "term", (F.col("s.own") - F.col("all")).alias("value"))
    order = F.desc("value")
    rank = F.row_number().over(Window.partitionBy("lang", "a").orderBy(order, "term"))
    top = more.withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    top = top.join(named.select("lang", "a", "source"), ["lang", "a"])
    top = top.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(order, "item")))
    return ranked.unionByName(top)


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of the table ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
