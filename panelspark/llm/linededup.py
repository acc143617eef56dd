"""Removal of repeated passages, found as overlapping windows of three consecutive lines.

Lines are split further at sentence ends, so that passages within a long line are found too; a
line stands below for such a part. Every run of three lines with words is hashed. A window that
occurs more than once anywhere in the corpus keeps its first occurrence, by document id, then
text, then position; the lines of all later ones are removed, where overlapping windows merge
into one removed stretch.

Defined results: a document with fewer than three lines of words has no window and stays as
it is; so does a NULL text. Rows that repeat both id and text count as one document and come
out alike. Blank lines between removed lines go with them. A text of which nothing is left
becomes an empty string. Windows are told apart by 128-bit hashes. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import has_word, let, read_table, spare_name, stored, text_key, whole

WINDOW_LINES = 3
# Behind a line break, or behind a sentence end with its closing mark and space. The first part
# rules out most places quickly.
LINE_START = r"""(?<=[ \n。！？])(?:(?<=\n)|(?<=[.!?…]["'”’)\]]? )|(?<=[。！？])(?!\n))"""


def _lines(text: Column) -> Column:
    """The lines of a text, each with the line break or space that ends it."""
    return F.split(whole(text), LINE_START)


def _windows(text: Column) -> Column:
    """Each window as hash (two 64-bit halves) and its first and last line number."""

    def hashed(lines: Column) -> Column:
        def window(x: Column, i: Column) -> Column:
            parts = [F.get(lines, i + j) for j in range(WINDOW_LINES)]
            said = [p["line"] for p in parts]
            return F.struct(
                F.xxhash64(*said).alias("h1"),
                F.xxhash64(F.lit(WINDOW_LINES), *reversed(said)).alias("h2"),
                x["at"].alias("start"),
                parts[-1]["at"].alias("end"),
            )

        # The last two lines begin no window: it would end beyond the text.
        return F.filter(F.transform(lines, window), lambda w: w["end"].isNotNull())

    numbered = F.transform(
        _lines(text), lambda x, i: F.struct(F.rtrim(x, F.lit(" \n")).alias("line"), i.alias("at"))
    )
    return let(F.filter(numbered, lambda x: has_word(x["line"])), hashed)


def repeated_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """For every document with a later occurrence: its id, text key and the line numbers to remove."""
    hashed = docs.select(
        F.col(f"`{doc_id}`").alias("id"), text_key(F.col(f"`{text}`")).alias("key"), _windows(F.col(f"`{text}`")).alias("w")
    )
    # Written once, so that each text is split once.
    windows = stored(hashed.filter("size(w) > 0"), "windows").select("id", "key", F.inline("w"))
    # Most windows occur once and go no further. The tables in between are stored before they are
    # joined: Spark then knows their size, and can split a window that a third of all documents share.
    often = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).filter("n > 1").select("h1", "h2")
    windows = stored(windows.join(stored(often, "often"), ["h1", "h2"]), "repeated")
    repeated = stored(windows.groupBy("h1", "h2").agg(F.min(F.struct("id", "key", "start", "end")).alias("first")), "first")
    # A later window that overlaps the first occurrence of itself leaves that one whole.
    same = F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.key") == F.col("key"))
    begin = F.when(same, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start"))
    later = windows.join(repeated, ["h1", "h2"]).filter(~(same & (F.col("start") == F.col("first.start"))))
    spans = later.select("id", "key", begin.alias("begin"), "end").filter("begin <= end")
    return spans.groupBy("id", "key").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("begin", "end")))).alias("gone")
    )


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later occurrences removed from the text, and a last column of removed lines.

    The added column is ``removed_lines``, with underscores in front where ``docs`` has that name.
    """
    gone = stored(repeated_lines(docs, doc_id, text), "gone")
    packed = docs.select(
        F.struct("*").alias("doc"),
        F.col(f"`{doc_id}`").alias("id"),
        text_key(F.col(f"`{text}`")).alias("key"),
    )
    joined = packed.join(
        gone.withColumnsRenamed({"id": "gone_id", "key": "gone_key"}),
        F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")),
        "left",
    )

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        rest = F.array_join(F.transform(left, lambda i: lines[i]), "")
        # Where the end of the text is gone, nothing follows the last break or space.
        cut = F.array_contains("gone", F.size(lines) - 1)
        return F.when(cut, F.regexp_replace(rest, r"[ \n]\z", "")).otherwise(rest)

    old = F.col("doc")[text]
    new = F.when(F.col("gone").isNull(), old).otherwise(let(_lines(old), without))
    return joined.select(
        *[new.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns],
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(spare_name(docs, "removed_lines")),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the table ``documents`` with its text after the removal."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
