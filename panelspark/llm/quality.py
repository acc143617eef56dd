"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Rules look at one line at a time. A line fails as
  * punctuation: it has no sentence mark, symbols and exclamation marks crowd its words, or
    it is mostly words said three or more times in a row;
  * navigation: it is a menu, that is a few entries between separators;
  * boilerplate: it holds a stock phrase of web pages (cookies, rights, scripts).
Failing lines go. A document is rejected when less than ``MIN_KEPT_SHARE`` of its words is
left, or when it fails the counts on its whole text (``base_failed``). Everything runs as
Spark expressions within one pass over the rows; nothing is shuffled.

Defined results: a NULL or empty text has no words and is rejected; repeated rows are judged
alike, each on its own; an empty table gives an empty result; a text of any length is
judged whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import count_words, has_word, let, read_table, spare_name, whole, words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_KEPT_SHARE = 0.5
MAX_MARKS_PER_WORD = 0.1
SYMBOLS = "[#*$%&|<>]"

SENTENCE_ENDS = (".", "!", "?", '."', ".)")
SENTENCE_MARK = r"[.!?:;…。！？؟।]"
SEPARATORS = (" | ", " > ", " » ", " › ", " • ", " · ")
# Phrases that web pages carry around their text, in lower case.
BOILERPLATE = (
    "uses cookies",
    "use cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "all rights reserved",
    "enable javascript",
    "lorem ipsum",
    "click here to",
    "skip to content",
    "subscribe to our",
)
# A word said three or more times in a row.
STUTTER = r"(?<!\S)(\S++)(?:\s++\1(?!\S)){2,}"


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions)


def _marks(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS + "|!!"))


def _is_menu(text: Column) -> Column:
    """Whether a separator stands in the text twice."""
    return _any([F.size(F.split(text, f"\\Q{s}\\E")) > 2 for s in SEPARATORS])


def _has_phrase(text: Column) -> Column:
    return let(F.lower(text), lambda low: _any([low.contains(p) for p in BOILERPLATE]))


def clean_lines(text: Column, marked: Column, menus: Column, phrases: Column, stutters: Column) -> Column:
    """The text without its failing lines; blank lines stay.

    The four flags say whether the document holds anything that the costlier rules look for;
    where it doesn't, no line of it can fail them.
    """

    def passes(line: Column) -> Column:
        ended = _any([line.endswith(e) for e in SENTENCE_ENDS]) | line.rlike(SENTENCE_MARK)
        crowded = _marks(line) > MAX_MARKS_PER_WORD * count_words(line) + 1
        stuttered = F.length(F.regexp_replace(line, STUTTER, "$1")) * 2 < F.length(line)
        return (
            ended
            & ~(marked & crowded)
            & ~(menus & _is_menu(line))
            & ~(phrases & _has_phrase(line))
            & ~(stutters & stuttered)
        )

    lines = F.split(whole(text), "\n")
    return F.array_join(F.filter(lines, lambda x: ~has_word(x) | passes(x)), "\n")


def _sampled_windows(hashes: Column, width: int) -> Column:
    """Per window a hash of four of its words: equal windows have equal values."""
    picks = (width // 4, width * 5 // 8, width - 1)
    return F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - width + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[hashes[i + j] for j in picks]),
    )


def repeated_window_words(hashes: Column, width: int) -> Column:
    """Words inside ``width``-word windows that occur twice or more, the first included.

    Windows are hashed, the hashes sorted with their positions, and the spans of the
    repeated ones merged, so the work stays near-linear in the length of the text.
    """

    def placed(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        return F.sort_array(
            F.transform(
                starts, lambda i: F.struct(F.xxhash64(*[h[i + j] for j in range(width)]).alias("h"), i.alias("i"))
            )
        )

    def merged(sorted_windows: Column) -> Column:
        twice = F.filter(
            sorted_windows,
            lambda x, j: F.coalesce(F.get(sorted_windows, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(sorted_windows, j + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end")),
            lambda acc, s: F.struct(
                (acc["covered"] + s + width - F.greatest(s, acc["end"])).alias("covered"),
                (s + width).alias("end"),
            ),
        )["covered"]

    return let(hashes, lambda h: let(placed(h), merged))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    with_words = F.filter(F.split(whole(text), "\n"), has_word)
    return let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus a last column ``quality``: counts, cleaned text and verdict as a struct.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (longs over the whole
    text), base_failed, cleaned (the text without failing lines), kept_words, kept. Where
    ``docs`` has a column of that name already, the new one gets underscores in front.
    """
    t = F.col("text")
    name = spare_name(docs, "quality")
    split = docs.select(F.struct("*").alias("doc"), whole(F.col(f"`{text}`")).alias("text")).select(
        "doc", "text", words(t).alias("words")
    )
    hashed = split.select(
        "doc",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
        _any([t.contains(s) for s in SEPARATORS]).alias("menus"),
        _has_phrase(t).alias("phrases"),
    )
    h = F.col("h")
    windowed = hashed.select(
        "*",
        _sampled_windows(h, REPEAT_WINDOW).alias("windows"),
        F.exists(
            F.transform(h, lambda x, i: (x == F.get(h, i + 1)) & (x == F.get(h, i + 2))),
            lambda x: F.coalesce(x, F.lit(False)),
        ).alias("stutters"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = windowed.select(
        *["doc", "text", "n_words", "word_chars", "n_symbols"],
        duplicate_lines(t).cast("long").alias("n_dup_lines"),
        F.when(repeats, repeated_window_words(h, REPEAT_WINDOW)).otherwise(0).cast("long").alias("n_repeat_words"),
        clean_lines(
            t, (F.col("n_symbols") > 0) | t.contains("!!"), F.col("menus"), F.col("phrases"), F.col("stutters")
        ).alias("cleaned"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    left = F.when(F.col("cleaned") == t, F.col("n_words")).otherwise(F.size(words(F.col("cleaned"))))
    judged = counted.select("*", failed.alias("base_failed"), left.cast("long").alias("kept_words")).drop("text")
    kept = ~F.col("base_failed") & (F.col("kept_words") >= MIN_KEPT_SHARE * F.col("n_words"))
    # A filter on the verdict must stay above these steps: pushed below them, it would hold all
    # their expressions many times over. Spark moves no filter past a row number.
    verdict = judged.select("*", (kept & (F.monotonically_increasing_id() >= 0)).alias("kept"))
    return verdict.select("doc.*", F.struct(*verdict.columns[1:]).alias(name))


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are kept, without their failing lines and with the columns of ``docs``."""
    judged = judge_documents(docs, text)
    verdict = F.col(judged.columns[-1])
    return judged.filter(verdict["kept"]).select(
        *[verdict["cleaned"].alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of the table ``documents``."""
    judged = judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality.{c}" for c in (*counts, "kept_words")])
