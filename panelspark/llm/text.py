"""Column helpers shared by the corpus operators: words, lines, hashes and safe names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import new_work_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``, as it is stored."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder, and read from there.

    What follows neither computes it again nor depends on the executors that made it.
    """
    path = f"{new_work_dir(df.sparkSession, 'llm')}/{purpose}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda Spark would otherwise compute ``value`` again for every element.
    """
    return F.transform(F.array(value), body)[0]


def whole(text: Column) -> Column:
    """The text, or an empty string for NULL."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL.

    White space is made uniform first: Spark splits at one fixed character several times
    faster than at a pattern.
    """
    spaced = whole(text)
    for char in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def has_word(line: Column) -> Column:
    """Whether a line holds a word; the first byte decides for nearly every line."""
    return (line >= "!") | line.rlike(WORD)


def count_words(text: Column) -> Column:
    """The number of words of a text as a long; 0 for NULL."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-case words, where letters and digits make up words."""
    found = F.filter(F.split(F.lower(whole(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(w))


def text_key(text: Column) -> Column:
    """128-bit digest that stands for a text in joins; NULL counts as empty."""
    return F.unhex(F.md5(whole(text).cast("binary")))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
