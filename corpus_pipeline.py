"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. ``run`` writes each
result as Parquet to the cluster's shared folder and reads it again as the next stage's
documents. All stages but the last return the columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, linededup, mixing, neardup, quality
from panelspark.llm.text import count_words, read_table, stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters of the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    return _recounted(quality.keep_good_documents(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later occurrences of passages, and documents of which nothing is left."""
    rest = linededup.drop_repeated_passages(docs).filter(count_words(F.col("text")) > 0)
    return _recounted(rest.select(*docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return neardup.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source as often as its target weight asks for."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: doc_id, source, n_tokens and ids."""
    ids = bpe.encode_text(F.col("text"), bpe.default_vocabulary())
    return docs.select("doc_id", "source", ids.alias("ids")).select(
        "doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality rules", clean_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last one."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, data_dir), f"stage{number}")
    return docs
