"""Exact histogram of encoded document lengths, with suffix sums for every context limit.

Documents are counted by their number of tokens. Sums over all longer documents then answer,
for any limit, how many documents are cut and how many tokens are left, and every quantile.

Defined results: NULL and empty texts count as documents of length 0; repeated rows count
each; an empty table gives an empty histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.bpe import count_tokens, default_vocabulary
from panelspark.llm.text import read_table, stored

# Lengths summed in one task. A text has fewer than 2^31 tokens, so there are at most 2^15
# blocks of as many lengths, and no window sees more rows than that, whatever the corpus.
BLOCK_LENGTHS = 1 << 16


def length_histogram(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """How many documents have each number of tokens: ``n_tokens``, ``n_docs``."""
    lengths = docs.select(count_tokens(F.col(f"`{text}`"), path).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """The histogram with sums over all documents of at least each length.

    Added: docs_at_least, tokens_at_least, docs_up_to (of at most this length), tokens_kept
    (what is left of the corpus when every document is cut to this length).
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS))
    tokens = F.col("n_tokens") * F.col("n_docs")
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    beyond = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("tokens_beyond"),
        F.sum("docs").over(every).alias("all_docs"),
        F.sum("tokens").over(every).alias("all_tokens"),
    )
    down = (
        Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = rows.join(beyond, "block").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(down) + F.col("docs_beyond")).alias("docs_at_least"),
        (F.sum(tokens).over(down) + F.col("tokens_beyond")).alias("tokens_at_least"),
        "all_docs",
        "all_tokens",
    )
    return summed.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")).alias("docs_up_to"),
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias(
            "tokens_kept"
        ),
    )


def context_limits(summed: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: ``limit``, ``docs_cut`` (longer documents), ``tokens_kept``.

    The shortest length above a limit has all that is needed, so one pass answers all limits.
    """
    total = F.max(F.struct("n_tokens", "tokens_kept"))["tokens_kept"]
    answers = []
    for limit in limits:
        row = F.struct("n_tokens", "docs_at_least", "tokens_kept")
        above = F.min(F.when(F.col("n_tokens") > limit, row))
        kept = above["tokens_kept"] - (above["n_tokens"] - limit) * above["docs_at_least"]
        answers.append(
            F.struct(
                F.lit(limit).cast("long").alias("limit"),
                F.coalesce(above["docs_at_least"], F.lit(0)).alias("docs_cut"),
                F.coalesce(kept, total, F.lit(0)).alias("tokens_kept"),
            )
        )
    return summed.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def length_quantiles(summed: DataFrame, shares: list[float]) -> DataFrame:
    """For each share of the documents: ``share`` and the least length that covers it."""
    answers = []
    for share in shares:
        documents = F.col("docs_up_to") + F.col("docs_at_least") - F.col("n_docs")
        covering = F.min(F.when(F.col("docs_up_to") >= share * documents, F.col("n_tokens")))
        answers.append(F.struct(F.lit(share).alias("share"), covering.alias("n_tokens")))
    return summed.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def corpus_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram with suffix sums over the table ``documents``."""
    histogram = length_histogram(read_table(spark, data_dir, "documents"), default_vocabulary())
    # The sums read the histogram twice; written once, the texts are encoded once.
    return with_suffix_sums(stored(histogram, "lengths"))
