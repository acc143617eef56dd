"""Merkle fixity audit of web archives: find damaged records between two replicas.

Records are hashed, and the hashes of each range of offsets are hashed again in order, up to
one root per archive. Two replicas are compared by their roots; below a root that differs,
only the ranges that differ are opened, down to the records. Everything is Spark SQL.

A replica is a table of records: ``archive`` (its file), ``offset`` (of the record in it) and
``record`` (its bytes). Defined results: a NULL record counts as empty bytes; NULL archives and
offsets are compared like values; records that share archive and offset are compared as one
group; equal or empty replicas give an empty report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.text import stored

# Bytes of an archive under one node, from the lowest level up; the root is above the last.
RANGE_BYTES = (1 << 20, 1 << 26, 1 << 32)
RECORDS_PER_ARCHIVE = 1000


def archive_pages(pages: DataFrame, n_archives: int) -> DataFrame:
    """Web pages (page_id, url, html) as response records in the WARC format, dealt over archives.

    Returns archive, offset, record and page_id. Records lie in the order of page ids.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(F.col("url"), F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head, body, F.lit("\r\n\r\n"))
    archive = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(n_archives))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return pages.select("page_id", archive.alias("archive"), record.alias("record")).select(
        F.format_string("pages-%08d.warc", "archive").alias("archive"),
        F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long").alias("offset"),
        F.col("record").cast("binary").alias("record"),
        "page_id",
    )


def record_digests(records: DataFrame) -> DataFrame:
    """Per archive and offset the length and SHA-256 digest of what lies there."""
    content = F.coalesce(F.col("record"), F.lit(b""))
    single = records.select(
        "archive", "offset", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("digest")
    )
    digests = F.array_join(F.sort_array(F.collect_list("digest")), "")
    joined = F.when(F.count("*") > 1, F.sha2(digests.cast("binary"), 256)).otherwise(F.min("digest"))
    return single.groupBy("archive", "offset").agg(F.sum("length").alias("length"), joined.alias("digest"))


def _node(level: int) -> Column:
    return F.floor(F.col("offset") / RANGE_BYTES[level])


def merkle_tree(digests: DataFrame) -> DataFrame:
    """All inner nodes over ``record_digests``: archive, level, node, digest.

    Level 0 covers single ranges of ``RANGE_BYTES[0]``; the root has the highest level. A node
    is hashed from the digests below it in the order of their offsets.
    """

    def parent(children: DataFrame, node: Column, order: str) -> DataFrame:
        below = F.sort_array(F.collect_list(F.struct(order, "digest")))
        text = F.array_join(F.transform(below, lambda c: F.concat_ws(":", c[order].cast("string"), c["digest"])), ",")
        return children.groupBy("archive", node.alias("node")).agg(F.sha2(text.cast("binary"), 256).alias("digest"))

    levels = [parent(digests, _node(0), "offset")]
    for level in range(1, len(RANGE_BYTES)):
        levels.append(parent(levels[-1], F.floor(F.col("node") / (RANGE_BYTES[level] // RANGE_BYTES[level - 1])), "node"))
    levels.append(parent(levels[-1], F.lit(0).cast("long"), "node"))
    tree = None
    for level, nodes in enumerate(levels):
        named = nodes.select("archive", F.lit(level).alias("level"), "node", "digest")
        tree = named if tree is None else tree.unionByName(named)
    return tree


def _differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose digest differs or that one side lacks; NULL keys match each other."""
    a, b = left.alias("a"), right.alias("b")
    same = None
    for k in keys:
        equal = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        same = equal if same is None else same & equal
    return a.join(b, same, "full").filter(~F.col("a.digest").eqNullSafe(F.col("b.digest")))


def _within(rows: DataFrame, suspects: DataFrame, node: Column) -> DataFrame:
    """The rows of ``rows`` that lie below a suspect node."""
    below = rows.withColumn("parent", node)
    inside = below["archive"].eqNullSafe(suspects["archive"]) & below["parent"].eqNullSafe(suspects["node"])
    return below.join(suspects, inside, "left_semi").drop("parent")


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Damage of ``replica``: archive, offset, status, and length and digest on either side.

    The status is ``missing``, ``unexpected`` or ``changed``. Digests and trees are computed once
    and kept in the shared folder; the records themselves are not read again.
    """
    digests = [stored(record_digests(side), "digests") for side in (original, replica)]
    trees = [stored(merkle_tree(side), "tree") for side in digests]
    top = len(RANGE_BYTES)
    suspects = None
    for level in range(top, -1, -1):
        sides = [tree.filter(F.col("level") == level) for tree in trees]
        if suspects is not None:
            width = RANGE_BYTES[level + 1] // RANGE_BYTES[level] if level + 1 < top else None
            node = F.floor(F.col("node") / width) if width else F.lit(0).cast("long")
            sides = [_within(side, suspects, node) for side in sides]
        suspects = _differences(*sides, ["archive", "node"]).select(
            F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.node", "b.node").alias("node")
        )
    damaged = _differences(*[_within(side, suspects, _node(0)) for side in digests], ["archive", "offset"])
    status = (
        F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "unexpected").otherwise("changed")
    )
    return damaged.select(
        F.coalesce("a.archive", "b.archive").alias("archive"),
        F.coalesce("a.offset", "b.offset").alias("offset"),
        status.alias("status"),
        F.col("a.length").alias("length"),
        F.col("b.length").alias("replica_length"),
        F.col("a.digest").alias("digest"),
        F.col("b.digest").alias("replica_digest"),
    )
