"""License scans by patience alignment of texts with license notices.

A notice is looked for around those of its words that no sufficient match can do without. The
stretch there is aligned with the notice: words that occur once in both are anchors, the
longest run of anchors in the same order is kept, and the gaps between them are aligned in
the same way. The share of the notice's words that are aligned is its coverage. The words that
name the license or its version must all be there, with no other word between them: one word
tells neighbouring licenses apart.

Defined results: NULL and empty texts hold no notice; letter case and punctuation do not
count; each occurrence of a notice in a text is a result of its own; repeated rows are each
scanned; long texts are scanned whole; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table

MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+")

# Notices as licenses ask authors to write them, and the usual one-line statements. Braces hold the
# words that name the license or its version.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software",
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
    ),
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0} (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed under the {Apache} License, Version {2.0}.",
    ),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU "
        "General Public License} as published by the Free Software Foundation, either {version 3} of the License, "
        "or (at your option) any later version.",
        "This work is licensed under the {GNU General Public License, version 3}.",
        "This work is licensed under the {GNU General Public License v3}.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under {CC BY-NC 4.0}.",
        "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License.",
    ),
    "CC-BY-4.0": (
        "Licensed under {CC BY 4.0}.",
        "This work is licensed under a {Creative Commons Attribution 4.0} International License.",
    ),
}


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
    chain = []
    at = piles[-1] if piles else -1
    while at >= 0:
        chain.append(at)
        at = below[at]
    return chain[::-1]


def patience_align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Aligned pairs of positions in ``text`` and ``notice``, in order."""
    aligned = []
    gaps = [(0, len(text), 0, len(notice))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        counts, notice_counts = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {w: i for i, w in enumerate(notice[b:b_end], b) if notice_counts[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:a_end], a) if counts[w] == 1 and w in place]
        kept = [anchors[i] for i in longest_rising([j for _, j in anchors])]
        aligned += kept
        if kept:
            ends = [(a - 1, b - 1), *kept, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:], strict=False)]
    return sorted(aligned)


class Notice:
    """A notice's words, and the clue words of which every sufficient match holds one at least."""

    def __init__(self, license_id: str, text: str, min_coverage: float) -> None:
        self.license_id = license_id
        self.words = WORD.findall(text.lower())
        ends = [len(WORD.findall(part)) for part in accumulate(re.split(r"[{}]", text), "{} {}".format)]
        self.names = list(zip(ends[::2], ends[1::2], strict=False))
        self.least = -int(-min_coverage * len(self.words) // 1)
        # A match may miss this many words; one more than that can't all be missing. Long words are rare.
        longest = sorted(range(len(self.words)), key=lambda i: (-len(self.words[i]), i))
        self.clues = {self.words[i]: i for i in reversed(longest[: len(self.words) - self.least + 1])}

    def is_named(self, aligned: dict[int, int]) -> bool:
        """Whether all naming words are aligned (notice to text), each group without a gap."""
        return all(
            begin in aligned and all(aligned.get(j) == aligned[begin] + j - begin for j in range(begin, end))
            for begin, end in self.names
        )

    def find(self, text: list[str], hits: list[int]) -> Iterator[tuple[float, int, int]]:
        """Coverage, first and last word of each occurrence around the clue words at ``hits``."""
        done = -1
        slack = len(self.words) // 4 + 1
        for hit in hits:
            if hit <= done or text[hit] not in self.clues:
                continue
            begin = max(done + 1, hit - len(self.words) - slack)
            aligned = patience_align(text[begin : hit + len(self.words) + slack], self.words)
            # Words far from the rest are chance matches; an occurrence has about the notice's length.
            near = {j: i for i, j in aligned if abs(begin + i - hit) <= len(self.words) + slack}
            if len(near) >= self.least and self.is_named(near):
                done = begin + max(near.values())
                yield len(near) / len(self.words), begin + min(near.values()), done


def scan(text: str, notices: list[Notice], clues: set[str]) -> list[dict]:
    """All notices of a text; where several cover the same words, the one with most words counts."""
    lower = text.lower()
    words = WORD.findall(lower)
    hits = [i for i, w in enumerate(words) if w in clues]
    found = [(len(n.words), n.license_id, *match) for n in notices for match in (n.find(words, hits) if hits else ())]
    if not found:
        return []
    spans = [m.span() for m in WORD.finditer(lower)]
    results: list[dict] = []
    taken: list[tuple[int, int]] = []
    for _, license_id, coverage, first, last in sorted(found, key=lambda f: (-f[0] * f[2], -f[2], f[1])):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            results.append(
                {"license": license_id, "coverage": coverage, "begin": spans[first][0], "end": spans[last][1]}
            )
    return sorted(results, key=lambda r: r["begin"])


def find_licenses(text: Column, notices: dict[str, tuple[str, ...]], min_coverage: float = MIN_COVERAGE) -> Column:
    """The license notices of a text: license, coverage, and begin and end in its lower-case characters."""
    kind = "array<struct<license:string,coverage:double,begin:int,end:int>>"

    @F.arrow_udf(kind)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = [Notice(name, text, min_coverage) for name, texts in notices.items() for text in texts]
        clues = {clue for notice in known for clue in notice.clues}
        result = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("begin", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            yield pa.array([scan(t.as_py() or "", known, clues) for t in texts], pa.list_(result))

    return search(text)


def scan_licenses(
    docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each notice in each document: doc_id, license, coverage, begin, end."""
    found = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), find_licenses(F.col(f"`{text}`"), notices).alias("found"))
    return found.select("doc_id", F.inline("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in the table ``documents``."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
