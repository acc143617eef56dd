"""Source divergence against a plain count of made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from panelspark.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, doc int"
FORMS = ["{}", "{},", "({})", "{}-{}", "X{}", "{}.\n", "İ{}"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up words in several forms; some sources and texts are NULL or empty, some rows repeat."""
    draw = random.Random(5)
    words = ["".join(draw.choice("aeiourst") for _ in range(draw.randint(1, 4))) for _ in range(60)]
    rows = []
    for i in range(260):
        lang, source = draw.choice(["en", "en", "en", "de", None]), draw.choice(["a", "b", "c", None, "é"])
        some = words[: 60 if source == "b" else 25]
        said = [draw.choice(some) for _ in range(draw.randint(0, 30))]
        text = " ".join(draw.choice(FORMS).replace("{}", draw.choice([w, w.upper()])) for w in said)
        rows.append((i, text if i % 50 else None, lang, source, "old", 1, 2))
    return [*rows, *rows[:5], (300, "...", "fr", "only", "", 0, 0), (301, "", "it", "x", "", 0, 0), (302, None, "it", "y", "", 0, 0)]


def plain(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """The result by definition, with every document's terms at hand."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        found = [t.translate(lower) for t in re.findall(divergence.TERM, text or "")]
        held[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        everything = sum((counts[lang, s] for s in sources), Counter())

        def share(count: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        q = share(everything)
        for source in sources:
            p = share(counts[lang, source])
            others = {o: share(counts[lang, o]) for o in sources - {source}}
            parts = {
                "pair": {o: sum(abs(p[t] - r[t]) for t in kept) for o, r in others.items()},
                "term": {t: p[t] - q[t] for t in kept if counts[lang, source][t] and p[t] > q[t]},
            }
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                ranked = ranked[:top] if part == "term" else ranked
                out |= {(lang, source, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_docs", [10, 30])
def test_divergence_equals_a_plain_count(spark, rows, monkeypatch, min_docs):
    monkeypatch.setattr(divergence, "BYTES_AT_ONCE", 2_000)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = [tuple(r) for r in divergence.source_divergence(docs, min_docs, 7).collect()]
    assert set(found) == plain(rows, min_docs, 7) and len(found) == len(set(found))


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
