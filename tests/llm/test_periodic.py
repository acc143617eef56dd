"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np

from panelspark.llm import periodic

SCHEMA = "doc_id long, text string, runs string, length int"


def plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by definition."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(min_words, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_text(draw: random.Random) -> list[int]:
    """Repeated phrases, copies of earlier stretches and single words."""
    phrase, words = [draw.randrange(2) for _ in range(draw.randint(1, 7))], []
    while len(words) < 150:
        kind = draw.random()
        if kind < 0.6:
            words += phrase * draw.randint(1, 6) + phrase[: draw.randint(0, len(phrase))]
        elif kind < 0.8 and words:
            at = draw.randrange(len(words))
            words += words[at : at + draw.randint(1, 60)]
        else:
            words.append(draw.randrange(3))
    return words


def test_all_runs_of_short_and_repetitive_texts_are_found():
    draw = random.Random(1)
    short = [list(w) for n in range(11) for w in itertools.product((0, 1), repeat=n)]
    for words in [*short, *(made_text(draw) for _ in range(300))]:
        for least in (2, 12):
            starts, lengths, periods = periodic.find_runs(np.array(words, dtype=np.int64), least)
            assert list(zip(starts, lengths, periods, strict=True)) == plain_runs(words, least)


def test_runs_stay_within_their_text_and_fold_to_one_period(spark):
    draw = random.Random(2)
    texts = [None, "", " \n ", "a " * 11, "a\t" * 12, "a " * 12, "x" * 20_000, "no runs in here", "a b c " * 2000]
    texts += [" ".join("abc"[w] for w in made_text(draw)) for _ in range(40)]
    rows = [(i, text, "old", 1) for i, text in enumerate(texts)]
    found = periodic.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(2))
    summary = {r.doc_id: r for r in periodic.run_summary(found).collect()}
    result = found.collect()
    assert len(result) == len(rows)
    for r in result:
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words, periodic.MIN_WORDS)
        assert [tuple(run) for run in r.runs] == runs
        gone = {i for start, n, period in runs for i in range(start + period, start + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        s = summary[r.doc_id]
        assert (s.n_runs, s.start, s.length, s.period) == (len(runs), *longest)
        assert s.exponent_milli == (1000 * s.length // s.period if runs else None)
        assert s.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert s.collapsed_sha256 == hashlib.sha256(r.collapsed.encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
