"""Corpus operators on small made-up rows, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import bpe, fixity, lengths, licenses, linededup, mixing, neardup, quality, topk, toxicity
from panelspark.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, class string, size int"


def prose(seed: int, n: int) -> str:
    """Made-up sentences."""
    pick = random.Random(seed)
    letters = "aeioubcdlmnrst"
    made = ["".join(pick.choice(letters) for _ in range(pick.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(made[i : i + 12]) + "." for i in range(0, n, 12))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: prose, copies, near copies, repeated passages, odd and empty texts."""
    base = prose(1, 200)
    words = base.split(" ")
    words[20], words[90] = "changed", "also"
    shared = "\n".join(prose(5, 60).split("\n"))
    return [
        base, base, " ".join(words), prose(2, 150), shared + "\n" + prose(3, 80), prose(4, 80) + "\n" + shared,
        None, "", " \n\t ", "one", "a b c d e f g h " * 30, "x" * 20_000, "é ́ <|endoftext|> \x1c It's 12# İΣ",
        "the menu | home | news | more.\n" + prose(6, 60), prose(7, 40) + "\nReleased under the MIT License.",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 9 else None, t, [None, "a", "b", "a"][i % 4], "old", 7) for i, t in enumerate(texts)]
    rows.append(rows[3])
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_a_plain_count(docs, texts):
    def plain(text: str | None) -> tuple:
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    judged = quality.judge_documents(docs).select("text", "quality.*", "class").collect()
    for r in judged:
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert counts == plain(r.text)
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    kept = {r.text: r for r in judged if r.kept}
    assert texts[0] in kept and texts[3] in kept and texts[10] not in kept
    assert "menu" not in kept[texts[13]].cleaned


def test_quality_stage_keeps_the_columns(docs, empty):
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(empty).count() == 0


def test_line_dedup_matches_a_plain_removal(docs, texts):
    first, gone = {}, defaultdict(set)
    for i, text in enumerate(texts):
        lines = [(at, x) for at, x in enumerate((text or "").split("\n")) if WORD.search(x)]
        for k in range(len(lines) - 2):
            key, begin, end = tuple(x for _, x in lines[k : k + 3]), lines[k][0], lines[k + 2][0]
            if key in first:
                gone[i] |= set(range(max(begin, first[key][1] + 1) if first[key][0] == i else begin, end + 1))
            else:
                first[key] = i, end
    result = linededup.drop_repeated_passages(docs).filter("doc_id is not null").collect()
    for r in result:
        lines = (texts[r.doc_id] or "").split("\n")
        left = "\n".join(x for at, x in enumerate(lines) if at not in gone[r.doc_id])
        assert (r.text or "") == left and r.removed_lines == len(gone[r.doc_id])
    assert gone[1] and gone[5]


def test_encoding_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    pick = random.Random(8)
    chars = [chr(c) for c in [*range(1, 600), 0x301, 0x1100, 0x1161, 0x3000, 0x200B, 0x1F600, 0x2167]]
    made = ["".join(pick.choice(chars + list("  etain'.")) for _ in range(40)) for _ in range(200)]
    rows = list(enumerate([*texts, *made]))
    out = bpe.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), path)
    digests = {r.doc_id: r for r in bpe.with_digests(out).collect()}
    for r in out.collect():
        ids = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert list(r.ids) == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
        written = " ".join(map(str, ids)).encode()
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(written).hexdigest()


def test_length_sums_answer_every_limit(docs, empty):
    path = bpe.default_vocabulary()
    counts = [r[0] for r in docs.select(bpe.count_tokens(F.col("text"), path)).collect()]
    summed = lengths.with_suffix_sums(lengths.length_histogram(docs, path)).cache()
    assert {r.n_tokens: r.n_docs for r in summed.collect()} == Counter(counts)
    for r in lengths.context_limits(summed, [0, 1, 100, 10**6]).collect():
        assert r.tokens_kept == sum(min(c, r.limit) for c in counts)
        assert r.docs_cut == sum(c > r.limit for c in counts)
    median = lengths.length_quantiles(summed, [0.5]).first().n_tokens
    assert median == sorted(counts)[(len(counts) + 1) // 2 - 1]
    assert lengths.with_suffix_sums(lengths.length_histogram(empty, path)).count() == 0


def test_alignment_counts_word_edits():
    pick = random.Random(3)
    for _ in range(300):
        a = [pick.randint(1, 4) for _ in range(pick.randint(0, 25))]
        b = [x if pick.random() < 0.8 else pick.randint(1, 4) for x in a if pick.random() < 0.9]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        limit = pick.randint(0, 10)
        lists = (np.array(x, dtype=np.uint64) for x in (a, b))
        assert neardup.edits_within(*lists, limit) == min(row[-1], limit + 1)


def test_near_duplicates_share_a_class(docs, empty):
    classes = defaultdict(set)
    for r in neardup.duplicate_classes(docs).collect():
        classes[bytes(r["class"])].add(r.doc_id)
    assert {0, 1, 2} in classes.values() and {3} in classes.values()
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(classes)
    assert neardup.duplicate_classes(empty).count() == 0


def test_mix_meets_the_targets(docs, empty):
    rows = mixing.mix_sources(docs, block_words=16).collect()
    assert len(rows) == docs.count()
    taken = defaultdict(int)
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert abs(sum(taken.values()) - sum(r.size for r in rows)) <= 3
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_top_matches_are_exact(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(0, 0.3, (300, 6)).round(1)  # rounded, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (None, [1.0]), rows[5]]
    found = defaultdict(list)
    for r in topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=7).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        assert sorted(found[q]) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert len(found) == 15


def test_license_notices_are_found_with_their_place(docs, texts, empty):
    found = licenses.scan_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in found] == [(14, "MIT", 1.0)]
    assert texts[14][found[0].begin : found[0].end] == "Released under the MIT License"
    assert licenses.scan_licenses(empty).count() == 0
    assert licenses.longest_rising([4, 1, 2, 9, 3, 5]) == [1, 2, 4, 5]


def test_toxicity_is_learnt_on_other_rows(spark):
    # made-up texts, where the made-up word "zagrofel" and its forms mark the toxic ones
    rows = [(i, prose(100 + i, 60) + (f" zagrofel{'aeiou'[i % 5]}" if i % 4 == 0 else "")) for i in range(400)]
    rows += [(400, None), (401, ""), (None, "text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(400, None)], "doc_id long, toxic int")
    out = [r for r in toxicity.score_documents(docs, labels).collect()]
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page " * i) for i in range(60)], "page_id long, url string, html string")
    records = fixity.archive_pages(pages, 3).cache()
    cut = F.when(F.col("page_id") == 9, F.lit(b"short")).otherwise(F.col("record"))
    damage = fixity.audit_replicas(records, records.filter("page_id != 5").withColumn("record", cut)).collect()
    assert sorted(r.status for r in damage) == ["changed", "missing"]
    places = {(r.archive, r.offset) for r in records.filter("page_id in (5, 9)").collect()}
    assert {(r.archive, r.offset) for r in damage} == places
    assert fixity.audit_replicas(records, records).count() == 0


def test_vocabulary_folder_is_named_by_the_environment():
    assert bpe.default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])


def test_components_of_chains_rings_and_repeated_links(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (30, 31), (40, 40)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    expected = [(i, 0) for i in range(21)] + [(i, 30) for i in (30, 31, 32)]
    assert sorted(map(tuple, found)) == expected


def test_near_copies_are_found_among_unlike_texts_that_share_a_passage(spark):
    draw = random.Random(3)
    passage = [f"shared{i}" for i in range(60)]  # made-up words
    rows = []
    for i in range(0, 80, 2):
        own = [f"w{draw.randrange(10**6)}" for _ in range(120)]
        changed = [*own[:50], "other", *own[51:]]
        rows += [(i, " ".join(own + passage)), (i + 1, " ".join(changed + passage))]
    classes = neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {row["doc_id"]: row["class"] for row in classes}
    assert all(found[i] == found[i + 1] for i in range(0, 80, 2))
    assert len(set(found.values())) == 40


def test_near_copies_are_found_among_texts_that_fill_the_same_template(spark):
    draw = random.Random(3)
    template = [f"shared{i}" for i in range(237)]  # made-up words, 79% of each text
    rows = []
    for i in range(0, 600, 2):
        own = [f"w{draw.randrange(10**7)}" for _ in range(63)]
        text = own[:31] + template + own[31:]
        changed = list(text)
        for at in draw.sample(range(300), 12):
            changed[at] = f"x{draw.randrange(10**7)}"
        rows += [(i, " ".join(text)), (i + 1, " ".join(changed))]
    classes = neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {row["doc_id"]: row["class"] for row in classes}
    assert all(found[i] == found[i + 1] for i in range(0, 600, 2))
    assert len(set(found.values())) == 300


def test_near_copies_are_found_close_to_the_least_similarity(spark):
    draw = random.Random(4)
    rows = []
    for i in range(0, 600, 2):
        text = [f"w{draw.randrange(10**7)}" for _ in range(300)]  # made-up words
        changed = list(text)
        for at in draw.sample(range(300), 45):
            changed[at] = f"x{draw.randrange(10**7)}"
        rows += [(i, " ".join(text)), (i + 1, " ".join(changed))]
    classes = neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {row["doc_id"]: row["class"] for row in classes}
    assert all(found[i] == found[i + 1] for i in range(0, 600, 2))


def test_a_text_is_compared_with_both_of_its_unlike_near_copies(spark):
    draw = random.Random(5)
    rows = []
    for i in range(0, 36, 3):
        first = [f"w{draw.randrange(10**7)}" for _ in range(300)]  # made-up words
        middle, last = list(first), list(first)
        for at in range(100, 175):
            last[at] = f"x{draw.randrange(10**7)}"
        middle[100:175:3] = last[100:175:3]  # 25 changes from the first, 50 from the last
        rows += [(i + k, " ".join(text)) for k, text in enumerate((first, middle, last))]
    classes = neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {row["doc_id"]: row["class"] for row in classes}
    assert all(found[i] == found[i + 1] == found[i + 2] for i in range(0, 36, 3))
    assert len(set(found.values())) == 12


def test_statements_of_neighbouring_licenses_are_told_apart():
    known = [licenses.Notice(name, text, 0.8) for name, texts in licenses.NOTICES.items() for text in texts]
    clues = {clue for notice in known for clue in notice.clues}
    for texts in licenses.NOTICES.values():
        for text in texts:
            assert [r["coverage"] for r in licenses.scan(f"Some words. {text} More words.", known, clues)] == [1.0]
    for other in (
        "Released under the BSD License.",
        "This work is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ):
        assert licenses.scan(f"Some words. {other} More words.", known, clues) == []


def test_repeated_passages_within_a_line_are_removed(spark):
    passage = "The first made-up sentence. Is this the second? Here the third one ends."
    rows = [(1, passage), (2, passage), (3, f"Own start. {passage} Own end.\nLast line"), (4, f"Own start. {passage}")]
    found = linededup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: (r.text, r.removed_lines) for r in found}
    assert texts == {1: (passage, 0), 2: ("", 3), 3: ("Own start. Own end.\nLast line", 3), 4: ("", 4)}


def test_nested_excerpts_need_few_groupings(spark, monkeypatch):
    text = [f"w{i}" for i in range(400)]  # made-up words
    rows = [(i, " ".join(text[: 20 * (i + 1)])) for i in range(20)]
    groupings = []
    monkeypatch.setattr(neardup, "candidates", lambda *given, find=neardup.candidates: groupings.append(1) or find(*given))
    found = {r.doc_id: r["class"] for r in neardup.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(groupings) <= 4  # three, and one that finds no texts left
    # From the fourth on, each excerpt holds at least 0.8 of the next one.
    assert len({found[i] for i in range(3, 20)}) == 1 and len(set(found.values())) == 4


def test_classes_equal_those_of_all_pairs(spark):
    draw = random.Random(9)
    texts = []
    for _ in range(60):  # made-up words; copies differ by few words, an added end, or a lost beginning
        text = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice((30, 80, 200)))]
        texts.append(text)
        for _ in range(draw.randrange(4)):
            copy = list(draw.choice(texts[-3:]))
            for at in draw.sample(range(len(copy)), draw.choice((0, 1, 2, len(copy) // 2))):
                copy[at] = f"x{draw.randrange(10**6)}"
            texts.append(copy[draw.choice((0, 1, 3)) :] + ["end"] * draw.choice((0, 0, 2)))
    numbers = {w: i for i, w in enumerate({w for text in texts for w in text})}
    lists = [np.array([numbers[w] for w in text]) for text in texts]
    links = [(i, j) for j in range(len(texts)) for i in range(j) if neardup.similar(lists[i], lists[j], 0.8)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    classes = neardup.duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = defaultdict(set)
    for r in classes.collect():
        found[r["class"]].add(r.doc_id)
    expected = defaultdict(set)
    for i, least in enumerate(root):
        expected[least].add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_toxicity_without_usable_labels(spark, docs, empty):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    for none in (labels, labels.limit(0)):
        found = toxicity.score_documents(docs, none).collect()
        assert len(found) == docs.count() and all(0 <= r.score < 0.01 and r.predicted == 0 for r in found)
    assert toxicity.score_documents(empty, labels).count() == 0


def test_mix_keeps_columns_named_like_its_own(docs):
    names = ["copies", "place", "place_copy", "times", "copy", "taken", "target"]
    wide = docs.select("*", *[F.lit(name).alias(name) for name in names])
    mixed = mixing.take_mix(wide)
    assert mixed.columns == wide.columns
    rows = mixed.collect()
    assert len(rows) == mixing.take_mix(docs).count() > 0
    assert all(r[name] == name for r in rows for name in names)


def test_words_of_texts_are_not_shuffled_to_drop_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 2 + [(2, "four five")], "doc_id long, text string")
    texts = docs.distinct().select(F.col("doc_id").cast("string").cast("binary").alias("node"), *neardup.row_keys("doc_id", "text"))
    words = neardup.texts_words(docs, texts.hint("merge"), "doc_id", "text")
    above, joined, _ = words._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")
    assert joined and "Exchange" not in above
    assert sorted(len(r.words) for r in words.collect()) == [2, 3]
