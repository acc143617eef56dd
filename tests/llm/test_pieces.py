"""Piece encoding against the library whose vocabulary format it reads."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from panelspark.llm import pieces
from panelspark.llm.wordcodes import with_digests

SCHEMA = "doc_id long, text string, ids string, decoded int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: odd characters, runs of spaces, long words, written-out tokens."""
    pick = random.Random(8)
    chars = [chr(c) for c in [*range(600), 0x301, 0x1100, 0x3000, 0x200B, 0x1F600, 0x2167, 0x2581]]
    chars += list("  etain'.sr") * 20
    made = ["".join(pick.choice(chars) for _ in range(60)) for _ in range(500)]
    made += ["".join(pick.choice("ab ") for _ in range(50)) for _ in range(300)]
    made += ["".join(pick.choice("etaoinshr") for _ in range(2000)) for _ in range(3)]
    return [None, "", " ", "  a  b ", "x" * 20_000, "ab" * 5_000, "<s> <0x41>▁ \n\n a\n  b", "same", "same", *made]


def test_ids_and_texts_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = pieces.default_vocabulary()
    library = SentencePieceProcessor(model_file=path)
    rows = [(i, text, "old", 1) for i, text in enumerate(texts)]
    coded = pieces.tokenize(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    digests = {r.doc_id: r for r in with_digests(coded, ",").collect()}
    found = coded.collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "")
        assert list(r.ids) == ids and r.decoded == library.decode(ids)
        assert digests[r.doc_id].n_tokens == len(ids)
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    assert pieces.tokenize(spark.createDataFrame([], SCHEMA), pieces.default_vocabulary()).count() == 0


def test_overlapping_pairs_merge_from_the_left():
    # A made-up vocabulary in which "aa" comes first and "aaa" at once after it.
    table = pieces.PairTable({"a": 0, "b": 1, "aa": 2, "ab": 3, "aaa": 4}, [0.0, 0.0, -1.0, -2.0, -3.0])

    def merged(word: str) -> list[int]:
        symbols = np.array(["ab".index(c) for c in word])
        opens = np.arange(len(word)) == 0
        result, left = pieces.merge_rounds(symbols, opens, table)
        return result[left].tolist()

    assert merged("aaaab") == [2, 2, 1]
    assert merged("aaab") == [2, 3]
    assert merged("aaa") == [4]
