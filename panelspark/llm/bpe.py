"""Byte-pair encoding and decoding of whole texts with a vocabulary in the ``tokenizers`` format.

Merges are found with a segment tree over the ranks of adjacent pairs: its root yields the
leftmost pair of the lowest rank, a merge changes three leaves and their ancestors, and a
word is done when no mergeable pair is left. Many words take each step together as rows of
numpy arrays. Every worker remembers the words it has met, within a bound of memory.

The vocabulary's own normalizer and splitting rules come from its file and are applied by the
``tokenizers`` library; merging and decoding are done here. Supported are byte-level BPE
files without decoder, unknown token or dropout.

Defined results: NULL and empty texts have no tokens and decode to an empty text; special
tokens written out in a text become their single id; texts of any length are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table
from panelspark.llm.wordcodes import WordCodes, code_texts, in_parts, plain_texts, with_digests

DEFAULT_VOCABULARY = "word_bpe_49k.json"
PLACES_AT_ONCE = 100_000  # merged together; the tree over them stays in the processor's cache
NO_PAIR = np.iinfo(np.int64).max

# Python also splits at these four, which the vocabulary counts as part of a word.
NOT_SPACE = re.compile("[\x1c-\x1f]")
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Texts of these characters only are normal already, but for upper case.
BEYOND_LATIN = re.compile("[^\x00-\u012f\u0131-\u017f]")
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def default_vocabulary() -> str:
    """Path of the default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the rest for those from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class MergeTable:
    """Rank and result of every mergeable pair of token ids."""

    def __init__(self, vocab: dict[str, int], merges: list) -> None:
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.base = len(vocab) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=np.int64)
        self.result = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1; a negative id stands for no neighbour."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], -1)


def merge_words(ids: np.ndarray, table: MergeTable) -> np.ndarray:
    """Apply all merges to each row of ``ids`` (-1 fills up short rows); merged-away places become -1."""
    n_words, length = ids.shape
    ids = np.concatenate([ids, np.full((n_words, 1), -1)], axis=1)  # a last place that never pairs
    leaves = 1 << max(0, length - 1).bit_length()
    tree = np.full((n_words, 2 * leaves), NO_PAIR)

    def leaf(rows: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        rank = table.ranks(ids[rows, at], ids[rows, after])
        return np.where(rank < 0, NO_PAIR, rank * leaves + at)

    every = np.arange(n_words)
    for i in range(length):
        tree[:, leaves + i] = leaf(every, np.full(n_words, i), np.full(n_words, i + 1))
    for node in range(leaves - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    following = np.tile(np.minimum(np.arange(1, length + 2), length), (n_words, 1))
    before = np.tile(np.maximum(np.arange(-1, length), 0), (n_words, 1))
    rows = every
    while True:
        best = tree[rows, 1]
        going = best != NO_PAIR
        rows, best = rows[going], best[going]
        if not len(rows):
            return ids[:, :length]
        left = best % leaves
        right = following[rows, left]
        after = following[rows, right]
        ids[rows, left] = table.result[best // leaves]
        ids[rows, right] = -1
        following[rows, left] = after
        before[rows, after] = left
        tree[rows, leaves + right] = NO_PAIR
        tree[rows, leaves + left] = leaf(rows, left, after)
        ahead = before[rows, left]
        tree[rows, leaves + ahead] = np.where(
            left > 0, leaf(rows, ahead, left), tree[rows, leaves + ahead]
        )
        for node in (right, left, ahead):
            node = (node + leaves) >> 1
            for _ in range(leaves.bit_length() - 1):
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node >>= 1


class Vocabulary:
    """A vocabulary file, ready to encode and decode batches of texts."""

    def __init__(self, path: str) -> None:
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.table = MergeTable(model["vocab"], model["merges"])
        self.normalizer = Tokenizer.from_file(path).normalizer
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.splitter = Split(Regex(pattern), "removed", invert=True)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {**model["vocab"], **self.special}
        self.names = pa.array(sorted(names, key=names.get), pa.string())
        # Ids of single bytes, inside a word and as its end.
        self.inner = np.array([model["vocab"][c] for c in byte_characters()], dtype=np.int64)
        self.last = np.array([model["vocab"][c + self.end] for c in byte_characters()], dtype=np.int64)
        self.words = WordCodes(self.learn, self.special)

    def pieces(self, word: str) -> list[str]:
        """The parts of a word that are merged separately."""
        word = self.normalizer.normalize_str(word) if BEYOND_LATIN.search(word) else word.lower()
        if word.isascii():
            return ASCII_PIECES.findall(word)
        return [piece for piece, _ in self.splitter.pre_tokenize_str(word)]

    def learn(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, and the number of ids of each."""
        pieces, owner = [], []
        for i, word in enumerate(new):
            if word.isalpha() and (word.isascii() or not BEYOND_LATIN.search(word)):
                pieces.append(word.lower().encode())
                owner.append(i)
            else:
                parts = self.pieces(word)
                pieces += [part.encode() for part in parts]
                owner += [i] * len(parts)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        values = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(lengths)
        tokens = self.inner[values]
        tokens[ends - 1] = self.last[values[ends - 1]]
        merged = np.full(len(tokens), -1, dtype=np.int64)
        # Words of like length go together, so that a long one does not widen the rest.
        widths = np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            for some in np.array_split(chosen, 1 + (len(chosen) << int(width)) // PLACES_AT_ONCE):
                size = int(lengths[some].max(initial=1))
                at = (ends - lengths)[some][:, None] + np.arange(size)
                real = np.arange(size) < lengths[some][:, None]
                block = merge_words(np.where(real, tokens[np.where(real, at, 0)], -1), self.table)
                merged[at[real]] = block[real]
        left = merged >= 0
        counts = np.bincount(np.repeat(np.array(owner, dtype=np.int64), lengths)[left], minlength=len(new))
        return merged[left], counts

    def split(self, text: str) -> list[str]:
        """The text at white space, where special tokens stand alone; lower case if that is safe."""
        if "<" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split(part))]
        if text.isascii() or not BEYOND_LATIN.search(text):
            text = text.lower()
        if NOT_SPACE.search(text):
            return [w for w in SPACES.split(text) if w]
        return text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and the number of tokens of each text."""
        return self.words.encode([self.split(t) for t in texts])

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The names of each row's tokens, joined by spaces as the ``tokenizers`` library does."""
        flat = self.names.take(tokens.flatten())
        sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        rows = pa.LargeListArray.from_arrays(pa.array(ends), flat.cast(pa.large_string()))
        return pc.binary_join(rows, pa.scalar(" ", pa.large_string())).cast(pa.string())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per worker."""
    return Vocabulary(path)


def encode_text(text: Column, path: str) -> Column:
    """The token ids of each text as an array of integers."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = [vocabulary(path).encode(plain_texts(part)) for part in in_parts(texts)]
            ends = np.concatenate([[0], np.cumsum(np.concatenate([sizes for _, sizes in encoded]))])
            ids = np.concatenate([ids for ids, _ in encoded])
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    return encode(text)


def count_tokens(text: Column, path: str) -> Column:
    """The number of tokens of each text as a long."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([vocabulary(path).encode(plain_texts(part))[1] for part in in_parts(texts)]))

    return count(text)


def tokenize(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (token ids) and ``decoded`` (the text they stand for)."""
    return code_texts(docs, lambda: vocabulary(path), doc_id, text)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document of the table ``documents``."""
    return with_digests(tokenize(read_table(spark, data_dir, "documents"), default_vocabulary()))
