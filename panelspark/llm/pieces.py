"""Encoding and decoding of whole texts with a byte-pair vocabulary in the ``sentencepiece`` format.

Merges run in rounds over flat numpy arrays that hold the symbols of many words. Each round finds
the lowest rank of a pair within every word, merges the leftmost pairs of that rank in all words at
once, and closes the gaps; a word leaves when none of its pairs can merge. Two characters that
stand side by side in no piece of the vocabulary never end up in one token, so long words are cut
there first.

The vocabulary's own normalizer is applied by the ``sentencepiece`` library; merging and decoding
are done here. Supported are byte-pair vocabularies with a piece for every byte, none out of use,
and no piece that goes on beyond a line break or into the next word.

Defined results: NULL and empty texts have no tokens and decode to an empty text; tokens written
out in a text, such as ``<s>``, are ordinary characters; texts of any length are encoded whole;
repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.text import read_table
from panelspark.llm.wordcodes import WordCodes, code_texts, with_digests

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space within pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
NO_RANK = np.iinfo(np.int32).max


def default_vocabulary() -> str:
    """Path of the default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class PairTable:
    """The pairs of pieces that merge, with rank and result; its last row stands for no pair."""

    def __init__(self, pieces: dict[str, int], scores: list[float]) -> None:
        self.base = len(scores)
        levels = {score: rank for rank, score in enumerate(sorted({scores[i] for i in pieces.values()}, reverse=True))}
        rows = []
        for piece, result in pieces.items():
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    rows.append((left * self.base + right, levels[scores[result]], result))
        self.keys, self.rank, self.result = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T.copy()
        # A merge is hasty if its result can merge again before other pairs of the same rank.
        soonest = np.full(self.base, NO_RANK)
        np.minimum.at(soonest, self.keys // self.base, self.rank)
        np.minimum.at(soonest, self.keys % self.base, self.rank)
        self.hasty = np.append(soonest[self.result] <= self.rank, False)
        self.rank = np.append(self.rank, NO_RANK).astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of each pair."""
        wanted = left * self.base + right
        at = np.searchsorted(self.keys, wanted)
        at[self.keys[np.minimum(at, len(self.keys) - 1)] != wanted] = len(self.keys)
        return at


def leftmost(hits: np.ndarray, word: np.ndarray, hasty: np.ndarray) -> np.ndarray:
    """Those of the places ``hits`` that merge in this round.

    Of pairs that overlap, the first, third and so on merge. Words with a hasty merge do one only.
    """
    order = np.arange(len(hits))
    opens = np.ones(len(hits), dtype=bool)
    opens[1:] = hits[1:] != hits[:-1] + 1
    chosen = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
    hits, word, hasty = hits[chosen], word[chosen], hasty[chosen]
    if hasty.any():
        first = np.ones(len(hits), dtype=bool)
        first[1:] = word[1:] != word[:-1]
        hits = hits[first | ~np.isin(word, word[hasty])]
    return hits


def merge_rounds(symbols: np.ndarray, opens: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to words that lie one after the other in ``symbols``.

    ``opens`` marks the first symbol of each word. Returns the symbols, where each merged one
    stands at the place of its first character, and which places are left.
    """
    result, left = symbols.copy(), np.ones(len(symbols), dtype=bool)
    places = np.arange(len(symbols))
    closes = np.append(opens[1:], True)
    pairs = np.full(len(symbols), len(table.keys))
    inner = np.flatnonzero(~closes)
    pairs[inner] = table.find(symbols[inner], symbols[inner + 1])
    while len(symbols):
        ranks = table.rank[pairs]
        starts = np.flatnonzero(opens)
        least = np.minimum.reduceat(ranks, starts)
        word = np.cumsum(opens) - 1
        going = least[word] < NO_RANK
        if not going.all():
            result[places[~going]] = symbols[~going]
            symbols, opens, closes, places = symbols[going], opens[going], closes[going], places[going]
            pairs, ranks, word = pairs[going], ranks[going], word[going]
        hits = np.flatnonzero(ranks == least[word])
        hits = leftmost(hits, word[hits], table.hasty[pairs[hits]])
        symbols[hits] = table.result[pairs[hits]]
        closes[hits] = closes[hits + 1]
        left[places[hits + 1]] = False
        stay = np.ones(len(symbols), dtype=bool)
        stay[hits + 1] = False
        symbols, opens, closes, places, pairs = (x[stay] for x in (symbols, opens, closes, places, pairs))
        merged = hits - np.arange(len(hits))  # each merge before has closed one gap
        before = merged[~opens[merged]] - 1
        pairs[merged] = len(table.keys)
        changed = np.concatenate([merged[~closes[merged]], before])
        pairs[changed] = table.find(symbols[changed], symbols[changed + 1])
    return result, left


class PieceVocabulary:
    """A vocabulary file, ready to encode and decode batches of texts."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(len(model))
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in every if i not in special}
        whole_words = all(WORDS.fullmatch(piece) for piece in pieces)
        if not whole_words or "\n" in pieces or sum(map(model.is_byte, every)) != 256 or any(map(model.is_unused, every)):
            raise ValueError(f"{path}: this kind of vocabulary is not supported")
        self.normalize = model.normalize
        self.table = PairTable(pieces, [model.get_score(i) for i in every])
        self.char_ids = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        touching = {(a, b) for piece in pieces for a, b in zip(piece, piece[1:], strict=False)}
        self.touching = np.array(sorted(ord(a) << 32 | ord(b) for a, b in touching), dtype=np.int64)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        said = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for value, i in enumerate(self.byte_ids):
            said[i] = bytes([value])
        self.said = pa.array(said, pa.large_binary())
        self.words = WordCodes(self.learn, {})

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, and the number of ids of each."""
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        opens = np.ones(len(chars), dtype=bool)
        opens[1:] = ~np.isin(chars[:-1] << 32 | chars[1:], self.touching)
        opens[ends[:-1]] = True
        symbols, left = merge_rounds(self.char_ids[chars], opens, self.table)
        # A character that is no piece is written as its bytes.
        n_bytes = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
        sizes = np.where(left, np.where(symbols < 0, n_bytes, 1), 0)
        ids = np.repeat(symbols, sizes)
        within = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(np.cumsum(n_bytes) - n_bytes, sizes) + within
        written = np.frombuffer(text.encode(), np.uint8)
        ids = np.where(ids < 0, self.byte_ids[written[at]], ids)
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)[ends - 1]]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and the number of tokens of each text."""
        return self.words.encode([WORDS.findall(self.normalize(text)) for text in texts])

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts that were encoded as these ids, as normalized, without the space put in front."""
        parts = pa.LargeListArray.from_arrays(tokens.offsets.cast(pa.int64()), self.said.take(tokens.values))
        texts = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())
        return pc.replace_substring_regex(texts, "^ ", "").cast(pa.string())


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of a file, loaded once per worker."""
    return PieceVocabulary(path)


def tokenize(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (token ids) and ``decoded`` (the text they stand for)."""
    return code_texts(docs, lambda: vocabulary(path), doc_id, text)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document of the table ``documents``."""
    return with_digests(tokenize(read_table(spark, data_dir, "documents"), default_vocabulary()), ",")
