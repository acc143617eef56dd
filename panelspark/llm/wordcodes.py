"""Encoding whole texts word by word, where each worker remembers the words it has met.

An encoder splits texts into words that are encoded independently of each other. ``WordCodes``
keeps their token ids within a bound of memory; ``code_texts`` runs an encoder over a table of
documents in parts of bounded size, so that neither many nor long texts pile up in a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

BYTES_AT_ONCE = 2_000_000
REMEMBERED_BYTES = 60_000_000
WORD_BYTES = 200  # what a remembered word takes besides its characters and tokens


class WordCodes:
    """Token ids of the words met so far; ``learn`` encodes new words.

    ``learn`` takes different words and returns their ids one after the other, and the number of
    ids of each word. ``fixed`` holds words with a single id that is given.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], fixed: dict[str, int]) -> None:
        self.learn = learn
        self.fixed = fixed
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words; the ids of word ``i`` lie in ``ids`` from ``starts[i]`` on."""
        self.known = dict(zip(self.fixed, range(len(self.fixed)), strict=True))
        self.ids = np.array(list(self.fixed.values()), dtype=np.int32)
        self.starts, self.sizes = np.arange(len(self.fixed)), np.ones(len(self.fixed), dtype=np.int64)
        self.held = 0

    def add(self, new: list[str]) -> None:
        """Encode and remember words not met before."""
        ids, sizes = self.learn(new)
        first = len(self.starts)
        self.known.update(zip(new, range(first, first + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.held += WORD_BYTES * len(new) + sum(map(len, new)) + 4 * len(ids)

    def encode(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of words: all ids one after the other, and the number of ids of each text."""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self.add(list(new))
        n_words = np.fromiter(map(len, split), np.int64, len(split))
        every_word = chain.from_iterable(split)
        index = np.fromiter(map(self.known.__getitem__, every_word), np.int64, int(n_words.sum()))
        sizes = self.sizes[index]
        ends = np.cumsum(sizes)
        source = np.repeat(self.starts[index] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))
        word_ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_words)])]
        return self.ids[source], np.diff(word_ends)


class Encoder(Protocol):
    """What ``code_texts`` needs of a vocabulary."""

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and the number of tokens of each text."""

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The text that each list of token ids stands for."""


def in_parts(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """Consecutive slices of the texts of bounded total size; a longer text makes up its own.

    There is always at least one slice.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    begin = 0
    if not len(texts):
        yield texts
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(begin, end - begin)
        begin = end


def plain_texts(texts: pa.Array) -> list[str]:
    """The texts as Python strings, empty for NULL."""
    return pc.fill_null(texts, "").to_pylist()


def code_texts(docs: DataFrame, load: Callable[[], Encoder], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (token ids) and ``decoded`` (the text they stand for).

    ``load`` runs in the workers and gives the encoder, the same one each time it is called there.
    """
    chosen = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = StructType([chosen.schema["doc_id"]]).add("ids", ArrayType(IntegerType())).add("decoded", StringType())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load()
        for batch in batches:
            done = 0
            for part in in_parts(batch.column("text")):
                ids, sizes = encoder.encode(plain_texts(part))
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                keys = batch.column("doc_id").slice(done, len(part))
                yield pa.RecordBatch.from_arrays([keys, tokens, encoder.decode(tokens)], ["doc_id", "ids", "decoded"])
                done += len(part)

    return chosen.mapInArrow(code, schema)


def with_digests(tokenized: DataFrame, separator: str = " ") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of the written ids and of the decoded text."""
    written = F.array_join(F.col("ids").cast("array<string>"), separator)
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
