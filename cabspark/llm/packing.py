"""Packing documents into fixed training windows with related neighbours.

Documents are tokenized and packed shard by shard. Each shard has its own
BM25 inverted index over token ids. A window starts with a seed document;
the index returns the unused documents most like it, and these fill the
window in order of score. The last one is cut where the window ends, and its
rest is the seed of the next window. So no window but the last of a task is
padded, every token lands in exactly one place, and no document is moved
between machines.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabspark.llm.words import SIGNS, WORD, Memo, byte_symbols, keep_for_tasks, read_corpus, schema_with, texts, tokenizer_file

#: BM25 constants: how soon repeats of a term stop counting, and how much length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def word_tokens(path: str) -> Memo:
    """Token ids (little-endian unsigned 32-bit) by word, for a byte-level tokenizer that drops white space."""
    tokenizer = Tokenizer.from_file(path)
    normalize, split, symbols = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize, byte_symbols()
    lowers = normalize("A") == "a"

    def encode(word: str) -> bytes:
        # Most words are letters, then perhaps punctuation: each goes to the merge model directly.
        body = word.rstrip(SIGNS)
        if body.isalpha():
            if body.isascii():
                letters = written = body.lower() if lowers else body
            else:
                letters = normalize(body)
                written = letters.encode().decode("latin-1").translate(symbols)
            if letters.isalpha():
                ids = array("I", [token.id for token in split(written)]).tobytes()
                return ids + known[word[len(body):]] if len(body) < len(word) else ids
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    known = Memo(encode)
    return known


class Shard:
    """A BM25 index over the token ids of some documents, which hands out each document once."""

    def __init__(self, documents: list[np.ndarray], query_terms: int = 24):
        sizes = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents), dtype=np.int64), sizes)
        terms = np.concatenate(documents).astype(np.int64)
        pairs, counts = np.unique(terms << 32 | owner, return_counts=True)
        self.terms, self.owners = pairs >> 32, pairs & 0xFFFFFFFF
        _, first, found = np.unique(self.terms, return_index=True, return_counts=True)
        rarity = np.log1p((len(documents) - found + 0.5) / (found + 0.5))
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * sizes[self.owners] / sizes.mean()
        self.weights = np.repeat(rarity, found) * counts * (SATURATION + 1) / (counts + SATURATION * length)
        # Each document asks with its heaviest terms that others hold too.
        shared = np.flatnonzero(np.repeat(found, found) > 1)
        order = shared[np.lexsort((-self.weights[shared], self.owners[shared]))]
        starts = np.searchsorted(self.owners[order], np.arange(len(documents) + 1))
        term_number = np.repeat(np.arange(len(found)), found)
        self.queries = [term_number[order[low:min(high, low + query_terms)]] for low, high in zip(starts, starts[1:])]
        self.first, self.last = first, first + found
        self.free = np.ones(len(documents), bool)
        self.next = 0

    def take(self, document: int) -> int:
        self.free[document] = False
        return document

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents from the most like ``seed`` on, then the rest in order; taken as they are drawn."""
        asked = self.queries[seed]
        if len(asked) and self.free.any():
            postings = np.concatenate([np.arange(self.first[t], self.last[t]) for t in asked])
            scores = np.bincount(self.owners[postings], self.weights[postings], len(self.free)) * self.free
            for document in np.argsort(-scores, kind="stable"):
                if scores[document] <= 0:
                    break
                yield self.take(int(document))
        while self.next < len(self.free):
            self.next += 1
            if self.free[self.next - 1]:
                yield self.take(self.next - 1)


def pack_shard(documents: list[np.ndarray], window: int, filled: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (document, start, length, offset) that fill windows, the first of which holds ``filled`` tokens already."""
    shard = Shard(documents)
    seed = 0
    line = chain([shard.take(0)], shard.neighbours(0))
    while (document := next(line, None)) is not None:
        start, size = 0, len(documents[document])
        while start < size:
            length = min(size - start, window - filled)
            yield document, start, length, filled
            start += length
            filled = (filled + length) % window
            if not filled:
                seed = document
        if seed == document:
            # A new window began within or after this document: fill it with this one's neighbours.
            line = shard.neighbours(document)


def pack_documents(
    docs: DataFrame, path: str, window: int = 2048, end_id: int = 1, shard_documents: int = 2000, shard_tokens: int = 1_500_000
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into windows of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``doc_tokens`` (all of them), ``sequence_id`` and
    ``offset`` of its place, and ``input_ids`` (little-endian unsigned 32-bit
    ids). Null and empty texts are their end token alone. A shard holds at
    most ``shard_documents`` documents, and no more once it has
    ``shard_tokens``. Sequence ids are the task's number, then a counter.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = keep_for_tasks(word_tokens, path)
        end = np.array([end_id], "<u4").tobytes()
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        names, held = [], []

        def packed() -> pa.RecordBatch:
            nonlocal sequence, filled
            rows = []
            for document, start, length, offset in pack_shard(held, window, filled):
                ids = held[document][start:start + length].tobytes()
                rows.append((names[document], start, length, len(held[document]), sequence, offset, ids))
                filled = (offset + length) % window
                sequence += not filled
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])]
            names.clear()
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "input_ids"])

        size = 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = b"".join([*map(known.__getitem__, WORD.findall(text.as_py())), end])
                names.append(name)
                held.append(np.frombuffer(ids, "<u4"))
                size += len(held[-1])
                if len(held) >= shard_documents or size >= shard_tokens:
                    yield packed()
                    size = 0
        if held:
            yield packed()

    rows = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(
        pack,
        schema_with(
            rows.select("doc_id"), start="bigint", length="bigint", doc_tokens="bigint", sequence_id="bigint", offset="bigint", input_ids="binary"
        ),
    )


def packed_windows(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training windows of 2048 tokens, with a checksum of its ids."""
    return pack_corpus(spark, read_corpus(spark, data_dir), data_dir, tokenizer_dir)


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into windows of 2048 tokens; the checksum stands for the ids."""
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
