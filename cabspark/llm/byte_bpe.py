"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Encoding merges, again and again, the adjacent pair of lowest merge rank, the
leftmost first. The queue finds that pair without a scan: one bucket per
rank lists the positions where a pair of that rank starts, and a bitmap in
two levels marks the buckets in use, so the lowest rank is two find-first-set
steps away. The pieces form a linked list; a bucket entry whose pair has
changed since is stale and skipped. Each merge costs the same however long
the text between two cuts is.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.words import SPACED_PART, Memo, read_corpus, schema_with, texts, tokenizer_file

#: Where a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankQueue:
    """Positions by rank, lowest rank first, then leftmost."""

    __slots__ = ("groups", "ranks", "buckets")

    def __init__(self) -> None:
        self.groups = 0  # bit g: some rank from 256 g to 256 g + 255 has a bucket
        self.ranks: dict[int, int] = {}  # for each group, its ranks in use
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            group = rank >> 8
            self.buckets[rank] = [position]
            self.ranks[group] = self.ranks.get(group, 0) | 1 << (rank & 255)
            self.groups |= 1 << group
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        group = (self.groups & -self.groups).bit_length() - 1
        ranks = self.ranks[group]
        rank = group << 8 | (ranks & -ranks).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.ranks[group] = ranks = ranks & (ranks - 1)
            if not ranks:
                self.groups &= self.groups - 1
        return rank, position


class ByteEncoder:
    """Encodes and decodes by the ranks of a .tiktoken file; a token's rank is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Memo(self._encode_word)

    def encode(self, text: str) -> bytes:
        """The token ids of a text, as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, SPACED_PART.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_word(self, word: str) -> bytes:
        if word[word[:1] == " ":].isalpha():
            return array("I", self.merge(word.encode())).tobytes()  # letters are never cut
        return array("I", [i for piece in self.split(word) for i in self.merge(piece.encode())]).tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of the bytes between two cuts."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        # The part that starts at i ends where the next one starts; before[i] is where the previous starts.
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        queue = RankQueue()
        push, rank_of = queue.push, ranks.get
        for i in range(size - 1):
            rank = rank_of(piece[i:i + 2])
            if rank is not None:
                push(rank, i)
        while queue.groups:
            rank, i = queue.pop()
            middle = after[i]
            if middle >= size or rank_of(piece[i:after[middle]]) != rank:
                continue  # stale: a part was merged away or has grown
            end = after[middle]
            after[i] = end
            after[middle] = size + 1  # no part starts here any more
            if end < size:
                before[end] = i
                grown = rank_of(piece[i:after[end]])
                if grown is not None:
                    push(grown, i)
            if i:
                grown = rank_of(piece[before[i]:end])
                if grown is not None:
                    push(grown, before[i])
        found, i = [], 0
        while i < size:
            found.append(ranks[piece[i:after[i]]])
            i = after[i]
        return found


@lru_cache(2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a rank file, kept with its word memo for a worker's further tasks."""
    return ByteEncoder(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: token ids as little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids. Strings that look like special tokens are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    rows = texts(docs)
    return rows.mapInArrow(encode, schema_with(rows.select("doc_id"), ids="binary"))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of :func:`encode_texts` with ``decoded``, the UTF-8 bytes that their ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        for batch in batches:
            decoded = pa.array([encoder.decode(ids.as_py()) for ids in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema_with(encoded, decoded="binary"))


def encoding_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of what they decode to.

    Equal digests of text and decoded bytes prove the encoding lossless.
    """
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    both = decode_ids(encode_texts(read_corpus(spark, data_dir), path), path)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
