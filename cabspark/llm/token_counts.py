"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encoding has a useful property: the tokens of a prefix followed by
one more token are the encoding of the longer prefix exactly when the last
two tokens stay apart if encoded alone. So the encoding of every prefix of a
word follows from those of its shorter prefixes, and one pass yields the
token count at each. The counts are stored as steps, one signed byte per
character, whose running sum is the count. Truncation and budget questions
are then sums over the steps; nothing is encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabspark.llm.words import SIGNS, SPACED_PART, WHITE_SPACE, Memo, byte_symbols, keep_for_tasks, read_corpus, schema_with, texts, tokenizer_file

#: Every white space character, as tokenizers see it.
SPACES = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE_SPACE}]", c))

#: Contractions that are one piece only when complete; until then the apostrophe stands alone.
CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Token counts at all prefixes, for a byte-level BPE tokenizer file.

    Special tokens in a text count as one token each, as the tokenizer
    treats them by default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        if max(map(len, self.vocabulary)) > 128:
            raise ValueError("steps are signed bytes, so tokens may hold 128 bytes at most")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
        self.follows = Memo(self._follows)
        self.symbols = byte_symbols()
        self.pieces = Memo(self._piece_steps)
        self.words = Memo(self._word_steps)

    def steps(self, text: str) -> bytes:
        """One signed byte per character: how much it changes the count of the prefix that it ends."""
        parts = self.special.split(text) if self.special else [text]
        found = [b"".join(map(self.words.__getitem__, SPACED_PART.findall(parts[0])))]
        for before, special, after in zip(parts[::2], parts[1::2], parts[2::2]):
            # Until it is complete, a special token is ordinary text that goes on from the last word.
            last = (SPACED_PART.findall(before) or [""])[-1]
            grown = b"".join(map(self.words.__getitem__, SPACED_PART.findall(last + special[:-1])))
            inside = grown[len(last):]
            change = _total(grown) - _total(self.words[last]) if last else _total(grown)
            # The last word's own steps hold; joining may change its count at the first character after it.
            found += [inside, np.int8(1 - change).tobytes(), *map(self.words.__getitem__, SPACED_PART.findall(after))]
        return b"".join(found)

    def _word_steps(self, word: str) -> bytes:
        text = word.lstrip(SPACES)
        blank = word[:len(word) - len(text)]
        if not text:
            return self.pieces[blank]
        if blank not in ("", " "):
            # White space is one piece until a word follows; then its last character starts anew.
            before, rest = self.pieces[blank], self._joined(blank[-1] + text)
            change = _total(self.pieces[blank[:-1]]) + _total(rest[:2]) - _total(before)
            return before + np.int8(change).tobytes() + rest[2:]
        body = word.rstrip(SIGNS)
        if body[body[:1] == " ":].isalpha():
            # The usual case: letters, then perhaps punctuation.
            return self.pieces[body] + self.pieces[word[len(body):]] if len(body) < len(word) else self.pieces[body]
        return self._joined(word)

    def _joined(self, word: str) -> bytes:
        """Steps of a text's pieces one after the other; their sum is its token count."""
        return b"".join(self.pieces[word[low:high]] for _, (low, high) in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def _piece_steps(self, piece: str) -> bytes:
        """Steps of all prefixes of one piece, by dynamic programming over its bytes."""
        symbols = piece.encode().decode("latin-1").translate(self.symbols)
        number, follows = self.vocabulary.get, self.follows
        counts, last = [0], [0]
        for end in range(1, len(symbols) + 1):
            # Exactly one token fits; it is short more often than not.
            for start in range(end - 1, -1, -1):
                token = number(symbols[start:end])
                if token is not None and follows[last[start] << 32 | token]:
                    counts.append(counts[start] + 1)
                    last.append(token + 1)
                    break
        if piece in CONTRACTIONS:
            counts[2] = counts[1] + _total(self.pieces[piece[1]])
        if len(symbols) > len(piece):
            # Keep the counts at the ends of characters.
            counts = [0, *(counts[end] for end in accumulate(len(c.encode()) for c in piece))]
        return _steps(counts)

    def _follows(self, pair: int) -> bool:
        """Whether two tokens stay as they are when encoded together.

        The pair is one number: the first token's plus one, or 0 for none, then 32 bits for the second.
        """
        both = [n for n in ((pair >> 32) - 1, pair & 0xFFFFFFFF) if n >= 0]
        return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.tokenizer.id_to_token, both)))] == both


def _steps(counts: list[int]) -> bytes:
    return bytes([(after - before) & 255 for before, after in zip(counts, counts[1:])])


def _total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def add_prefix_steps(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_steps`` (see the module) of every whole text.

    Null and empty texts have no steps and no tokens.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = keep_for_tasks(PrefixCounter, path)
        for batch in batches:
            steps = [counter.steps(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.binary_length(batch.column("text")).cast(pa.int64()),
                    pa.array(map(_total, steps), pa.int64()),
                    pa.array(steps, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "prefix_steps"],
            )

    rows = texts(docs)
    return rows.mapInArrow(compute, schema_with(rows.select("doc_id"), n_bytes="bigint", n_tokens="bigint", prefix_steps="binary"))


def tokens_within(steps: Column, n_chars: Column) -> Column:
    """Tokens of the first ``n_chars`` characters of a text, from its prefix steps."""

    @F.pandas_udf("long")
    def count(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series([_total(s[:max(0, n)]) for s, n in zip(steps, n_chars)], dtype="int64")

    return count(steps, n_chars)


def chars_within(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix of a text with at most ``budget`` tokens, from its prefix steps."""

    @F.pandas_udf("long")
    def cut(steps: pd.Series, budget: pd.Series) -> pd.Series:
        fits = [np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= n) for s, n in zip(steps, budget)]
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fits], dtype="int64")

    return cut(steps, budget)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = texts(read_corpus(spark, data_dir))
    counted = add_prefix_steps(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
