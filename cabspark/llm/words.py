"""Splitting texts into words, and remembering what was worked out per word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabspark.sources.feeds import feed_path

#: Unicode white space, as tokenizers define ``\s`` (Python's own ``\s`` adds four control characters).
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Punctuation that tokenizers never join to a letter or digit: not the
#: apostrophe (of contractions), nor signs that combine with marks after them.
SIGNS = "!\"#$%&()*+,-./:;?@[\\]^_`{|}~"

#: A word alone.
WORD = re.compile(f"[^{WHITE_SPACE}]+")

#: Parts of a text that byte-level tokenizers encode independently, with the
#: white space before them: letters and digits, punctuation next to them, or
#: else a whole word. Their patterns always cut in front of white space that
#: follows a word. Cutting words finely leaves fewer different parts to encode.
SPACED_PART = re.compile(
    rf"[{WHITE_SPACE}]*(?:[^\W_]+(?=[{re.escape(SIGNS)}{WHITE_SPACE}]|\Z)"
    rf"|[{re.escape(SIGNS)}]+(?=[^\W_]|[{WHITE_SPACE}]|\Z)|[^{WHITE_SPACE}]+)|[{WHITE_SPACE}]+"
)


class Memo(dict):
    """Results of ``compute`` for the first ``limit`` different words of up to ``LONGEST`` characters.

    Frequent words come early in any stretch of text, so a full memo still
    answers most lookups; further and longer words are computed each time,
    which keeps a worker's memory bounded.
    """

    LONGEST = 100

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) < self.limit and (isinstance(word, int) or len(word) <= self.LONGEST):
            self[word] = value
        return value


_kept: dict = {}


def keep_for_tasks(build: Callable, *key):
    """``build(*key)``, kept for a worker's further tasks until they ask for something else.

    Workers serve one job after another; what they remember of earlier ones is let go.
    """
    if (build, key) not in _kept:
        _kept.clear()
        _kept[build, key] = build(*key)
    return _kept[build, key]


def byte_symbols() -> dict[int, str]:
    """How byte-level tokenizers write each byte: printable ones as themselves, the others as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read corpus table ``name`` of a data folder."""
    return spark.read.parquet(feed_path(data_dir, name))


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, null texts as empty ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def schema_with(rows: DataFrame, **fields: str) -> StructType:
    """The schema of ``rows`` with more fields, given as name=SQL type."""
    more = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    return StructType([*rows.schema.fields, *more.fields])


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``rows`` is called so (in any case)."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text: Column, changed: Column) -> list[Column]:
    """The columns of ``docs`` with ``text`` where ``changed``, and ``n_chars`` (if there) to match."""
    new = {"text": text, "n_chars": F.length(text)}
    return [
        F.when(changed, new[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name) if f.name in new else F.col(f"`{f.name}`")
        for f in docs.schema.fields
    ]
