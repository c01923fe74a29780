"""Grouping spelling variants of words by permuterm rotations.

A word is marked with a terminator at its end and turned round to start at
every place, so any part of it can stand at the end of a rotation. Skipping the
last character of a rotation leaves the rest of the word, in an order that shows
where the character was. Two words that differ in that character leave the same
rest, and so does a word without it. In the sorted rotations such words lie side
by side: a replaced, inserted or deleted character is found by a scan over runs
of equal prefixes, and no two words are compared for nothing.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.simhash import LOWER
from cabspark.llm.words import read_corpus
from cabspark.operators.lineage import cut_lineage

#: Letters of Western European languages.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

#: Marks the end of a word; no word holds it.
END = "\x00"

#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, slips: int = 97) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A-Z are lower-cased.

    One in ``slips`` (document, word) pairs, by a checksum, loses one of its
    letters, as a stand-in for typing errors; 0 leaves all words as they are.
    Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = Counter(LETTERS.findall(text.as_buffer().to_pybytes().translate(LOWER).decode()))
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, times in found.items():
                    if slips and (slip := zlib.crc32(word.encode(), start)) % slips == 0:
                        at = slip % len(word)
                        word = word[:at] + word[at + 1:]
                    held[word] += times
                if len(held) >= HELD_WORDS:
                    yield passed_on()
        if held:
            yield passed_on()

    rows = docs.where("text is not null").select("doc_id", "text")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sorted_rotations(words: DataFrame) -> DataFrame:
    """All rotations of ``words`` (``word``, ``n``), sorted within their partitions, equal ones in one partition.

    Each comes whole and without its last character: ``rotation``, ``whole``,
    ``word``, ``n``, and ``first``. Leaving out any of several equal characters
    in a row gives the same shorter word, so only the first of them counts when
    words are compared with shorter ones.
    """

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(batch.column(c).to_pylist() for c in ("word", "n"))):
                rows += [(word[i:] + END + word[:i], True, True, word, n) for i in range(len(word) + 1)]
                rows += [(word[i + 1:] + END + word[:i], False, not i or word[i - 1] != word[i], word, n) for i in range(len(word))]
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["rotation", "whole", "first", "word", "n"])

    turned = words.select("word", "n").mapInArrow(turn, "rotation string, whole boolean, first boolean, word string, n long")
    return turned.repartition("rotation").sortWithinPartitions("rotation")


def spelling_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` that differ by one inserted, deleted or replaced character: ``word``, ``near`` and its ``near_n``.

    Every pair comes in both directions, once each. A run of equal rotations
    holds no more words than there are letters, however many words there are.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, members, current = [], [], None

        def pairs() -> None:
            for whole, first, word, n in members:
                found.extend((word, near, near_n) for other, start, near, near_n in members if near != word and (not (whole or other) or first and start))

        for batch in batches:
            for rotation, *member in zip(*(batch.column(c).to_pylist() for c in ("rotation", "whole", "first", "word", "n"))):
                if rotation != current:
                    if len(members) > 1:
                        pairs()
                    members, current = [], rotation
                members.append(member)
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["word", "near", "near_n"])
                found.clear()
        if len(members) > 1:
            pairs()
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], ["word", "near", "near_n"])

    return sorted_rotations(words).mapInArrow(scan, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from each ``word`` by way of ``form``.

    Every round doubles the steps taken, so few rounds are needed. Forms must
    not lead in circles.
    """
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken = cut_lineage(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        if taken.where("further is not null").isEmpty():
            return taken.select("word", "root")
        steps = taken.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Trace the variants of ``words`` (``word``, ``n``; each word once) to the spelling they stand for.

    A word's ``form`` is its most frequent neighbour (of equal ones the first in
    code-point order), if that is at least ``times`` (2 or more) as frequent as
    the word; ``root`` is where the forms lead, the word itself if it has none.
    ``n_near`` counts the neighbours and ``form_n`` is the form's frequency.
    """
    near = spelling_neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = F.when(-F.col("best")["col1"] >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best")["col1"]).alias("form_n")))
    known = cut_lineage(words.join(near, "word", "left").withColumn("best", best).select("word", "n", "n_near", "best.*"), "spellings")
    roots = follow_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of a corpus with at least five letters and three occurrences, and the spelling that each stands for."""
    words = count_words(read_corpus(spark, data_dir)).where("n >= 3 and length(word) >= 5")
    return spelling_variants(cut_lineage(words, "word-counts"))
