"""Ranked lexical search with bit-sliced Bloom signatures.

Every document gets a Bloom signature of its terms, and the signatures of a
block of documents are stored by bit: one slice per bit position, with one bit
per document. The slices of a term, combined, name every document that holds it
and perhaps a few more. Terms that a document repeats are entered again with
each level of repetition, so adding up slices, each weighted with what its level
can earn, gives a bound that no score exceeds. Documents whose bound stays under
the best scores found so far cannot enter the answer; all others are scored
exactly from their term counts, which are stored beside the slices.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.words import Memo, read_corpus
from cabspark.operators.lineage import cut_lineage

#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into blanks.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Least number of occurrences at each level of repetition.
LEVELS = (1, 2, 3, 5, 9)

#: Signature bits per document for each different term, and bits that a term sets.
BITS, HASHES = 16, 2

#: Documents in a block, terms of them together, and items searched at a time, about.
BLOCK_DOCUMENTS, BLOCK_TERMS, ITEMS = 256, 1 << 18, 1000

INDEX = "n_docs int, width long, doc_ids binary, lengths binary, slices binary, starts binary, terms binary, counts binary"


def term_hash(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term)


def bit_places(terms: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """Places of the signature bits that hashed terms set at a level of repetition; ``width`` is a power of two."""
    mixed = (terms ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return [(mixed >> np.uint64(32 * i) & np.uint64(width - 1)).astype(np.int64) for i in range(HASHES)]


def index_block(documents: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One index row of documents (id, length, hashed terms, their counts)."""
    ids, lengths, terms, counts = zip(*documents)
    sizes = [len(t) for t in terms]
    width = 1 << max(6, math.ceil(math.log2(BITS * max(1, *sizes))))
    owner = np.repeat(np.arange(len(ids)), sizes)
    terms, counts = np.concatenate(terms), np.concatenate(counts)
    bits = np.zeros((width, len(ids)), bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        for places in bit_places(terms[often], level, width):
            bits[places, owner[often]] = True
    slices = np.packbits(bits, axis=1, bitorder="little")
    columns = [
        np.array(ids, np.int64), np.array(lengths, np.int64), slices, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), terms, counts.astype(np.int32),
    ]
    fields = [pa.array([len(ids)], pa.int32()), pa.array([width], pa.int64()), *[pa.array([c.tobytes()], pa.binary()) for c in columns]]
    return pa.RecordBatch.from_arrays(fields, ["n_docs", "width", "doc_ids", "lengths", "slices", "starts", "terms", "counts"])


def build_signatures(docs: DataFrame) -> DataFrame:
    """Index every document of ``docs`` that holds a term: one row per block of documents with similarly many terms.

    Null ids and null or empty texts are left out. Terms are runs of letters,
    digits and characters beyond ASCII; only A-Z are lower-cased.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(term_hash)
        waiting: dict[int, list] = {}
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
                if not found:
                    continue
                counted = Counter(found)
                terms = np.fromiter(map(known.__getitem__, counted), np.uint64, len(counted))
                counts = np.fromiter(counted.values(), np.int32, len(counted))
                # Signatures of one block have one width, so documents of like size share it.
                size = len(counted).bit_length()
                waiting.setdefault(size, []).append((doc_id, len(found), terms, counts))
                held[size] += len(counted)
                if len(waiting[size]) >= BLOCK_DOCUMENTS or held[size] >= BLOCK_TERMS:
                    held[size] = 0
                    yield index_block(waiting.pop(size))
        yield from map(index_block, waiting.values())

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(build, INDEX)


def count_terms(index: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Indexed documents, their terms with repeats, and how many documents hold each of the sorted hashed ``terms``."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        found = np.zeros(len(wanted), np.int64)
        documents = length = 0
        for batch in batches:
            for n, lengths, held in zip(*(batch.column(c) for c in ("n_docs", "lengths", "terms"))):
                documents += n.as_py()
                length += int(np.frombuffer(lengths.as_buffer(), np.int64).sum())
                places, known = look_up(np.frombuffer(held.as_buffer(), np.uint64), wanted)
                found += np.bincount(places[known], minlength=len(wanted))
        fields = np.append(np.arange(len(wanted)), [-1, -2]), np.append(found, [documents, length])
        yield pa.RecordBatch.from_arrays([*map(pa.array, fields)], ["term", "n"])

    rows = index.select("n_docs", "lengths", "terms").mapInArrow(count, "term long, n long").where("n > 0")
    totals = dict(rows.groupBy("term").agg(F.sum("n")).collect())
    return totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(i, 0) for i in range(len(terms))], np.int64)


def look_up(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashed terms among the sorted ``wanted`` ones, and which of them are there."""
    places = np.searchsorted(wanted, terms)
    places[places == len(wanted)] = 0
    return places, wanted[places] == terms if len(wanted) else np.zeros(len(terms), bool)


def earnings(times: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What a term that occurs ``times`` earns per unit of weight, in whole numbers."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_part)


class Query:
    """Items to search for, as pairs of an item and one of its terms, with the weights of the terms."""

    def __init__(self, items: list[np.ndarray], documents: int, length: int, terms: np.ndarray, held_by: np.ndarray):
        self.terms, self.documents, self.length = terms, documents, length
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
        self.pairs = np.concatenate(items)
        self.starts = np.cumsum([0, *map(len, items)])
        self.weights = weights[self.pairs]

    def sums(self, earned: np.ndarray) -> np.ndarray:
        """Scores of all items (rows) by what each term (row) earns in each document (column)."""
        sums = np.empty((len(self.starts) - 1, earned.shape[1]), np.int64)
        for i, (low, high) in enumerate(zip(self.starts, self.starts[1:])):
            sums[i] = self.weights[low:high] @ earned[self.pairs[low:high]]
        return sums

    def length_part(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * self.documents // self.length

    def bounds(self, block: dict, lengths: np.ndarray) -> np.ndarray:
        """Scores that no document of a block can exceed, per item and document."""
        slices = block["slices"].reshape(block["width"], -1)
        part = self.length_part(lengths)
        earned = np.zeros((len(self.terms), len(lengths)), np.int64)
        before, here = np.int64(0), None
        for level, above in enumerate([*LEVELS[1:], None]):
            first, *more = bit_places(self.terms, level, block["width"])
            present = slices[first]
            for places in more:
                present = present & slices[places]
            # A document on this level is on all lower ones too.
            here = present if here is None else here & present
            if not here.any():
                break
            most = earnings(np.int64(above - 1), part) if above else np.full(len(part), 1_000_000)
            earned += np.unpackbits(here, axis=1, count=len(lengths), bitorder="little") * (most - before)
            before = most
        return self.sums(earned)

    def scores(self, block: dict, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents of a block, per item."""
        starts, sizes = block["starts"][chosen], np.diff(block["starts"])[chosen]
        owner = np.repeat(np.arange(len(chosen)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        places, known = look_up(block["terms"][at], self.terms)
        times = np.zeros((len(self.terms), len(chosen)), np.int64)
        times[places[known], owner[known]] = block["counts"][at][known]
        return self.sums(earnings(times, self.length_part(lengths[chosen])))


class Best:
    """The ``k`` best documents found so far for each item: highest scores, then smallest ids."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items
        #: A document must score this much to enter the list of an item.
        self.floor = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for item in np.flatnonzero((scores >= self.floor[:, None]).any(axis=1)):
            good = scores[item] >= self.floor[item]
            values, names = self.found[item]
            values, names = np.append(values, scores[item][good]), np.append(names, ids[good])
            order = np.lexsort((names, -values))[:self.k]
            self.found[item] = values[order], names[order]
            if len(order) == self.k:
                self.floor[item] = values[order[-1]]


def search_signatures(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The best documents of an index for each of a group of items (``item_id``, ``text``): ``item_id``, ``doc_id``, ``score``.

    The group is sent to every task, so its size must be bounded. Each task
    keeps the ``k`` best documents of its own blocks; only these are compared
    between tasks.
    """
    rows = items.collect()
    held = [np.array(sorted({term_hash(t) for t in row.text.encode().translate(TERM_BYTES).split()}), np.uint64) for row in rows]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]))
    documents, length, held_by = count_terms(index, terms)
    names = [row.item_id for row in rows]
    query = Query([np.searchsorted(terms, h) for h in held], documents, length, terms, held_by) if rows else None
    shared = index.sparkSession.sparkContext.broadcast(query)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, best = shared.value, Best(len(names), k)
        kinds = {"slices": np.uint8, "starts": np.int64, "terms": np.uint64, "counts": np.int32}
        for batch in batches:
            for row in range(len(batch) if names else 0):
                block = {n: np.frombuffer(batch.column(n)[row].as_buffer(), kind) for n, kind in kinds.items()}
                block["width"] = batch.column("width")[row].as_py()
                ids, lengths = (np.frombuffer(batch.column(n)[row].as_buffer(), np.int64) for n in ("doc_ids", "lengths"))
                bounds = query.bounds(block, lengths)
                # The most promising documents come first, as they raise the floor for all others.
                first = np.unique(np.argsort(-bounds, axis=1, kind="stable")[:, :k])
                best.add(query.scores(block, lengths, first), ids[first])
                bounds[:, first] = 0
                rest = np.flatnonzero((bounds >= best.floor[:, None]).any(axis=0))
                best.add(query.scores(block, lengths, rest), ids[rest])
        sizes = [len(values) for values, _ in best.found]
        columns = [np.repeat(np.array(names, np.int64), sizes), *[np.concatenate([np.zeros(0, np.int64), *c]) for c in ([n for _, n in best.found], [v for v, _ in best.found])]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank all documents of an index for every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only scores above 0 count; equal ones go by the smaller ``doc_id``. Rows of
    ``items`` that share an ``item_id`` (a whole number) are one item with the
    terms of all; rows without one are left out. Null texts have no terms, and
    items without terms, or none that a document holds, have no rows. Items are
    searched in groups of about ``ITEMS``, each of which meets the whole index.
    """
    known = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    joined = known.agg(F.array_join(F.collect_set("text"), "\n").alias("text"))
    groups = max(1, math.ceil(joined.count() / ITEMS))
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    every = reduce(DataFrame.unionByName, [search_signatures(index, joined.where(group == i), k) for i in range(groups)])
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of a corpus that match each benchmark item best, by the terms they share."""
    index = cut_lineage(build_signatures(read_corpus(spark, data_dir)), "signatures")
    return ranked_documents(index, read_corpus(spark, data_dir, "benchmark"))
