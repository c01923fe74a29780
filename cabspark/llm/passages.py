"""Repeated passages across documents, exact or fuzzy, by collinear chaining.

Runs of five words are hashed, and the least hash of every sixteen in a row
becomes a seed, so any twenty words shared word for word share a seed. Every
seed, and every pair of neighbouring seeds, is joined to all earlier documents
that hold it. One in common use is joined to its first document only, so that
work grows with the number of repeats, not of their pairs. That document may
hold a phrase but not the passage around it. So where all seeds of a passage
are common, its runs of as many words as a passage needs are joined to the
first document that holds the whole run. No passage shared word for word is
missed; an edited one may be, if it shares no whole run and only common seeds.
The matches between two documents are chained in an order that rises in both,
at a cost for gaps, with a Fenwick tree that holds the best chain so far.
Chains are then aligned word by word: their ends grow across edits for as
long as enough words agree, and gaps with too few common words cut them. So
one match is enough to find all that two documents share around it. Only
stretches that are long enough in one other document count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.words import WORD, read_corpus, schema_with, texts, unused_name, with_text
from cabspark.operators.lineage import cut_lineage

#: Words in a seed, and how many runs in a row yield one seed at least.
SEED_WORDS, WINDOW = 5, 16

#: Places that a seed may have before it counts as common.
COMMON = 4

#: Words between two matches of a chain at most, and the share of common words that a stretch needs.
GAP, SIMILARITY = 64, 0.8

#: Words read on both sides of a chain at first, and how many times more whenever its passage goes on.
MARGIN, WIDER = 64, 16

#: Most words skipped at an edit while an end grows, and how far its score may fall before it stops.
SKIP, FALL = 8, 24

#: Where chains lie: the stretches of both texts to compare, the matches in them and how many each chain has.
PLACES = ["doc_id", "other_id", "start", "other_start", "size", "other_size", "x", "y", "chained"]
PLACES_SCHEMA = (
    "doc_id long, other_id long, start int, other_start int, size int, other_size int, x array<int>, y array<int>, chained array<int>"
)

#: Ways to skip words in two texts, the shortest first.
SKIPS = sorted(((i, j) for i in range(SKIP + 1) for j in range(SKIP + 1) if i + j), key=lambda s: (max(s), s[0] != s[1], sum(s)))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of a text."""
    return np.array(list(map(xxhash.xxh64_intdigest, WORD.findall(text))), np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` hashed words."""
    count = max(0, len(words) - size + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ runs >> np.uint64(32)


def least_places(runs: np.ndarray) -> np.ndarray:
    """Place of the least hash of every ``WINDOW`` in a row, or of all if there are fewer."""
    width = min(WINDOW, len(runs))
    return np.lib.stride_tricks.sliding_window_view(runs, width).argmin(1) + np.arange(len(runs) - width + 1)


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds among a text's hashed words; fewer than five words have none.

    Of neighbouring seeds with the same hash, as in a word said over and over, the first stays.
    """
    runs = run_hashes(words, SEED_WORDS)
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    places = least_places(runs)
    places = places[np.diff(places, prepend=-1) != 0]
    found = runs[places]
    fresh = np.append(True, found[1:] != found[:-1])
    return found[fresh].view(np.int64), places[fresh].astype(np.int32)


def common_runs(words: np.ndarray, common: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``size`` words, twenty or more, whose seeds are all among the ``common`` ones.

    Only seeds that the run's own words decide count, so the same words give the same answer in every text.
    """
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    runs = run_hashes(words, SEED_WORDS)
    places = least_places(runs)
    rare = np.zeros(len(runs) + 1, np.int64)
    rare[places + 1] = ~np.isin(runs[places].view(np.int64), common)
    rare = rare.cumsum()
    last = places[size - SEED_WORDS - WINDOW + 1:]
    chosen = np.flatnonzero(rare[last + 1] == rare[places[:len(last)]])
    found = run_hashes(words, size)[chosen] if len(chosen) else np.zeros(0, np.uint64)
    return found.view(np.int64), chosen.astype(np.int32)


def chain_matches(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chain matches (``x[i]``, ``y[i]``), given by rising x and falling y where x is equal, into runs that rise in both.

    A match adds one to a chain and the words between two matches cost a
    share of ``GAP`` each, so the best predecessor of a match is the best
    prefix of a Fenwick tree over y. Returns match numbers per chain; every
    match is in one chain, and none spans more than ``GAP`` words at once.
    """
    if (np.diff(y) > 0).all():
        chains = [np.arange(len(x))]  # all in order already: one chain is best
    else:
        ranks = np.searchsorted(np.unique(y), y) + 1
        size = int(ranks.max())
        tree = [(0.0, -1)] * (size + 1)
        before, score = [-1] * len(x), [1.0] * len(x)
        held: list[tuple[int, int, float]] = []
        for i, (place, rank) in enumerate(zip((x + y).tolist(), ranks.tolist())):
            cost = place / GAP
            best, at = 0.0, rank - 1
            while at:
                if tree[at][1] >= 0 and tree[at][0] - cost > best:
                    best, before[i] = tree[at][0] - cost, tree[at][1]
                at &= at - 1
            score[i] += best
            at = rank
            while at <= size:
                if tree[at][1] < 0 or tree[at][0] < score[i] + cost:
                    tree[at] = (score[i] + cost, i)
                at += at & -at
        chains, used = [], set()
        for i in sorted(range(len(x)), key=lambda i: -score[i]):
            chain = []
            while i >= 0 and i not in used:
                used.add(i)
                chain.append(i)
                i = before[i]
            if chain:
                chains.append(np.array(chain[::-1]))
    parts = []
    for chain in chains:
        wide = np.maximum(np.diff(x[chain]), np.diff(y[chain])) > GAP + SEED_WORDS
        parts += np.split(chain, np.flatnonzero(wide) + 1)
    return parts


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two word arrays."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def grow(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int, int]:
    """Extend an alignment over the starts of ``a`` and ``b``, across edits.

    A common word scores one; a skipped one costs what keeps the share of
    common words at ``SIMILARITY``. Returns the words taken of each and how
    many are common, where the score is best, and how far each was read.
    """
    cost = SIMILARITY / (1 - SIMILARITY) / 2
    i = j = same = 0
    score = best = 0.0
    taken = (0, 0, 0)
    while True:
        run = agreeing(a[i:], b[j:])
        i, j, same, score = i + run, j + run, same + run, score + run
        if score > best:
            best, taken = score, (i, j, same)
        x, y = a[i:i + SKIP + 2].tolist(), b[j:j + SKIP + 2].tolist()
        # Two words in a row must agree after an edit.
        if set(zip(x, x[1:])).isdisjoint(zip(y, y[1:])):
            return *taken, i, j
        skip = next((s for s in SKIPS if len(w := x[s[0]:s[0] + 2]) == 2 and w == y[s[1]:s[1] + 2]), None)
        if not skip or score - cost * sum(skip) < best - FALL:
            return *taken, i, j
        i, j, score = i + skip[0], j + skip[1], score - cost * sum(skip)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def align_chain(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[list[tuple[int, int, int, int, float]], tuple[int, int], tuple[int, int]]:
    """Align word arrays along a chain of matches at ``x`` in ``a`` and ``y`` in ``b``.

    Returns stretches (start and end in a, start and end in b, share of
    common words) whose share is at least ``SIMILARITY``, and how many words
    of a and b were left unread before and after them.
    """
    left, other_left, same, *read = grow(a[:x[0]][::-1], b[:y[0]][::-1])
    before = int(x[0]) - read[0], int(y[0]) - read[1]
    start, other, same = int(x[0]) - left, int(y[0]) - other_left, same + SEED_WORDS
    end, other_end = int(x[0]) + SEED_WORDS, int(y[0]) + SEED_WORDS
    found = []

    def close(end: int, other_end: int, same: int) -> None:
        share = 2 * same / (end - start + other_end - other)
        if share >= SIMILARITY:
            found.append((start, end, other, other_end, share))

    for place, other_place in zip(x[1:].tolist(), y[1:].tolist()):
        # Matches may overlap; what lies before `end` is counted already.
        inside = max(end - place, other_end - other_place, 0)
        gap, other_gap = a[end:place + inside], b[other_end:other_place + inside]
        first = agreeing(gap, other_gap)
        rest, other_rest = gap[first:], other_gap[first:]
        last = agreeing(rest[::-1], other_rest[::-1])
        middle = common_words(rest[:len(rest) - last], other_rest[:len(other_rest) - last])
        size = len(gap) + len(other_gap)
        if size and 4 * (first + middle + last) < size:
            close(end + first, other_end + first, same + first)
            start, other, same = place + inside - last, other_place + inside - last, last
        else:
            same += first + middle + last
        end, other_end = place + SEED_WORDS, other_place + SEED_WORDS
        same += SEED_WORDS - inside
    right, other_right, more, *read = grow(a[end:], b[other_end:])
    close(end + right, other_end + other_right, same + more)
    return found, before, (len(a) - end - read[0], len(b) - other_end - read[1])


def align_chains(a: np.ndarray, b: np.ndarray, chains: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    """What :func:`align_chain` returns for ``chains`` between ``a`` and ``b``, given by rising place in ``a``.

    Where words repeat over and over in ``a``, each repeat has a chain to the
    same place in ``b``. The later a repeat, the later its stretch starts and
    ends. So if two of them end alike, all between lie within the first one's
    stretch and are left out.
    """
    results = {}

    def align(i: int) -> tuple:
        if i not in results:
            results[i] = align_chain(a, b, *chains[i])
        return results[i]

    first = 0
    while first < len(chains):
        last = first
        while last + 1 < len(chains) and np.array_equal(chains[last + 1][1], chains[first][1]):
            last += 1
        spans = [(first, last)]
        while spans:
            low, high = spans.pop()
            one, other = align(low)[0], align(high)[0]
            alike = len(one) == len(other) == 1 and one[0][1] == other[0][1] and one[0][0] <= other[0][0]
            if high - low > 1 and not alike:
                middle = (low + high) // 2
                spans += [(low, middle), (middle, high)]
        first = last + 1
    return list(results.values())


def hash_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words`` (16 bits of each word's hash) of every text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t.as_py()).astype(np.uint16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.binary())], ["doc_id", "words"])

    rows = texts(docs).where("doc_id is not null")
    return rows.mapInArrow(compute, schema_with(rows.select("doc_id"), words="binary"))


def pair_seeds(found: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of pairs of neighbouring seeds: of any two pairs in a row, the one with the lesser hash."""
    keys = found[:-1] * np.int64(0x2545F4914F6CDD1D) + found[1:]
    keys = (keys ^ keys >> 31) * np.int64(0x1B873593CC9E2D51)
    least = np.minimum(keys[:-1], keys[1:])
    chosen = np.ones(len(keys), bool)
    if len(keys) > 1:
        chosen = np.append(keys[:-1] == least, False) | np.append(False, keys[1:] == least)
    return keys[chosen], places[:-1][chosen]


def place_seeds(hashed: DataFrame) -> DataFrame:
    """``doc_id``, ``seed`` and ``at`` (its place) of all seeds and pairs of seeds."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                found = [seeds(np.frombuffer(w.as_py(), np.uint16).astype(np.uint64)) for w in part.column("words")]
                both = [tuple(map(np.concatenate, zip(f, pair_seeds(*f)))) for f in found]
                owners = np.repeat(np.arange(len(part)), [len(keys) for keys, _ in both])
                keys, places = (np.concatenate([b[i] for b in both]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owners)), pa.array(keys), pa.array(places)], ["doc_id", "seed", "at"])

    return hashed.mapInArrow(place, schema_with(hashed.select("doc_id"), seed="bigint", at="int"))


def place_common_runs(repeated: DataFrame, hashed: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``seed`` (a hash) and ``at`` of all runs of ``size`` words whose seeds are all in ``repeated``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                found = [
                    common_runs(np.frombuffer(words.as_py(), np.uint16).astype(np.uint64), np.asarray(common.values), size)
                    for words, common in zip(part.column("words"), part.column("common"))
                ]
                owners = np.repeat(np.arange(len(part)), [len(keys) for keys, _ in found])
                keys, places = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owners)), pa.array(keys), pa.array(places)], ["doc_id", "seed", "at"])

    common = repeated.groupBy("doc_id").agg(F.collect_set("seed").alias("common"))
    return common.join(hashed, "doc_id").mapInArrow(place, schema_with(hashed.select("doc_id"), seed="bigint", at="int"))


def first_places(found: DataFrame) -> DataFrame:
    """``seed``, ``times``, ``other_id`` and ``other_at``: how often each repeated seed is found and where it comes first."""
    firsts = found.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("times"))
    return firsts.where("times > 1").select("seed", "times", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"))


def match_documents(hashed: DataFrame, least: int) -> DataFrame:
    """``doc_id``, ``at``, ``other_id`` and ``other_at`` of words that an earlier document holds too.

    Any ``least`` words that a document shares with earlier ones hold a match with one that has them all.
    """
    found = place_seeds(hashed).repartition("seed")  # dealt out once, for the first places and for the join with them
    repeated = cut_lineage(found.join(first_places(found), "seed"), "repeated-seeds")
    rare, common = repeated.where(F.col("times") <= COMMON), repeated.where(F.col("times") > COMMON)
    places = ["doc_id", "at", "other_id", "other_at"]
    holders = rare.select("seed", F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"))
    runs = cut_lineage(place_common_runs(common, hashed, max(least, SEED_WORDS + WINDOW - 1)), "common-runs")
    matches = [rare.select("seed", "doc_id", "at").join(holders, "seed"), common, runs.join(first_places(runs), "seed")]
    return reduce(DataFrame.unionByName, (m.select(places) for m in matches)).where("doc_id > other_id")


def order_chains(pairs: np.ndarray, at: np.ndarray, other_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of matches in which every chain is in one piece, and where each chain starts in it.

    ``pairs`` is true at the first match of every two documents; their matches
    come as :func:`chain_matches` takes them. Chains come by rising ``at``.
    """
    order = np.arange(len(at))
    apart, other_apart = np.diff(at, prepend=0), np.diff(other_at, prepend=0)
    first = pairs | (np.maximum(apart, other_apart) > GAP + SEED_WORDS)
    bounds = np.append(np.flatnonzero(pairs), len(at))
    mixed = np.unique(np.searchsorted(bounds, np.flatnonzero(~pairs & (other_apart <= 0)), "right")) - 1
    for low, high in zip(bounds[mixed].tolist(), bounds[mixed + 1].tolist()):
        chains = sorted(chain_matches(at[low:high], other_at[low:high]), key=lambda chain: chain[0])
        order[low:high] = low + np.concatenate(chains)
        first[low:high] = False
        first[low + np.cumsum([0, *map(len, chains[:-1])])] = True
    return order, np.flatnonzero(first)


def chain_documents(hashed: DataFrame, least: int) -> DataFrame:
    """Chains of matches between each document and earlier ones that may hold ``least`` of its words in a row.

    Chains that are near each other in both documents are one row, ``chained``
    tells how many matches each has. They come with the document's words around
    them and the stretch of the other document's words to compare.
    """
    matches = match_documents(hashed, least).groupBy("doc_id").agg(F.collect_set(F.struct("other_id", "at", "other_at")).alias("matches"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(low, 1024) for batch in batches for low in range(0, len(batch), 1024)):
            found = part.column("matches")
            others, at, other_at = (np.asarray(c) for c in found.flatten().flatten())
            owners = np.repeat(np.arange(len(part)), np.asarray(found.value_lengths()))
            order = np.lexsort((-other_at, at, others, owners))
            owners, others, at, other_at = owners[order], others[order], at[order], other_at[order]
            # Of matches one word apart, some and both ends are enough.
            same = (np.diff(owners) == 0) & (np.diff(others) == 0)
            next_word = same & (np.diff(at) == 1) & (np.diff(other_at) == 1)
            kept = ~(np.append(False, next_word) & np.append(next_word, False)) | (at % WINDOW == 0)
            owners, others, at, other_at = owners[kept], others[kept], at[kept], other_at[kept]
            pairs = np.append(True, (np.diff(owners) != 0) | (np.diff(others) != 0))
            order, first = order_chains(pairs, at, other_at)
            at, other_at = at[order], other_at[order]
            last = np.append(first[1:], len(at)) - 1
            near = (at[first[1:]] - at[last[:-1]] <= 2 * MARGIN) & (other_at[first[1:]] - other_at[last[:-1]] <= 2 * MARGIN)
            near &= (other_at[first[:-1]] - other_at[last[1:]] <= 2 * MARGIN) & ~pairs[first[1:]]
            rows = np.flatnonzero(np.append(True, ~near))
            start, other_start = (np.maximum(np.minimum.reduceat(c[first], rows) - MARGIN, 0) for c in (at, other_at))
            end, other_end = (np.maximum.reduceat(c[last], rows) + SEED_WORDS + MARGIN for c in (at, other_at))
            row_first = first[rows]
            matched = np.diff(np.append(row_first, len(at)))
            owner, words = owners[row_first], part.column("words").to_pylist()
            offsets = pa.array(np.append(row_first, len(at)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(owner)), pa.array(others[row_first]),
                *(pa.array(c, pa.int32()) for c in (start, other_start, end - start, other_end - other_start)),
                pa.ListArray.from_arrays(offsets, pa.array(at - np.repeat(start, matched), pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(other_at - np.repeat(other_start, matched), pa.int32())),
                pa.ListArray.from_arrays(pa.array(np.append(rows, len(first)), pa.int32()), pa.array(last - first + 1, pa.int32())),
                pa.array([words[o][2 * s:2 * e] for o, s, e in zip(owner.tolist(), start.tolist(), end.tolist())], pa.binary()),
            ], [*PLACES, "words"])

    return matches.join(hashed.select("doc_id", "words"), "doc_id").mapInArrow(chain, f"{PLACES_SCHEMA}, words binary")


def widen_chains(chains: DataFrame, hashed: DataFrame, margin: int) -> DataFrame:
    """The same chains with ``margin`` more words on both sides."""
    own = hashed.select("doc_id", F.col("words").alias("all_words"))
    moved = {f"{c}_moved": F.least(F.col(c), F.lit(margin)) for c in ("start", "other_start")}
    back, other_back = map(F.col, moved)  # columns of their own, as names in a lambda may mean the new start
    return chains.join(own, "doc_id").withColumns(moved).select(
        "doc_id", "other_id", (F.col("start") - back).alias("start"), (F.col("other_start") - other_back).alias("other_start"),
        (F.col("size") + back + margin).alias("size"), (F.col("other_size") + other_back + margin).alias("other_size"),
        F.transform("x", lambda v: v + back).alias("x"), F.transform("y", lambda v: v + other_back).alias("y"), "chained",
        F.substring("all_words", 2 * (F.col("start") - back) + 1, 2 * (F.col("size") + back + margin)).alias("words"),
    )


def align_documents(chains: DataFrame, hashed: DataFrame, least: int) -> DataFrame:
    """Aligned stretches of ``least`` words or more: ``doc_id``, ``start``, ``end`` (words), the same of the other document, ``similarity``.

    Chains whose passage goes on where their words end are aligned again with more words.
    From then on only their documents' words are read.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(low, 1024) for batch in batches for low in range(0, len(batch), 1024)):
            rows, rest = [], []
            columns = (part.column(c).to_pylist() for c in ("start", "other_start", "size", "other_size", "words", "other_words"))
            lists = (np.split(np.asarray(c.flatten()), np.cumsum(np.asarray(c.value_lengths()))[:-1]) for c in map(part.column, ("x", "y", "chained")))
            for i, (low, other_low, size, other_size, words, other_words, x, y, chained) in enumerate(zip(*columns, *lists)):
                a, b = np.frombuffer(words, np.uint16), np.frombuffer(other_words, np.uint16)
                if len(chained) == 1:
                    aligned = [align_chain(a, b, x, y)]
                else:
                    cuts = np.cumsum(chained)[:-1]
                    aligned = align_chains(a, b, list(zip(np.split(x, cuts), np.split(y, cuts))))
                # A text shorter than asked for ends there.
                open_ends = low, other_low, len(a) == size, len(b) == other_size
                if any(text and left <= SKIP + 1 for _, before, after in aligned for text, left in zip(open_ends, (*before, *after))):
                    rest.append(i)
                    continue
                for start, end, other, other_end, share in (stretch for found, *_ in aligned for stretch in found):
                    if end - start >= least:
                        rows.append((i, low + start, other_low + other, low + end, other_low + other_end, share))
            if rest:
                kept = part.select(PLACES).take(pa.array(rest))
                yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.nulls(len(rest), t) for t in kinds)], names)
            if rows:
                of, start, other, *ends = map(pa.array, zip(*rows))
                empty = [pa.nulls(len(rows), part.schema.field(c).type) for c in PLACES[4:]]
                owners = [part.column(c).take(of) for c in PLACES[:2]]
                yield pa.RecordBatch.from_arrays([*owners, start.cast("int32"), other.cast("int32"), *empty, *(e.cast(t) for e, t in zip(ends, kinds))], names)

    names = [*PLACES, "end", "other_end", "similarity"]
    kinds = [pa.int32(), pa.int32(), pa.float64()]
    schema = f"{PLACES_SCHEMA}, end int, other_end int, similarity double"
    margin, done = MARGIN, []
    while True:
        others = hashed.select(F.col("doc_id").alias("other_id"), F.col("words").alias("all_words"))
        both = chains.join(others, "other_id").select(
            *PLACES, "words", F.expr("substring(all_words, 2 * other_start + 1, 2 * other_size)").alias("other_words")
        )
        aligned = cut_lineage(both.mapInArrow(align, schema), "aligned")
        done.append(aligned.where("end is not null").select("doc_id", "start", "end", "other_id", "other_start", "other_end", "similarity"))
        rest = aligned.where("end is null").select(PLACES)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        margin *= WIDER
        going_on = cut_lineage(rest.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id")).distinct(), "going-on")
        hashed = cut_lineage(hashed.join(going_on, "doc_id", "left_semi"), "hashed")
        chains = widen_chains(rest, hashed, margin)


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of ``least`` words or more that one earlier document (by ``doc_id``) also holds.

    Returns one row per passage: ``doc_id``, ``start`` and ``end`` in the
    document's words, ``other_id`` with ``other_start`` and ``other_end``
    (the longest aligned stretch in an earlier document) and ``similarity``
    (least share of common words of its stretches). Passages that overlap, each
    long enough in an earlier document of its own, are one row. The first document with a passage
    has no row for it. Texts that are null, empty or shorter have none; rows
    without ``doc_id`` are left out.
    """
    hashed = cut_lineage(hash_documents(docs), "hashed")
    aligned = align_documents(chain_documents(hashed, least), hashed, least)
    by_place = Window.partitionBy("doc_id").orderBy("start", "end", "other_id", "other_start")
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")
    numbered = aligned.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(by_place))
    longest = F.max(F.struct(F.col("end") - F.col("start"), -F.col("other_id"), "other_start", "other_end"))
    return (
        numbered.groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), longest.alias("longest"), F.min("similarity").alias("similarity"))
        .select(
            "doc_id", "start", "end", (-F.col("longest")["col2"]).alias("other_id"),
            "longest.other_start", "longest.other_end", "similarity",
        )
    )


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the given spans of its words, each with the white space before it."""
    ends = [0, *(m.end() for m in WORD.finditer(text))]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:max(at, ends[start])])
        at = max(at, ends[end])
    return "".join([*kept, text[at:]])


def passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of fifty words or more that an earlier document holds too."""
    return repeated_passages(read_corpus(spark, data_dir))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut every passage of fifty words or more that an earlier document also holds.

    The first document with a passage keeps it. A document of which no word
    is left goes; all others stay, with their columns. If any rows share an
    id or have none, rows are told apart by a hash of id and text instead,
    which then also decides which of them is first; rows equal in both are
    cut alike.
    """
    spans, clean, row = unused_name(docs, "repeated"), unused_name(docs, "clean_text"), unused_name(docs, "row")
    named = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
    key = F.col("doc_id") if named else F.xxhash64("doc_id", "text")
    found = repeated_passages(docs.select(key.alias("doc_id"), "text")).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(spans))
    found = found.withColumnRenamed("doc_id", row)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_words(text.as_py(), [(s["start"], s["end"]) for s in where.as_py()]) if where.is_valid and text.is_valid else None
                for text, where in zip(batch.column("text"), batch.column(spans))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, clean])

    marked = docs.withColumn(row, key).join(found, row, "left").select(*[f"`{c}`" for c in docs.columns], spans)
    cleaned = marked.mapInArrow(cut, schema_with(marked, **{clean: "string"}))
    return cleaned.where(F.col(clean).isNull() | F.col(clean).rlike(r"\S")).select(with_text(docs, F.col(clean), F.col(clean).isNotNull()))
