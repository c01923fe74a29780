"""Near-duplicate detection by SimHash with a pigeonring filter.

A document's 64-bit fingerprint takes the majority vote, bit by bit, of the
hashes of its word shingles. Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Pairs are found without comparing all. The 64 bits are cut into a ring of
five segments. When two fingerprints differ in at most four bits, the ring
has a start from which every run of 1, 2, ... segments stays within its
share of the four differences (the pigeonring principle): the first segment
agrees, the first two differ in at most one bit, and so on. The first two
conditions give the keys that candidates must share; the longer runs are
checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.components import connected_components
from cabspark.llm.words import read_corpus, schema_with, texts, unused_name
from cabspark.operators.lineage import cut_lineage

#: Lower-casing of A-Z only, and the ASCII white space that separates words.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Most fingerprints of one key that are compared pair by pair.
BUCKET_LIMIT = 20_000


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text, as an unsigned number; 0 for a text without words."""
    # bytes.split() separates at the space and the controls 9 to 13, nothing else.
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = texts(docs)
    return rows.mapInArrow(compute, schema_with(rows.select("doc_id"), fingerprint="bigint"))


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring: one more than the differences allowed."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def ring_keys(distance: int) -> list[int]:
    """Bit masks of which linked fingerprints agree in at least one.

    Each holds a whole segment and half of the next: over both segments at
    most one bit differs and none in the first, so one half agrees fully.
    """
    ring = segments(distance)
    masks = []
    for i, (low, width) in enumerate(ring):
        start, size = ring[(i + 1) % len(ring)]
        whole, half = ((1 << width) - 1) << low, size // 2
        masks += [whole | ((1 << half) - 1) << start, whole | ((1 << size - half) - 1) << start + half]
    return masks


def chained(differences: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Whether runs of segments from ``start`` on keep within their shares of ``distance``."""
    ring = segments(distance)
    total = np.zeros(len(differences), np.int64)
    good = np.ones(len(differences), bool)
    for run in range(len(ring)):
        low, width = ring[(start + run) % len(ring)]
        total += np.bitwise_count(differences & np.uint64(((1 << width) - 1) << low))
        good &= total * len(ring) <= (run + 1) * distance
    return good


def forest(size: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the edges (a, b) between ``size`` rows connect, one per row at most."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    rows = np.flatnonzero(root != np.arange(size))
    return rows, root[rows]


def link_sorted(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints of equal key, in rows sorted by key; returns row numbers of both ends."""
    start = keys["ring"].astype(np.int64) // 2
    left, right, held = [], [], 0
    rows = np.arange(len(prints))
    step = 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(prints)]
        rows = rows[keys[rows] == keys[rows + step]]
        differences = prints[rows] ^ prints[rows + step]
        near = np.zeros(len(rows), bool)
        for s in range(distance + 1):
            own = start[rows] == s
            near[own] = chained(differences[own], s, distance)
        near &= np.bitwise_count(differences) <= distance
        left.append(rows[near])
        right.append(rows[near] + step)
        held += int(near.sum())
        if held > 2_000_000:
            a, b = forest(len(prints), np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
    return forest(len(prints), np.concatenate([*left, rows]), np.concatenate([*right, rows]))


def near_links(prints: DataFrame, distance: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` holds different fingerprints. Its pairs are compared among
    those that share a key, and only links that join groups come out. A key
    with more than ``bucket_limit`` fingerprints is never gathered: its
    fingerprints are linked to every value within half the distance, where
    two of them meet exactly when they are near enough. That costs the same
    for each, however many there are.
    """
    masks = ring_keys(distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("ring"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])).alias("key"),
    ).select("fingerprint", "key.*")
    crowded = cut_lineage(keyed.groupBy("ring", "bits").count().where(F.col("count") > bucket_limit).drop("count"), "crowded")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("ring", np.int32), ("bits", np.int64)])
        keys, values = np.zeros(0, kind), np.zeros(0, np.uint64)

        def linked(keys, values):
            a, b = link_sorted(keys, values, distance)
            return pa.RecordBatch.from_arrays([pa.array(values[x].view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            fresh = np.empty(len(batch), kind)
            fresh["ring"], fresh["bits"] = batch.column("ring").to_numpy(), batch.column("bits").to_numpy()
            keys = np.concatenate([keys, fresh])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            done = int(np.argmax(keys == keys[-1])) if len(keys) else 0
            if done:
                yield linked(keys[:done], values[:done])
                keys, values = keys[done:], values[done:]
        if len(keys):
            yield linked(keys, values)

    compared = (
        keyed.join(crowded, ["ring", "bits"], "left_anti").repartition("ring", "bits").sortWithinPartitions("ring", "bits")
        .mapInArrow(link, "a long, b long")
    )
    flips = [0, *(1 << i for i in range(64))]
    around = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f) for f in flips])
    ball = F.col("fingerprint")
    met = keyed.join(crowded, ["ring", "bits"], "left_semi").select("fingerprint").distinct()
    for i in range(distance // 2):
        met = met.withColumn(f"_flip{i}", F.explode(around))
        ball = ball.bitwiseXOR(F.col(f"_flip{i}"))
    if distance % 2:
        raise ValueError("distance must be even")
    return compared.unionByName(met.select(F.col("fingerprint").alias("a"), ball.alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` differing bits or fewer.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``,
    the smallest ``doc_id`` that links lead to. Null texts count as empty;
    texts without words share fingerprint 0. Rows with a repeated ``doc_id``
    each keep their row.
    """
    marked = cut_lineage(add_fingerprints(docs, shingle), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(firsts.select("fingerprint"), distance, bucket_limit))
    placed = firsts.join(groups.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "group", F.coalesce("component", "fingerprint")
    )
    lowest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    found = placed.join(lowest, "group").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by four-word shingles and four bits."""
    found = near_duplicates(read_corpus(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, rows without id last.

    Rows are told apart by id and text, so different texts that share an id,
    or have none, all stay unless they are near copies.
    """
    row = unused_name(docs, "row")
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    # Of the very type that stored rows have, so that one shuffle of the texts serves the join and the removal of repeats.
    keyed = docs.withColumn(row, key.cast(f"struct<unnamed:boolean,id:{docs.schema['doc_id'].dataType.simpleString()},text:bigint>"))
    groups = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row)).distinct()
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
