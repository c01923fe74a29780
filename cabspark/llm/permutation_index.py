"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots. Each vector is represented by the order in
which the pivots are near to it: near vectors see them in nearly the same
order. The index stores, for each pivot, an inverted file with the place
that it takes in every vector's order. A query walks the files and adds up
how far places differ (the footrule distance of the orders); the vectors
with the least sums are then ranked by their true inner product.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.words import read_corpus
from cabspark.operators.lineage import cut_lineage

#: Vectors in a block of the index, and queries that search it at a time.
BLOCK, QUERIES = 16_384, 1024


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have both, with finite components that are not all zero."""
    broken = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & ~broken & F.exists("embedding", lambda v: v != 0)
    )


def choose_pivots(vectors: DataFrame, pivots: int = 128) -> np.ndarray:
    """Up to ``pivots`` different vectors (at most 255), from a sample of four times as many rows by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * pivots).collect()
    if not rows:
        return np.zeros((0, 0))
    size = Counter(len(r.embedding) for r in rows).most_common(1)
    found = {tuple(r.embedding): None for r in rows if len(r.embedding) == size[0][0]}
    return np.array(list(found)[:pivots], np.float64)


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot (row) its place in the order of each vector (column), nearest first."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.uint8)[None], 1)
    return np.ascontiguousarray(places.T)


def build_index(vectors: DataFrame, pivots: np.ndarray, blocks: int) -> DataFrame:
    """Index every usable vector: one row per block, with its different vectors, their ids and its inverted files."""

    def build(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(rows))
        ids = table.column("vec_id").to_numpy()
        values = np.array(table.column("embedding").to_pylist(), np.float32)
        order = np.argsort(ids, kind="stable")
        different, owner = np.unique(values[order], axis=0, return_inverse=True)
        # Equal vectors share an entry, so a common vector cannot crowd others out of a search.
        owner = owner.reshape(-1)
        grouped = np.argsort(owner, kind="stable")
        columns = [
            different.tobytes(), ids[order][grouped].astype(np.int64).tobytes(),
            np.searchsorted(owner[grouped], np.arange(len(different) + 1)).astype(np.int64).tobytes(),
            pivot_places(different.astype(np.float64), pivots).tobytes(),
        ]
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), *[pa.array([c], pa.binary()) for c in columns]], names)

    names = ["block", "vectors", "ids", "starts", "files"]
    return (
        vectors.where(F.size("embedding") == pivots.shape[1]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy("block").applyInArrow(build, "block int, vectors binary, ids binary, starts binary, files binary")
    )


def search_block(
    query: np.ndarray, own: int, places: np.ndarray, block: tuple[np.ndarray, ...], k: int, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids of a block for one query, and their inner products."""
    vectors, ids, starts, files = block
    count = len(vectors)
    apart = np.zeros(count, np.uint16)
    for place, file in zip(places, files):
        apart += np.maximum(file, place) - np.minimum(file, place)
    candidates = min(count, max(10 * k, math.ceil(share * count)))
    nearest = np.argpartition(apart, candidates - 1)[:candidates]
    scores = (vectors[nearest].astype(np.float64) * query).sum(1)
    best = np.lexsort((ids[starts[nearest]], -scores))[:k + 1]
    # An entry's ids are sorted, so its first k + 1 are all that can rank.
    members = [ids[starts[e]:min(starts[e + 1], starts[e] + k + 1)] for e in nearest[best]]
    found, score = np.concatenate(members), np.repeat(scores[best], list(map(len, members)))
    keep = found != own
    found, score = found[keep], score[keep]
    order = np.lexsort((found, -score))[:k]
    return found[order], score[order]


def search_index(index: DataFrame, queries: DataFrame, pivots: np.ndarray, blocks: int, k: int = 20, share: float = 0.1) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    In every block, the tenth (``share``) with the least footrule distance is
    ranked by inner product in double precision. Ties go to the smaller
    ``vec_id``; a query does not find its own id. Queries meet the index in
    groups, one block at a time.
    """
    groups = queries.where(F.size("embedding") == pivots.shape[1]).groupBy(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks * BLOCK // (20 * QUERIES)))).alias("part")
    ).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    meetings = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(index, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = {n: batch.column(n)[row] for n in batch.schema.names}
                asked = data["queries"].as_py()
                vectors = np.array([q["embedding"] for q in asked], np.float64)
                kinds = {"vectors": np.float32, "ids": np.int64, "starts": np.int64, "files": np.uint8}
                entries, ids, starts, files = (np.frombuffer(data[n].as_buffer(), t) for n, t in kinds.items())
                block = entries.reshape(-1, vectors.shape[1]), ids, starts, files.reshape(len(pivots), -1)
                places = pivot_places(vectors, pivots)
                found = [search_block(v, q["vec_id"], places[:, i], block, k, share) for i, (q, v) in enumerate(zip(asked, vectors))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q["vec_id"] for q in asked], [len(f) for f, _ in found]), pa.int64()),
                        pa.array(np.concatenate([f for f, _ in found]), pa.int64()),
                        pa.array(np.concatenate([s for _, s in found]), pa.float64()),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = meetings.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding, searched among all others; no rows without usable vectors."""
    vectors = usable(read_corpus(spark, data_dir, "embeddings"))
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = math.ceil(vectors.count() / BLOCK)
    index = cut_lineage(build_index(vectors, pivots, blocks), "permutations")
    return search_index(index, vectors.where("vec_id % 20 = 0"), pivots, blocks)
