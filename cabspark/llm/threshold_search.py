"""Exact top-k search by inner product, with a uniform threshold in three phases.

Vectors are stored by component groups: each group is a list that knows only
its own part of every score. First all lists name their best entries for a
query, which are scored in full; the k-th best of them is a floor that the
answer cannot fall below. Any vector that reaches this floor must earn at least
its even share in one list, so that share is a safe cutoff for all lists: each
sends its entries from there on, and nothing else can belong to the answer.
Last, the scores of entries that some list did not send are completed from
the stored vectors. All scores are integers, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.words import read_corpus
from cabspark.operators.lineage import cut_lineage

#: Vectors in a block of a list, and queries that meet it at a time.
BLOCK, QUERIES = 16_384, 128

#: Components count as this at most, in both directions, so that no score exceeds 64 bits.
LARGEST = 1 << 25


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of the rows with an id and finite components.

    Of rows that share an id, the one with the least vector counts.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken)
    return rows.groupBy("vec_id").agg(F.min(whole).alias("v"))


def different_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """One row per different vector: ``v``, its ``ids`` smallest ids and ``entry``, the first of them.

    Equal vectors share an entry, so many copies are searched once.
    """
    order = Window.partitionBy("v").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ids)
    return few.groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("entry", F.col("ids")[0])


def in_parts(rows: DataFrame, lists: int, parts: int, name: str) -> DataFrame:
    """Rows (``entry``, ``v``, and perhaps a cutoff) as matrices: one row per list and part, the part's number as ``name``."""
    columns = [c for c in rows.columns if c != "v"]

    def pack(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("entry")
        values = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        others = [table.column(c).to_numpy().astype(np.int64).tobytes() for c in columns]
        for number, part in enumerate(np.array_split(values, lists, axis=1)):
            fields = [pa.array([number], pa.int32()), pa.array([key[0].as_py()], pa.int32()), *[pa.array([b], pa.binary()) for b in (part.tobytes(), *others)]]
            yield pa.RecordBatch.from_arrays(fields, names)

    names = ["list", name, f"{name}_v", *[f"{name}_{c}" for c in columns]]
    kinds = ", ".join([f"list int, {name} int", *[f"{n} binary" for n in names[2:]]])
    return rows.withColumn("_part", F.pmod(F.xxhash64("entry"), F.lit(parts)).cast("int")).groupBy("_part").applyInArrow(pack, kinds)


def ask_lists(blocks: DataFrame, asked: DataFrame, count: int, choose: Callable) -> DataFrame:
    """Local scores that ``choose`` picks where queries meet the blocks of every list: ``query``, ``entry``, ``list``, ``score``.

    Queries come in parts, each of which meets one block at a time.
    """
    meetings = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(blocks, ["list", "block"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                kinds = {n: np.int32 if n.endswith("_v") else np.int64 for n in row if n not in ("list", "block", "asked")}
                data = {n: np.frombuffer(row[n].as_buffer(), kind) for n, kind in kinds.items()}
                queries, entries = data["asked_entry"], data["block_entry"]
                a, b = data["asked_v"].reshape(len(queries), -1), data["block_v"].reshape(len(entries), -1)
                # Products in doubles are exact, and much faster, while all sums stay below 2**53.
                small = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53
                scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if small else a.astype(np.int64) @ b.T.astype(np.int64)
                rows, found = choose(scores, entries, data)
                columns = queries[rows], entries[found], np.full(len(rows), row["list"].as_py(), np.int32), scores[rows, found]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "entry", "list", "score"])

    return meetings.mapInArrow(meet, "query bigint, entry bigint, list int, score bigint")


def best_of_each(k: int) -> Callable:
    """Chooses the ``k`` highest scores of each query, equal ones by the smaller entry."""

    def choose(scores: np.ndarray, entries: np.ndarray, data: dict) -> tuple[np.ndarray, np.ndarray]:
        size = scores.shape[1]
        if size <= k:
            return np.repeat(np.arange(len(scores)), size), np.tile(np.arange(size), len(scores))
        floor = np.partition(scores, size - k, axis=1)[:, size - k]
        found = []
        for row, least in zip(scores, floor):
            above = np.flatnonzero(row > least)
            found.append(np.concatenate([above, np.flatnonzero(row == least)[:k - len(above)]]))
        return np.repeat(np.arange(len(scores)), k), np.concatenate(found)

    return choose


def from_cutoff(lists: int) -> Callable:
    """Chooses every score from the query's even share of its floor on; at the share itself, only entries that win the tie."""

    def choose(scores: np.ndarray, entries: np.ndarray, data: dict) -> tuple[np.ndarray, np.ndarray]:
        floor, last = data["asked_floor"][:, None], data["asked_last"][:, None]
        # An even share s satisfies lists * s >= floor, or > floor for entries that would lose a tie.
        return np.nonzero(scores >= -(-(floor + (entries[None] > last)) // lists))

    return choose


def full_scores(pairs: DataFrame, entries: DataFrame, queries: DataFrame) -> DataFrame:
    """``query``, ``entry`` and their whole inner product as ``score``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (batch.column(c).flatten().to_numpy().astype(np.int64).reshape(len(batch), -1) for c in ("v", "asked"))
                yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("entry"), pa.array((a * b).sum(1))], ["query", "entry", "score"])

    both = pairs.join(entries.select("entry", "v"), "entry").join(queries.select(F.col("entry").alias("query"), F.col("v").alias("asked")), "query")
    return both.select("query", "entry", "v", "asked").mapInArrow(multiply, "query bigint, entry bigint, score bigint")


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int = 2) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``v`` (whole numbers, see
    :func:`whole_numbers`), queries being some of the vectors. Equal scores go
    by the smaller ``vec_id``; a query does not find its own id, and finds all
    others if they are fewer than ``k``. Vectors only meet queries with as many
    components, so empty ones find nothing. Without queries there are no rows.
    """
    need = k + 1  # a query may find itself first
    entries = cut_lineage(different_vectors(vectors, need).withColumn("size", F.size("v")), "different-vectors")
    asking = cut_lineage(queries.join(entries, "v").select(F.col("vec_id").alias("query_id"), "entry", "size"), "asking")
    found = None
    # Vectors of one table nearly always have one size.
    for size, count in sorted(entries.where("size > 0").groupBy("size").count().collect()):
        of_size = entries.where(F.col("size") == size)
        asked = of_size.join(asking.select("entry").distinct(), "entry", "left_semi").select("entry", "v")
        best = _search(of_size.select("entry", "v"), asked, math.ceil(count / BLOCK), need, min(lists, size))
        found = best if found is None else found.unionByName(best)
    if found is None:
        return asking.select("query_id", F.lit(0).alias("rank"), F.col("entry").alias("vec_id"), F.col("entry").alias("score")).limit(0)
    # Entries stand for all their ids; the smallest ones are enough.
    members = found.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    answers = _top(members, "query", need, "vec_id").groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
    each = asking.join(answers.withColumnRenamed("query", "entry"), "entry").select("query_id", F.explode("found").alias("found"))
    ranked = _top(each.select("query_id", "found.*").where("vec_id != query_id"), "query_id", k, "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _top(rows: DataFrame, by: str, k: int, tie: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), tie))).where(F.col("rank") <= k)


def _search(entries: DataFrame, queries: DataFrame, blocks: int, k: int, lists: int) -> DataFrame:
    """The three phases: ``query``, ``entry`` and ``score`` of the ``k`` best entries of each query."""
    stored = cut_lineage(in_parts(entries, lists, blocks, "block"), "score-lists")
    parts = max(1, math.ceil(queries.count() / QUERIES))

    # Phase one: every list names its best, and the k-th best full score of these is the floor.
    heads = ask_lists(stored, in_parts(queries, lists, parts, "asked"), blocks, best_of_each(k))
    local = Window.partitionBy("query", "list").orderBy(F.desc("score"), "entry")
    named = heads.withColumn("rank", F.row_number().over(local)).where(F.col("rank") <= k).select("query", "entry").distinct()
    floor = _top(full_scores(named, entries, queries), "query", k, "entry").where(F.col("rank") == k)
    cutoffs = queries.join(floor.select(F.col("query").alias("entry"), F.col("score").alias("floor"), F.col("entry").alias("last")), "entry", "left")
    # With fewer entries than asked for there is no floor, and every list sends all it has.
    lowest = F.lit(-(1 << 62))
    cutoffs = cut_lineage(cutoffs.select("entry", "v", F.coalesce("floor", lowest).alias("floor"), F.coalesce("last", F.lit(0)).alias("last")), "cutoffs")

    # Phase two: every list sends what reaches the even share of the floor.
    sent = ask_lists(stored, in_parts(cutoffs, lists, parts, "asked"), blocks, from_cutoff(lists))
    partial = sent.groupBy("query", "entry").agg(F.sum("score").alias("score"), F.count("*").alias("lists"))
    partial = cut_lineage(partial, "partial-scores")

    # Phase three: complete what could still reach the floor.
    share = F.expr(f"floor div {lists}") + 1
    open_ = partial.where(F.col("lists") < lists).join(cutoffs.select(F.col("entry").alias("query"), "floor"), "query")
    possible = open_.where(F.col("score") + (lists - F.col("lists")) * share >= F.col("floor")).select("query", "entry")
    complete = partial.where(F.col("lists") == lists).select("query", "entry", "score")
    return _top(complete.unionByName(full_scores(possible, entries, queries)), "query", k, "entry").select("query", "entry", "score")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, exact in whole numbers."""
    vectors = cut_lineage(whole_numbers(read_corpus(spark, data_dir, "embeddings")), "whole-vectors")
    return top_scores(vectors, vectors.where("vec_id % 100 = 0"))
