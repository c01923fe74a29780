"""The trip network: grid cells are vertices, trips are directed edges.

Trips are first collapsed to weighted edges ``(src, dst, trips)``; every
algorithm iterates over that edge table, whose size follows the number of
distinct routes, not the number of trips. Per-round state (ranks, labels)
is one row per vertex and is checkpointed every few rounds so plans do not
grow with the round count.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions import haversine_miles, safe_ratio, split_point
from cabspark.operators.lineage import cut_lineage


def network_trips(trips: DataFrame) -> DataFrame:
    """Trips usable as edges: positive latitudes at both ends and both cells known."""
    return trips.where(
        (F.col("pickup_latitude") > 0)
        & (F.col("dropoff_latitude") > 0)
        & F.col("src").isNotNull()
        & F.col("dst").isNotNull()
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Weighted edges: trips per (src, dst), self-loops kept."""
    return trips.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips"))


def vertices(routes: DataFrame) -> DataFrame:
    """Distinct cells that start or end an edge."""
    return routes.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def top_routes(routes: DataFrame) -> DataFrame:
    return routes.orderBy(F.desc("trips"), "src", "dst")


def route_detours(trips: DataFrame) -> DataFrame:
    """How many times longer than a straight line the mean drive between two cells is.

    Only trips with a positive distance count; a cell's trips to itself have no ratio.
    """
    driven = trips.where("trip_distance > 0").groupBy("src", "dst").agg(F.count("*").alias("trips"), F.avg(F.col("trip_distance").cast("double")).alias("mean_miles"))
    straight = haversine_miles(*split_point("src"), *split_point("dst"))
    return driven.withColumn("straight_miles", straight).withColumn("detour", safe_ratio("mean_miles", "straight_miles"))


def in_degrees(routes: DataFrame) -> DataFrame:
    """Trips arriving per cell; cells without arrivals are absent."""
    return routes.groupBy(F.col("dst").alias("id")).agg(F.sum("trips").alias("in_degree"))


def out_degrees(routes: DataFrame) -> DataFrame:
    """Trips departing per cell; cells without departures are absent."""
    return routes.groupBy(F.col("src").alias("id")).agg(F.sum("trips").alias("out_degree"))


def degree_ratio(routes: DataFrame) -> DataFrame:
    """In-degree over out-degree for cells with both."""
    joined = in_degrees(routes).join(out_degrees(routes), "id", "inner")
    return joined.withColumn("degree_ratio", F.col("in_degree").cast("double") / F.col("out_degree").cast("double"))


def _partitions(routes: DataFrame, partitions: int | None) -> int:
    """Partitions of the loop's inputs: the session's shuffle setting, so that each round's sums meet them in place."""
    return partitions or int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(
    routes: DataFrame,
    reset: float = 0.15,
    rounds: int = 10,
    initial: float = 1.0,
    normalize: bool = True,
    checkpoint_every: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Fixed-round weighted PageRank.

    Each round every vertex takes ``reset + (1 - reset) * sum(r(u) * w(u,v) / W(u))``
    over its incoming edges; rank of vertices without departures is not
    passed on. With ``normalize`` the result is scaled to sum to the vertex
    count.

    Edges are hash-partitioned on ``src`` and ranks on ``id`` with the same
    partition count, so the per-round join moves no edges; the only shuffle
    per round carries contributions, summed per vertex beforehand, so even a
    hub receives one row per task.
    """
    routes = routes.persist()
    n = _partitions(routes, partitions)
    out_weight = routes.groupBy("src").agg(F.sum("trips").alias("_out"))
    edges = routes.join(out_weight, "src").select(
        "src", "dst", (F.col("trips") / F.col("_out")).alias("_share")
    )
    # Loop inputs are cached, not checkpointed: a cache keeps the hash
    # partitioning (a checkpoint forgets it), and they are cheap to rebuild
    # from their short lineage if an executor is lost.
    edges = edges.repartition(n, "src").persist()
    verts = vertices(routes).repartition(n, "id").persist()
    ranks = verts.select("id", F.lit(float(initial)).alias("rank"))
    # Every vertex receives at least a zero contribution, so one aggregation
    # by vertex yields all ranks (no join back to the vertex table).
    zero = verts.select("id", F.lit(0.0).alias("_in"))
    for i in range(1, rounds + 1):
        sent = edges.join(ranks, edges.src == ranks.id).select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("_share")).alias("_in")
        )
        ranks = (
            sent.unionByName(zero)
            .groupBy("id")
            .agg((F.lit(reset) + F.lit(1.0 - reset) * F.sum("_in")).alias("rank"))
        )
        if i % checkpoint_every == 0 or i == rounds:
            ranks = cut_lineage(ranks)
    if normalize:
        totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s"))
        count = totals.select("n").scalar()
        total = totals.select("s").scalar()
        ranks = ranks.select("id", (F.col("rank") * count / total).alias("rank"))
    edges.unpersist()
    verts.unpersist()
    routes.unpersist()
    return ranks.withColumnRenamed("rank", "pagerank")


def label_propagation(
    routes: DataFrame, rounds: int = 5, checkpoint_every: int = 5, partitions: int | None = None
) -> DataFrame:
    """Community labels by synchronous label propagation.

    Every vertex starts with its own id. Each trip u->v gives v a vote for
    u's label and u a vote for v's label (a self-loop votes twice for the
    vertex's own label). A vertex takes the label with most votes, ties to
    the smallest label.

    Neighbour lists are partitioned on the neighbour and labels on the
    vertex id, so looking up labels moves no neighbours. Votes are summed per
    vertex and label, then the best is taken per vertex; both are combined
    before their shuffle, so a hub's votes never meet in one task.
    """
    routes = routes.persist()
    n = _partitions(routes, partitions)
    both = routes.select(F.col("dst").alias("v"), F.col("src").alias("n"), "trips").unionByName(
        routes.select(F.col("src").alias("v"), F.col("dst").alias("n"), "trips")
    )
    neighbours = both.groupBy("v", "n").agg(F.sum("trips").alias("w")).repartition(n, "n").persist()
    labels = vertices(routes).select("id", F.col("id").alias("label")).repartition(n, "id")
    for i in range(1, rounds + 1):
        votes = (
            neighbours.join(labels, neighbours.n == labels.id)
            .groupBy("v", "label")
            .agg(F.sum("w").alias("votes"))
        )
        # Most votes first, then the smallest label: minimum of (-votes, label).
        best = F.min(F.struct((-F.col("votes")).alias("nv"), F.col("label").alias("label")))
        labels = votes.groupBy(F.col("v").alias("id")).agg(best.getField("label").alias("label"))
        if i % checkpoint_every == 0 or i == rounds:
            labels = cut_lineage(labels)
    neighbours.unpersist()
    routes.unpersist()
    return labels


def community_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per label, largest first."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("vertices")).orderBy(F.desc("vertices"), "label")


def top_k(df: DataFrame, metric: str, k: int = 10, ascending: bool = False, tie: str = "id") -> DataFrame:
    """First ``k`` rows by ``metric`` (ties by ``tie`` ascending)."""
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    return df.orderBy(order, F.col(tie).asc()).limit(k)
