"""Proportional sampling of trips and gap-free numbering of sampled trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabspark.functions import TIMESTAMP_12H, TIMESTAMP_ISO, parse_timestamp
from cabspark.operators.lineage import cut_lineage

# Lookup budget of the travel-time study: 625 trips a day for 30 days.
SAMPLE_BUDGET = 18_750
TRIPS_PER_DAY = 625
COMBINED_COLUMNS = [
    "trip_id", "fleet", "pickup_datetime", "pickup_latitude", "pickup_longitude",
    "dropoff_latitude", "dropoff_longitude", "passenger_count", "trip_distance",
    "fare_amount", "tip_amount", "total_amount",
]


def sample_allocation(fleets: DataFrame, population: DataFrame, budget: float = SAMPLE_BUDGET) -> DataFrame:
    """Split ``budget`` between cities by population and within a city by trip volume.

    A stratum counts when its trip volume is published; a city counts when
    it has a counted stratum and a population. Other strata get NULL shares
    and target. Both inputs are small reference tables of fixed size.
    """
    counted = fleets.where(F.col("trips").isNotNull())
    city_trips = counted.groupBy("city").agg(F.sum("trips").alias("_city_trips"))
    cities = city_trips.join(population.select("city", "population"), "city", "inner")
    total_population = cities.agg(F.sum("population")).scalar()
    shares = cities.select(
        "city",
        "_city_trips",
        (F.col("population").cast("double") / total_population.cast("double")).alias("_city_share"),
    )
    joined = fleets.join(shares, "city", "left")
    counts = F.col("trips").isNotNull() & F.col("_city_share").isNotNull()
    city_share = F.when(counts, F.col("_city_share"))
    fleet_share = F.when(counts, F.col("trips").cast("double") / F.col("_city_trips").cast("double"))
    return joined.select(
        "stratum",
        "city",
        "fleet",
        "trips",
        city_share.alias("city_share"),
        fleet_share.alias("fleet_share"),
        (F.lit(float(budget)) * city_share * fleet_share).alias("target"),
    )


def keep_fraction(rows: int, target: float | None) -> float:
    """Bernoulli keep probability ``min(1, target / rows)``; 0 without rows or target."""
    if not rows or target is None:
        return 0.0
    return min(1.0, max(0.0, float(target) / float(rows)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 100) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    if fraction <= 0.0:
        return df.limit(0)
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_projection(raw_yellow: DataFrame) -> DataFrame:
    """The 11 sample columns: times as text, coordinates and money as float."""
    def f32(c):
        return F.col(c).try_cast("float").alias(c)

    return raw_yellow.select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        f32("pickup_longitude"),
        f32("pickup_latitude"),
        f32("dropoff_longitude"),
        f32("dropoff_latitude"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        f32("trip_distance"),
        f32("fare_amount"),
        f32("tip_amount"),
        f32("total_amount"),
    )


def stratified_sample(strata: DataFrame, fractions: dict[str, float], seed: int = 100) -> DataFrame:
    """Keep each row of stratum ``s`` with probability ``fractions[s]`` in one pass."""
    clean = {k: float(min(1.0, max(0.0, v))) for k, v in fractions.items()}
    return strata.sampleBy("stratum", clean, seed)


def combine_fleets(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Stack green and yellow samples into one typed table, each with its own time format."""
    def part(df: DataFrame, fleet: str, fmt: str) -> DataFrame:
        return df.select(
            F.col("id").cast("bigint").alias("trip_id"),
            F.lit(fleet).alias("fleet"),
            parse_timestamp("pickup_datetime", fmt).alias("pickup_datetime"),
            *[F.col(c).cast("double").alias(c) for c in
              ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")],
            F.col("passenger_count").cast("int").alias("passenger_count"),
            *[F.col(c).cast("float").alias(c) for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount")],
        )

    return part(green, "green", TIMESTAMP_12H).unionByName(part(yellow, "yellow", TIMESTAMP_ISO))


def ride_times(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Pickup and drop-off time of every sampled trip, each fleet in its own time format."""
    def part(df: DataFrame, dropoff: str, fmt: str) -> DataFrame:
        return df.select(
            F.col("id").cast("bigint").alias("trip_id"),
            parse_timestamp("pickup_datetime", fmt).alias("pickup_datetime"),
            parse_timestamp(dropoff, fmt).alias("dropoff_datetime"),
        )

    return part(green, "Lpep_dropoff_datetime", TIMESTAMP_12H).unionByName(part(yellow, "dropoff_datetime", TIMESTAMP_ISO))


def fleet_order(fleets: tuple[str, ...] = ("green", "yellow")):
    """Sort key putting fleets in the given order (green trips first)."""
    rank = F.when(F.col("fleet") == fleets[0], 0)
    for i, fleet in enumerate(fleets[1:], start=1):
        rank = rank.when(F.col("fleet") == fleet, i)
    return rank.otherwise(len(fleets))


def sequential_ids(df: DataFrame, order: list, name: str = "seq", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the order of ``order``.

    ``order`` must be a total order (end with a unique key). Rows are range
    partitioned on the order (sampled bounds keep partitions even) and
    sorted within partitions; each row's partition number and place in it
    are stored with the row in a staged table. A row's number is the count
    of rows in earlier partitions plus its place in its own; the
    per-partition counts form one small table, so no step ever sends all
    rows to one task.
    """
    spark = df.sparkSession
    if not partitions:
        # About 4M rows per range; one cheap count sizes the ranges.
        partitions = max(1, math.ceil(df.count() / 4_000_000))
    n = partitions
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    # Row ids are consecutive within a partition and start at part << 33.
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    placed = cut_lineage(ranged.select("*", part.alias("_part"), place.alias("_place")), "sequential_ids")
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition: a bounded table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_place") + F.lit(start)
    )
    return numbered.drop("_part", "_place", "_offset")


def valid_trips(combined: DataFrame) -> DataFrame:
    """Sampled trips whose four coordinates are all present and non-zero."""
    cond = F.lit(True)
    for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    return combined.where(cond)


def lookup_order(valid: DataFrame) -> DataFrame:
    """Valid trips numbered in lookup order (green first, then by trip id) as ``position``."""
    return sequential_ids(
        valid.withColumn("_fleet_rank", fleet_order()),
        ["_fleet_rank", "trip_id"],
        name="position",
    ).drop("_fleet_rank")


def quota_batches(ordered: DataFrame, quota: int = 2500, modes: int = 4) -> DataFrame:
    """Daily batch of each trip so that ``modes`` requests per trip fit the quota."""
    per_day = quota // modes
    return ordered.select(
        "trip_id",
        "position",
        (F.floor((F.col("position") - 1) / per_day) + 1).cast("int").alias("batch"),
    )
