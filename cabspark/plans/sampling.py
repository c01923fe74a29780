"""Sampling jobs: budget allocation, Bernoulli and stratified samples, fleet combine, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators import sampling, stats
from cabspark.plans.common import chicago_trips, yellow_trips
from cabspark.sources.catalog import save_table
from cabspark.sources.feeds import read_feed

COMBINED_TABLE = "sampled_trips"
YELLOW_HANDOVER_TABLE = "yellow_sample_handover"

# Budget split between cities by population and within a city by trip volume.
SAMPLE_ALLOCATION_SQL = """
WITH counted AS (SELECT * FROM fleet_volumes WHERE trips IS NOT NULL),
ct AS (SELECT city, sum(trips) AS city_trips FROM counted GROUP BY city),
cc AS (SELECT ct.city, ct.city_trips, p.population FROM ct JOIN city_population p USING (city)),
tot AS (SELECT sum(population) AS tp FROM cc),
s AS (
  SELECT f.stratum, f.city, f.fleet, f.trips,
    CASE WHEN f.trips IS NOT NULL AND cc.city IS NOT NULL THEN CAST(cc.population AS DOUBLE) / tot.tp END AS city_share,
    CASE WHEN f.trips IS NOT NULL AND cc.city IS NOT NULL THEN CAST(f.trips AS DOUBLE) / cc.city_trips END AS fleet_share
  FROM fleet_volumes f LEFT JOIN cc USING (city) CROSS JOIN tot
)
SELECT *, 18750.0 * city_share * fleet_share AS target FROM s
"""

# Green and yellow samples stacked, each with its own time format.
COMBINE_FLEETS_SQL = """
SELECT id AS trip_id, 'green' AS fleet,
  CAST(try_strptime(pickup_datetime, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS pickup_datetime,
  CAST(pickup_latitude AS DOUBLE) AS pickup_latitude, CAST(pickup_longitude AS DOUBLE) AS pickup_longitude,
  CAST(dropoff_latitude AS DOUBLE) AS dropoff_latitude, CAST(dropoff_longitude AS DOUBLE) AS dropoff_longitude,
  passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM green_sample
UNION ALL
SELECT id, 'yellow', CAST(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP),
  CAST(pickup_latitude AS DOUBLE), CAST(pickup_longitude AS DOUBLE),
  CAST(dropoff_latitude AS DOUBLE), CAST(dropoff_longitude AS DOUBLE),
  passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM yellow_sample
"""

# Gap-free numbering, green first, each fleet by trip id.
SEQUENTIAL_IDS_SQL = f"""
SELECT trip_id, fleet, row_number() OVER (ORDER BY fleet <> 'green', trip_id) AS seq
FROM ({COMBINE_FLEETS_SQL})
"""

# Valid sampled trips in lookup order with their position.
VALID_ORDERED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY fleet <> 'green', trip_id) AS position
FROM ({COMBINE_FLEETS_SQL})
WHERE pickup_latitude IS NOT NULL AND pickup_latitude <> 0 AND pickup_longitude IS NOT NULL AND pickup_longitude <> 0
  AND dropoff_latitude IS NOT NULL AND dropoff_latitude <> 0 AND dropoff_longitude IS NOT NULL AND dropoff_longitude <> 0
"""

# Daily lookup batches of 625 valid trips.
QUOTA_BATCHES_SQL = f"""
SELECT trip_id, position, CAST(floor((position - 1) / 625) + 1 AS INTEGER) AS batch FROM ({VALID_ORDERED_SQL})
"""

SUMMARY_COLUMNS = [
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "passenger_count",
    "trip_distance", "fare_amount", "tip_amount", "total_amount",
]


def _summary_sql(source: str, table: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{source}' AS source, '{c}' AS column_name, count(x) AS count, avg(x) AS mean,
  CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS stddev, min(x) AS min, max(x) AS max
FROM (SELECT CAST(TRY_CAST({c} AS {'INTEGER' if c == 'passenger_count' else 'FLOAT'}) AS DOUBLE) AS x FROM {table})"""
        for c in SUMMARY_COLUMNS
    )


# Count, mean, spread and range of the sample columns in the feed and in the stored sample.
SAMPLE_SUMMARY_SQL = _summary_sql("feed", "yellow_2015") + "\nUNION ALL\n" + _summary_sql("sample", "yellow_sample")


def _allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_allocation(
        read_feed(spark, data_dir, "fleet_volumes"), read_feed(spark, data_dir, "city_population")
    )


def _targets(spark: SparkSession, data_dir: str) -> dict[str, float | None]:
    # One row per published stratum: a small, fixed-size reference table.
    return {r["stratum"]: r["target"] for r in _allocation(spark, data_dir).select("stratum", "target").collect()}


def sample_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 18,750 sampled trips between cities and their fleets."""
    return _allocation(spark, data_dir)


def bernoulli_sample(spark: SparkSession, data_dir: str, seed: int = 100) -> DataFrame:
    """Bernoulli sample of 2015 yellow-cab rows sized to the yellow allocation, saved for hand-over."""
    raw = read_feed(spark, data_dir, "yellow_2015")
    rows = raw.count()
    fraction = sampling.keep_fraction(rows, _targets(spark, data_dir).get("nyc_yellow"))
    sample = sampling.sample_projection(sampling.bernoulli_sample(raw, fraction, seed))
    return save_table(sample, YELLOW_HANDOVER_TABLE)


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the sample columns over the whole yellow-cab feed and over its stored sample."""
    sources = {
        "feed": sampling.sample_projection(read_feed(spark, data_dir, "yellow_2015")),
        "sample": read_feed(spark, data_dir, "yellow_sample"),
    }
    feed, sample = (
        stats.describe_columns(rows, SUMMARY_COLUMNS).select(F.lit(name).alias("source"), "*")
        for name, rows in sources.items()
    )
    return feed.unionByName(sample)


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 100) -> DataFrame:
    """NYC yellow and Chicago trips sampled together, each stratum to its target."""
    cols = [
        "trip_id", "pickup_datetime", "pickup_latitude", "pickup_longitude",
        "dropoff_latitude", "dropoff_longitude", "trip_distance", "fare_amount", "tip_amount", "total_amount",
    ]
    strata = (
        yellow_trips(spark, data_dir).select(F.lit("nyc_yellow").alias("stratum"), *cols)
        .unionByName(chicago_trips(spark, data_dir).select(F.lit("chicago_taxi").alias("stratum"), *cols))
    )
    # One count per stratum: as many rows as strata.
    sizes = {r["stratum"]: r["n"] for r in strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    targets = _targets(spark, data_dir)
    fractions = {s: sampling.keep_fraction(n, targets.get(s)) for s, n in sizes.items()}
    return sampling.stratified_sample(strata, fractions, seed)


def combined_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.combine_fleets(read_feed(spark, data_dir, "green_sample"), read_feed(spark, data_dir, "yellow_sample"))


def combine_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow samples as one typed table of sampled trips, saved."""
    return save_table(combined_samples(spark, data_dir), COMBINED_TABLE)


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled trips numbered 1..n, green first, each fleet by trip id."""
    combined = combined_samples(spark, data_dir).withColumn("_fleet_rank", sampling.fleet_order())
    numbered = sampling.sequential_ids(combined, ["_fleet_rank", "trip_id"], name="seq")
    return numbered.select("trip_id", "fleet", "seq")


def ordered_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sampled trips with their 1-based place in lookup order."""
    return sampling.lookup_order(sampling.valid_trips(combined_samples(spark, data_dir)))


def quota_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sampled trips split into daily batches of 625."""
    return sampling.quota_batches(ordered_valid_trips(spark, data_dir))
