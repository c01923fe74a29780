"""Streaming jobs over feeds kept as Parquet: Chicago parts, yellow-cab rows and the lookup log.

Each job keeps its table and its progress in a folder that belongs to the data
folder, so a repeated call goes on after the rows it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.operators.trips import normalize_yellow
from cabspark.plans.trips import CHICAGO_TRIP_TABLE_SQL
from cabspark.schema import TRIP_COLUMNS, YELLOW_RAW_SCHEMA
from cabspark.session import feed_key, work_path
from cabspark.sources.feeds import read_feed
from cabspark.sources.landing import land_feed
from cabspark.streaming import jobs, revisions

DAILY_COLUMNS = ["taxi_id", "year", "day_of_year", "daily_trips", "avg_speed_mph", "legacy_speed_index", "day_distance"]

# Trips and miles per pickup hour of the 2015 yellow-cab feed (DuckDB SQL).
STREAM_HOURLY_DEMAND_SQL = r"""
WITH t AS (
  SELECT CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS p,
    TRY_CAST(trip_distance AS DECIMAL(14,3)) AS d
  FROM yellow_2015
)
SELECT date_trunc('hour', p) AS hour_start, count(*) AS trips, CAST(coalesce(sum(d), 0) AS DECIMAL(24,3)) AS miles
FROM t WHERE p IS NOT NULL GROUP BY 1
"""

# After every part, the figures of each date that the trips known by then give, where the part changed them.
STREAM_DAILY_REVISIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT trip_id, source_file, CAST(pickup_datetime AS DATE) AS day, trip_distance, fare_amount
  FROM ({CHICAGO_TRIP_TABLE_SQL.replace("AS dataset", "AS dataset, source_file")})
), p AS (SELECT DISTINCT source_file AS part FROM t), known AS (
  SELECT part, t.* FROM p JOIN t ON t.source_file <= part
  QUALIFY row_number() OVER (PARTITION BY part, trip_id ORDER BY t.source_file DESC) = 1
), f AS (
  SELECT part, day, count(*) AS trips, coalesce(sum(trip_distance), 0) AS miles, coalesce(sum(fare_amount), 0) AS fares
  FROM known WHERE day IS NOT NULL GROUP BY ALL
), g AS (
  SELECT p.part, d.day, coalesce(trips, 0) AS trips, coalesce(miles, 0) AS miles, coalesce(fares, 0) AS fares
  FROM p CROSS JOIN (SELECT DISTINCT day FROM f) d LEFT JOIN f ON f.part = p.part AND f.day = d.day
), c AS (
  SELECT * FROM g WINDOW w AS (PARTITION BY day ORDER BY part)
  QUALIFY (trips, miles, fares) <> (lag(trips, 1, 0) OVER w, lag(miles, 1, 0) OVER w, lag(fares, 1, 0) OVER w)
)
SELECT part AS source_file, day AS pickup_date, CAST(row_number() OVER (PARTITION BY day ORDER BY part) AS INTEGER) AS revision,
  trips, CAST(miles AS DECIMAL(24,3)) AS fare_miles, CAST(fares AS DECIMAL(24,2)) AS fares
FROM c
"""


def _feed_stream(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    # A glob, so the file source can watch a single Parquet file's folder.
    base = data_dir.rstrip("/")
    schema = schema or read_feed(spark, data_dir, name).schema
    return jobs.parquet_rows(spark, f"{base}/{name}.parque[t]", schema, base_path=base)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow-cab trips and miles per pickup hour, kept current from a stream of rows."""
    run = work_path(spark, "streams", "hourly_demand", feed_key(data_dir))
    raw = _feed_stream(spark, data_dir, "yellow_2015", YELLOW_RAW_SCHEMA)
    query = jobs.hourly_demand_stream(
        spark, normalize_yellow(raw, id_prefix=None), f"{run}/table", f"{run}/checkpoint", once=True
    )
    query.awaitTermination()
    return jobs.read_store(spark, f"{run}/table", ["hour_start", "trips", "miles"])


def stream_route_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-(trip, mode) results table folded from the lookup log read as a stream."""
    run = work_path(spark, "streams", "route_attempts", feed_key(data_dir))
    log = _feed_stream(spark, data_dir, "route_responses")
    query = jobs.route_attempts_stream(spark, log, f"{run}/store", f"{run}/checkpoint", once=True)
    query.awaitTermination()
    return jobs.read_store(spark, f"{run}/store/results")


def _chicago_stream(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame]:
    """A job's folder and its stream of Chicago CSV parts, after what is new in the feed has landed there.

    All parts that wait are one batch. New trips change most of a stored
    table, so reading a backlog in slices would rewrite the table for each.
    """
    run = work_path(spark, "streams", name, feed_key(data_dir))
    landing = land_feed(spark, read_feed(spark, data_dir, "chicago_trips"), run)
    return run, jobs.chicago_parts(spark, landing)


def stream_chicago_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Chicago trip table, appended to as CSV parts land."""
    run, raw = _chicago_stream(spark, data_dir, "chicago_ingest")
    jobs.ingest_chicago(spark, raw, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/table").select(TRIP_COLUMNS)


def stream_chicago_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Chicago trip table with one row per trip id, corrected by later parts."""
    run, raw = _chicago_stream(spark, data_dir, "chicago_upsert")
    jobs.upsert_chicago(spark, raw, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return jobs.read_store(spark, f"{run}/table", TRIP_COLUMNS)


def stream_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mileage per Chicago taxi, kept current as parts land, late trips included."""
    run, raw = _chicago_stream(spark, data_dir, "daily_mileage")
    jobs.daily_mileage_stream(spark, raw, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return jobs.read_store(spark, f"{run}/table", DAILY_COLUMNS)


def stream_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago's daily trips, miles and fares after each part that changed them, late and corrected rows included."""
    run, raw = _chicago_stream(spark, data_dir, "daily_revisions")
    revisions.daily_revisions_stream(spark, raw, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return revisions.read_revisions(spark, f"{run}/store")
