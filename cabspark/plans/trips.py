"""Trip-table jobs: parse feeds, stack layouts and cities, merge re-issued trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.functions import TIMESTAMP_12H, TIMESTAMP_ISO, parse_timestamp
from cabspark.operators.costs import cleaning_stage_counts
from cabspark.operators.repairs import repair_chicago, repair_yellow
from cabspark.operators.trips import company_dimension as company_dimension_of
from cabspark.operators.trips import (
    CHICAGO_DATASET,
    YELLOW_DATASET,
    late_row_report,
    latest_versions,
    normalize_chicago,
    union_trip_tables,
    yellow_history,
)
from cabspark.plans.common import (
    CHICAGO_TRIP_TABLE,
    YELLOW_TRIP_TABLE,
    chicago_trips,
    saved_chicago_trips,
    saved_yellow_trips,
    yellow_trips,
)
from cabspark.schema import TRIP_COLUMNS
from cabspark.session import feed_key, work_path
from cabspark.sources.catalog import save_table
from cabspark.sources.feeds import read_feed
from cabspark.sources.merge import merge_latest

YELLOW_HISTORY_TABLE = "yellow_trip_history"
CHICAGO_UPSERT_TABLE = "chicago_trip_current"
COMPANY_TABLE = "chicago_company"
REPAIRED_TABLE = "repaired_trip"
DATASETS = (YELLOW_DATASET, CHICAGO_DATASET)

# The typed Chicago trip table from the raw feed, in DuckDB SQL.
CHICAGO_TRIP_TABLE_SQL = r"""
SELECT
  trip_id,
  CASE WHEN regexp_replace(taxi_id, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE taxi_id END AS taxi_id,
  CAST(try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS pickup_datetime,
  CAST(try_strptime(trip_end_timestamp, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS dropoff_datetime,
  TRY_CAST(pickup_centroid_latitude AS DOUBLE) AS pickup_latitude,
  TRY_CAST(pickup_centroid_longitude AS DOUBLE) AS pickup_longitude,
  CAST(round(TRY_CAST(pickup_centroid_latitude AS DECIMAL(38,16)), 1) AS VARCHAR) || ',' ||
    CAST(round(TRY_CAST(pickup_centroid_longitude AS DECIMAL(38,16)), 1) AS VARCHAR) AS src,
  TRY_CAST(dropoff_centroid_latitude AS DOUBLE) AS dropoff_latitude,
  TRY_CAST(dropoff_centroid_longitude AS DOUBLE) AS dropoff_longitude,
  CAST(round(TRY_CAST(dropoff_centroid_latitude AS DECIMAL(38,16)), 1) AS VARCHAR) || ',' ||
    CAST(round(TRY_CAST(dropoff_centroid_longitude AS DECIMAL(38,16)), 1) AS VARCHAR) AS dst,
  CAST(NULL AS INTEGER) AS passenger_count,
  TRY_CAST(trip_miles AS DECIMAL(14,3)) AS trip_distance,
  TRY_CAST(replace(fare, '$', '') AS DECIMAL(14,2)) AS fare_amount,
  TRY_CAST(replace(extras, '$', '') AS DECIMAL(14,2)) AS extra,
  CAST(NULL AS DECIMAL(14,2)) AS mta_tax,
  TRY_CAST(replace(tips, '$', '') AS DECIMAL(14,2)) AS tip_amount,
  TRY_CAST(replace(tolls, '$', '') AS DECIMAL(14,2)) AS tolls_amount,
  CAST(0 AS DECIMAL(14,2)) AS ehail_fee,
  CAST(0 AS DECIMAL(14,2)) AS improvement_surcharge,
  TRY_CAST(replace(trip_total, '$', '') AS DECIMAL(14,2)) AS total_amount,
  company,
  'Chicago Taxis' AS dataset
FROM chicago_trips
"""

# The typed 2015 yellow-cab trip table, in DuckDB SQL; trip_id is a row number
# here, as the job's generated ids are only required to be distinct.
YELLOW_TRIP_TABLE_SQL = r"""
SELECT
  'yellow-2015-' || CAST(row_number() OVER () AS VARCHAR) AS trip_id,
  CAST(NULL AS VARCHAR) AS taxi_id,
  CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_datetime,
  CAST(try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dropoff_datetime,
  TRY_CAST(pickup_latitude AS DOUBLE) AS pickup_latitude,
  TRY_CAST(pickup_longitude AS DOUBLE) AS pickup_longitude,
  CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(38,16)), 3) AS VARCHAR) || ',' ||
    CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(38,16)), 3) AS VARCHAR) AS src,
  TRY_CAST(dropoff_latitude AS DOUBLE) AS dropoff_latitude,
  TRY_CAST(dropoff_longitude AS DOUBLE) AS dropoff_longitude,
  CAST(round(TRY_CAST(dropoff_latitude AS DECIMAL(38,16)), 3) AS VARCHAR) || ',' ||
    CAST(round(TRY_CAST(dropoff_longitude AS DECIMAL(38,16)), 3) AS VARCHAR) AS dst,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
  TRY_CAST(trip_distance AS DECIMAL(14,3)) AS trip_distance,
  TRY_CAST(fare_amount AS DECIMAL(14,2)) AS fare_amount,
  TRY_CAST(extra AS DECIMAL(14,2)) AS extra,
  TRY_CAST(mta_tax AS DECIMAL(14,2)) AS mta_tax,
  TRY_CAST(tip_amount AS DECIMAL(14,2)) AS tip_amount,
  TRY_CAST(tolls_amount AS DECIMAL(14,2)) AS tolls_amount,
  CAST(0 AS DECIMAL(14,2)) AS ehail_fee,
  CAST(0 AS DECIMAL(14,2)) AS improvement_surcharge,
  TRY_CAST(total_amount AS DECIMAL(14,2)) AS total_amount,
  'NYC Yellow Cab' AS company,
  'NYC Yellow Taxi' AS dataset
FROM yellow_2015
"""

# One current row per Chicago trip: the version from the greatest source_file.
CHICAGO_TRIP_UPSERT_SQL = f"""
WITH latest AS (
  SELECT * FROM chicago_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file DESC) = 1
)
{CHICAGO_TRIP_TABLE_SQL.replace('FROM chicago_trips', 'FROM latest')}
"""

# Trips of both cities with known faults repaired; points and amounts are mended in the raw texts.
REPAIRED_TRIPS_SQL = f"""
WITH latest AS (
  SELECT *, coalesce(TRY_CAST(pickup_centroid_latitude AS DOUBLE) < 0 AND TRY_CAST(pickup_centroid_longitude AS DOUBLE) > 0, false) AS p,
    coalesce(TRY_CAST(dropoff_centroid_latitude AS DOUBLE) < 0 AND TRY_CAST(dropoff_centroid_longitude AS DOUBLE) > 0, false) AS d,
    len(list_filter([fare, extras, tips, tolls, trip_total],
      lambda x: contains(x, ',') AND TRY_CAST(replace(replace(x, '$', ''), ',', '') AS DECIMAL(14,2)) IS NOT NULL)) > 0 AS comma
  FROM chicago_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY source_file DESC) = 1
), mended AS (
  SELECT * REPLACE (
    CASE WHEN p THEN pickup_centroid_longitude ELSE pickup_centroid_latitude END AS pickup_centroid_latitude,
    CASE WHEN p THEN pickup_centroid_latitude ELSE pickup_centroid_longitude END AS pickup_centroid_longitude,
    CASE WHEN d THEN dropoff_centroid_longitude ELSE dropoff_centroid_latitude END AS dropoff_centroid_latitude,
    CASE WHEN d THEN dropoff_centroid_latitude ELSE dropoff_centroid_longitude END AS dropoff_centroid_longitude,
    replace(fare, ',', '') AS fare, replace(extras, ',', '') AS extras, replace(tips, ',', '') AS tips,
    replace(tolls, ',', '') AS tolls, replace(trip_total, ',', '') AS trip_total) FROM latest
), different AS (
  SELECT *, coalesce(TRY_CAST(pickup_latitude AS DOUBLE) < 0 AND TRY_CAST(pickup_longitude AS DOUBLE) > 0, false) AS p,
    coalesce(TRY_CAST(dropoff_latitude AS DOUBLE) < 0 AND TRY_CAST(dropoff_longitude AS DOUBLE) > 0, false) AS d, false AS comma
  FROM (SELECT DISTINCT * FROM yellow_2015)
), mended_yellow AS (
  SELECT * REPLACE (
    CASE WHEN p THEN pickup_longitude ELSE pickup_latitude END AS pickup_latitude,
    CASE WHEN p THEN pickup_latitude ELSE pickup_longitude END AS pickup_longitude,
    CASE WHEN d THEN dropoff_longitude ELSE dropoff_latitude END AS dropoff_latitude,
    CASE WHEN d THEN dropoff_latitude ELSE dropoff_longitude END AS dropoff_longitude) FROM different
), typed AS (
  {CHICAGO_TRIP_TABLE_SQL.replace("AS dataset", "AS dataset, p OR d AS swapped, comma").replace("FROM chicago_trips", "FROM mended")}
  UNION ALL
  {YELLOW_TRIP_TABLE_SQL.replace("AS dataset", "AS dataset, p OR d AS swapped, comma").replace("FROM yellow_2015", "FROM mended_yellow")}
)
SELECT * EXCLUDE (swapped, comma) REPLACE (
    abs(fare_amount) AS fare_amount, abs(extra) AS extra, abs(mta_tax) AS mta_tax,
    abs(tip_amount) AS tip_amount, abs(tolls_amount) AS tolls_amount, abs(total_amount) AS total_amount),
  list_filter([
    CASE WHEN least(fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount) < 0 THEN 'negative_charge' END,
    CASE WHEN swapped THEN 'swapped_point' END, CASE WHEN comma THEN 'thousands_comma' END], lambda x: x IS NOT NULL) AS repairs
FROM typed
"""

# Rows per taxi id, blank ids counted as NULL.
TRIPS_PER_TAXI_SQL = f"""
SELECT taxi_id, count(*) AS trips FROM ({CHICAGO_TRIP_TABLE_SQL}) GROUP BY taxi_id
"""

# Row counts per city at each cleaning stage.
CLEANING_ROW_COUNTS_SQL = f"""
WITH t AS (
  SELECT dataset, trip_distance, pickup_latitude, dropoff_latitude, fare_amount FROM ({CHICAGO_TRIP_TABLE_SQL})
  UNION ALL
  SELECT dataset, trip_distance, pickup_latitude, dropoff_latitude, fare_amount FROM ({YELLOW_TRIP_TABLE_SQL})
), c AS (
  SELECT dataset,
    count(t.dataset) AS all_rows,
    count(*) FILTER (WHERE trip_distance > 0) AS positive_distance,
    count(*) FILTER (WHERE pickup_latitude > 0 AND dropoff_latitude > 0) AS positive_latitudes,
    count(*) FILTER (WHERE pickup_latitude > 0 AND dropoff_latitude > 0
                     AND CAST(fare_amount AS DOUBLE) / NULLIF(CAST(trip_distance AS DOUBLE), 0) > 0) AS per_mile_extract
  FROM (SELECT unnest(['NYC Yellow Taxi', 'Chicago Taxis']) AS dataset, true AS named) n FULL JOIN t USING (dataset)
  GROUP BY dataset
)
SELECT dataset, 'all' AS stage, all_rows AS rows FROM c
UNION ALL SELECT dataset, 'positive_distance', positive_distance FROM c
UNION ALL SELECT dataset, 'positive_latitudes', positive_latitudes FROM c
UNION ALL SELECT dataset, 'per_mile_extract', per_mile_extract FROM c
"""

# One clean name per raw company text, with its distinct trips.
COMPANY_DIMENSION_SQL = r"""
WITH t AS (
  SELECT company, trip_id, regexp_replace(company, '^\s+|\s+$', '', 'g') AS text FROM chicago_trips
), s AS (
  SELECT text, count(DISTINCT trip_id) AS n FROM t WHERE text <> '' GROUP BY text
), c AS (
  SELECT upper(text) AS name_key, text AS clean_name FROM s
  QUALIFY row_number() OVER (PARTITION BY upper(text) ORDER BY n DESC, text) = 1
)
SELECT company, any_value(clean_name) AS clean_name, count(DISTINCT trip_id) AS trips
FROM t LEFT JOIN c ON upper(t.text) = c.name_key GROUP BY company
"""

# Per trip file: rows, rows from before its period, and hours until they landed.
LATE_ROWS_SQL = """
WITH t AS (
  SELECT 'chicago' AS feed, source_file, CAST(try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS trip_time
  FROM chicago_trips
  UNION ALL
  SELECT 'nyc_yellow', source_file, CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) FROM yellow_2016
), f AS (
  SELECT * FROM feed_files QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1
), r AS (
  SELECT t.feed, t.source_file, f.source_file IS NOT NULL AS known,
    trip_time IS NOT NULL AND (f.period_start IS NULL OR trip_time < f.period_start) AS late,
    (epoch_us(landed_at) - epoch_us(trip_time)) / 3600000000.0 AS hours
  FROM t LEFT JOIN f USING (source_file)
)
SELECT feed, source_file, count(*) AS trip_rows,
  CASE WHEN bool_and(known) THEN count(*) FILTER (WHERE late) END AS late_rows,
  avg(hours) FILTER (WHERE known AND late) AS mean_hours_late, max(hours) FILTER (WHERE known AND late) AS max_hours_late
FROM r GROUP BY feed, source_file
"""


def chicago_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw Chicago feed into the typed trip table and save it."""
    return saved_chicago_trips(spark, data_dir, CHICAGO_TRIP_TABLE)


def yellow_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 2015 yellow-cab feed into the typed trip table and save it."""
    return saved_yellow_trips(spark, data_dir, YELLOW_TRIP_TABLE)


def yellow_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the 2013 and 2014 layouts to 2015 names, parse and stack all years."""
    raws = {year: read_feed(spark, data_dir, f"yellow_{year}") for year in (2013, 2014, 2015)}
    return save_table(yellow_history(raws), YELLOW_HISTORY_TABLE)


def city_trip_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC yellow and Chicago trip tables stacked by column name."""
    return union_trip_tables(yellow_trips(spark, data_dir), chicago_trips(spark, data_dir))


def chicago_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Chicago feed into a trip table keyed by trip id.

    The stored table keeps each trip's ``source_file``; the version from the
    greatest source file wins, so re-runs and any merge order give the same
    table.
    """
    path = work_path(spark, "tables", CHICAGO_UPSERT_TABLE, feed_key(data_dir))
    typed = normalize_chicago(read_feed(spark, data_dir, "chicago_trips"), keep=("source_file",))
    stored = merge_latest(spark, path, typed, key=["trip_id"], version="source_file")
    return stored.select(TRIP_COLUMNS)


def repaired_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both cities, each once and with known faults of the feeds repaired, saved as a table."""
    chicago = repair_chicago(latest_versions(read_feed(spark, data_dir, "chicago_trips")))
    return save_table(repair_yellow(read_feed(spark, data_dir, "yellow_2015")).unionByName(chicago), REPAIRED_TABLE)


def chicago_trip_versions(raw: DataFrame) -> DataFrame:
    """Current row per Chicago trip from raw rows, parsed (no table write)."""
    return normalize_chicago(latest_versions(raw, "trip_id", "source_file"))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per city before and after each cleaning filter, in one pass."""
    both = union_trip_tables(yellow_trips(spark, data_dir), chicago_trips(spark, data_dir))
    return cleaning_stage_counts(both, DATASETS)


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean name for every raw spelling of a Chicago company, saved as a lookup table."""
    return save_table(company_dimension_of(read_feed(spark, data_dir, "chicago_trips")), COMPANY_TABLE)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file: rows from before its period, and the hours until they landed."""
    chicago = read_feed(spark, data_dir, "chicago_trips").select(
        F.lit("chicago").alias("feed"), "source_file", parse_timestamp("trip_start_timestamp", TIMESTAMP_12H).alias("trip_time")
    )
    yellow = read_feed(spark, data_dir, "yellow_2016").select(
        F.lit("nyc_yellow").alias("feed"), "source_file", parse_timestamp("tpep_pickup_datetime", TIMESTAMP_ISO).alias("trip_time")
    )
    return late_row_report(chicago.unionByName(yellow), read_feed(spark, data_dir, "feed_files"))


def first_trips(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` yellow-cab trips in pickup order, for a quick look."""
    trips = yellow_trips(spark, data_dir)
    order = [
        F.col(c).asc_nulls_last()
        for c in ("pickup_datetime", "dropoff_datetime", "src", "dst", "trip_distance", "total_amount")
    ]
    return trips.orderBy(*order).limit(n)
