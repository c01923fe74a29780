"""Vehicle-registry jobs: powertrain counts and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators import powertrain
from cabspark.session import feed_key, work_path
from cabspark.sources.feeds import read_feed, read_text_csv
from cabspark.sources.landing import land_feed

_CATEGORY = r"coalesce(upper(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g')), '')"

# Records per powertrain category (DuckDB SQL).
POWERTRAIN_COUNTS_SQL = f"SELECT {_CATEGORY} AS vehicle_type, count(*) AS records FROM vehicle_registry GROUP BY 1"

# Shares with exact half-away-from-zero rounding to 2 decimals.
POWERTRAIN_SHARES_SQL = f"""
WITH c AS ({POWERTRAIN_COUNTS_SQL}), t AS (SELECT sum(records) AS total FROM c),
h AS (SELECT vehicle_type, records, CAST(floor((20000 * records + total) / (2 * total)) AS BIGINT) AS hundredths FROM c, t)
SELECT vehicle_type, records, hundredths / 100.0 AS percent,
  CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || '%' AS percent_label
FROM h
"""

# Shares counting each licence once, by its most recent record.
POWERTRAIN_SHARES_BY_VEHICLE_SQL = f"""
WITH r AS (
  SELECT license_number, {_CATEGORY} AS vehicle_type,
    coalesce(try_strptime(last_date_updated, '%m/%d/%Y'), TIMESTAMP '0001-01-01') AS d,
    coalesce(TRY_CAST(split_part(trim(last_time_updated), ':', 1) AS INTEGER) * 60
             + TRY_CAST(split_part(trim(last_time_updated), ':', 2) AS INTEGER), -1) AS m
  FROM vehicle_registry
), l AS (
  SELECT license_number, vehicle_type FROM r
  QUALIFY row_number() OVER (PARTITION BY license_number ORDER BY d DESC, m DESC, vehicle_type DESC) = 1
), c AS (SELECT vehicle_type, count(*) AS vehicles FROM l GROUP BY 1), t AS (SELECT count(*) AS total FROM l)
SELECT vehicle_type, vehicles, floor((20000 * vehicles + total) / (2 * total)) / 100.0 AS percent FROM c, t
"""

# Per month and category: vehicles by their latest record so far, share, and those in another category a month before.
POWERTRAIN_HISTORY_SQL = f"""
WITH r AS (
  SELECT license_number, {_CATEGORY} AS vehicle_type, CAST(try_strptime(last_date_updated, '%m/%d/%Y') AS DATE) AS d,
    coalesce(TRY_CAST(split_part(trim(last_time_updated), ':', 1) AS INTEGER) * 60
             + TRY_CAST(split_part(trim(last_time_updated), ':', 2) AS INTEGER), -1) AS m
  FROM vehicle_registry
), k AS (SELECT * FROM r WHERE d IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(d)) FROM k), (SELECT max(d) FROM k), INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (
  SELECT month, license_number, vehicle_type FROM months JOIN k ON d < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, license_number ORDER BY d DESC, m DESC, vehicle_type DESC) = 1
), p AS (
  SELECT *, lag(vehicle_type) OVER (PARTITION BY license_number ORDER BY month) AS before FROM s
), c AS (
  SELECT month, vehicle_type, count(*) AS vehicles, count(*) FILTER (WHERE before != vehicle_type) AS switched_in FROM p GROUP BY ALL
)
SELECT month, vehicle_type, vehicles, floor((20000 * vehicles + t) / (2 * t)) / 100.0 AS percent, switched_in
FROM (SELECT *, CAST(sum(vehicles) OVER (PARTITION BY month) AS BIGINT) AS t FROM c)
"""


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "vehicle_registry")


def powertrain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle records per powertrain type; blank types form their own category."""
    return powertrain.category_counts(_registry(spark, data_dir))


def powertrain_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each powertrain type's share of all records, as a number and a label."""
    return powertrain.category_shares(powertrain.category_counts(_registry(spark, data_dir)))


def powertrain_shares_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Powertrain shares counting each medallion once, by its latest record."""
    return powertrain.shares_by_vehicle(_registry(spark, data_dir))


def powertrain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, the medallion fleet's powertrain mix and the vehicles that switched type.

    Reads the registry the way it is published, as CSV with a header.
    """
    feed = _registry(spark, data_dir)
    files = land_feed(spark, feed.withColumn("source_file", F.lit("vehicle_registry")), work_path(spark, "landing", "registry", feed_key(data_dir)))
    return powertrain.monthly_history(read_text_csv(spark, files, feed.columns))
