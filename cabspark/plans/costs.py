"""Cost jobs: per-mile charges, extracts, summaries, medians, demand profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType, TimestampNTZType

from cabspark.functions import text_to_decimal
from cabspark.operators import costs, stats
from cabspark.operators.trips import union_trip_tables, yellow_history
from cabspark.plans.common import chicago_trips, yellow_trips
from cabspark.plans.trips import CHICAGO_TRIP_TABLE_SQL, YELLOW_TRIP_TABLE_SQL
from cabspark.schema import CHARGE_COLUMNS, PER_MILE_COLUMNS
from cabspark.session import work_path
from cabspark.sources.feeds import read_feed
from cabspark.sources.files import read_csv_export, write_gzip_csv

EXTRACT_SCHEMA = StructType(
    [
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        *[StructField(c, DoubleType()) for c in costs.EXTRACT_COLUMNS[3:]],
    ]
)

# Typed 2015 yellow-cab rows reduced to the columns the cost reports use,
# with coordinates rounded from their text (DuckDB SQL).
_YELLOW_COST_ROWS = r"""
SELECT
  CAST(try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_datetime,
  CAST(try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dropoff_datetime,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
  TRY_CAST(pickup_latitude AS DOUBLE) AS pickup_latitude,
  TRY_CAST(pickup_longitude AS DOUBLE) AS pickup_longitude,
  TRY_CAST(dropoff_latitude AS DOUBLE) AS dropoff_latitude,
  TRY_CAST(dropoff_longitude AS DOUBLE) AS dropoff_longitude,
  CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(38,16)), 3) AS DOUBLE) AS pickup_latitude_3,
  CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(38,16)), 3) AS DOUBLE) AS pickup_longitude_3,
  CAST(round(TRY_CAST(dropoff_latitude AS DECIMAL(38,16)), 3) AS DOUBLE) AS dropoff_latitude_3,
  CAST(round(TRY_CAST(dropoff_longitude AS DECIMAL(38,16)), 3) AS DOUBLE) AS dropoff_longitude_3,
  CAST(TRY_CAST(trip_distance AS DECIMAL(14,3)) AS DOUBLE) AS miles,
  CAST(TRY_CAST(fare_amount AS DECIMAL(14,2)) AS DOUBLE) AS fare,
  CAST(TRY_CAST(extra AS DECIMAL(14,2)) AS DOUBLE) AS extra,
  CAST(TRY_CAST(mta_tax AS DECIMAL(14,2)) AS DOUBLE) AS mta_tax,
  CAST(TRY_CAST(tip_amount AS DECIMAL(14,2)) AS DOUBLE) AS tip,
  CAST(TRY_CAST(tolls_amount AS DECIMAL(14,2)) AS DOUBLE) AS tolls,
  CAST(TRY_CAST(total_amount AS DECIMAL(14,2)) AS DOUBLE) AS total
FROM yellow_2015
"""

# Trips and mean fare per mile by hour, weekday, day of month and rounded ends.
HOURLY_OD_PROFILE_SQL = f"""
SELECT count(*) AS number_trips,
  avg(fare / NULLIF(miles, 0)) AS avg_fare_per_mile,
  hour(pickup_datetime) AS hour,
  dayname(pickup_datetime) AS day_of_week,
  day(pickup_datetime) AS day_of_month,
  pickup_latitude_3 AS pickup_latitude, pickup_longitude_3 AS pickup_longitude,
  dropoff_latitude_3 AS dropoff_latitude, dropoff_longitude_3 AS dropoff_longitude
FROM ({_YELLOW_COST_ROWS})
GROUP BY ALL
"""

# Trips and mean fare per mile by weekday and hour.
HOURLY_DEMAND_SQL = f"""
SELECT dayname(pickup_datetime) AS day_of_week, hour(pickup_datetime) AS hour,
  count(*) AS trips, avg(fare / NULLIF(miles, 0)) AS avg_fare_per_mile
FROM ({_YELLOW_COST_ROWS})
GROUP BY ALL
"""

# The 12-column extract of positive-latitude trips with positive fare per mile.
PER_MILE_EXTRACT_SQL = f"""
SELECT pickup_datetime, passenger_count, dropoff_datetime,
  pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
  fare / NULLIF(miles, 0) AS fare_amount_per_mile,
  extra / NULLIF(miles, 0) AS extra_per_mile,
  mta_tax / NULLIF(miles, 0) AS mta_tax_per_mile,
  tip / NULLIF(miles, 0) AS tip_amount_per_mile,
  total / NULLIF(miles, 0) AS total_amount_per_mile
FROM ({_YELLOW_COST_ROWS})
WHERE pickup_latitude > 0 AND dropoff_latitude > 0 AND fare / NULLIF(miles, 0) > 0
"""

# The same extract for Chicago, from the raw feed.
CHICAGO_PER_MILE_EXTRACT_SQL = r"""
WITH t AS (
  SELECT
    CAST(try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS pickup_datetime,
    CAST(try_strptime(trip_end_timestamp, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS dropoff_datetime,
    TRY_CAST(pickup_centroid_latitude AS DOUBLE) AS pickup_latitude,
    TRY_CAST(pickup_centroid_longitude AS DOUBLE) AS pickup_longitude,
    TRY_CAST(dropoff_centroid_latitude AS DOUBLE) AS dropoff_latitude,
    TRY_CAST(dropoff_centroid_longitude AS DOUBLE) AS dropoff_longitude,
    CAST(TRY_CAST(trip_miles AS DECIMAL(14,3)) AS DOUBLE) AS miles,
    CAST(TRY_CAST(replace(fare, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS fare,
    CAST(TRY_CAST(replace(extras, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS extra,
    CAST(TRY_CAST(replace(tips, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS tip,
    CAST(TRY_CAST(replace(trip_total, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS total
  FROM chicago_trips
)
SELECT pickup_datetime, CAST(NULL AS INTEGER) AS passenger_count, dropoff_datetime,
  pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
  fare / NULLIF(miles, 0) AS fare_amount_per_mile,
  extra / NULLIF(miles, 0) AS extra_per_mile,
  CAST(NULL AS DOUBLE) AS mta_tax_per_mile,
  tip / NULLIF(miles, 0) AS tip_amount_per_mile,
  total / NULLIF(miles, 0) AS total_amount_per_mile
FROM t
WHERE pickup_latitude > 0 AND dropoff_latitude > 0 AND fare / NULLIF(miles, 0) > 0
"""

_PER_MILE_ROWS = f"""
SELECT *,
  fare / NULLIF(miles, 0) AS fare_amount_per_mile, extra / NULLIF(miles, 0) AS extra_per_mile,
  mta_tax / NULLIF(miles, 0) AS mta_tax_per_mile, tip / NULLIF(miles, 0) AS tip_amount_per_mile,
  tolls / NULLIF(miles, 0) AS tolls_amount_per_mile, 0 / NULLIF(miles, 0) AS ehail_fee_per_mile,
  0 / NULLIF(miles, 0) AS improvement_surcharge_per_mile, total / NULLIF(miles, 0) AS total_amount_per_mile
FROM ({_YELLOW_COST_ROWS})
WHERE pickup_latitude > 0 AND dropoff_latitude > 0
"""

# Count, mean, sample standard deviation, min and max of every per-mile charge.
COST_SUMMARY_SQL = f"""
WITH p AS ({_PER_MILE_ROWS})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM p"
    for c in PER_MILE_COLUMNS
)

# Exact lower medians of each charge over complete, paid trips.
CHARGE_MEDIANS_EXACT_SQL = f"""
WITH p AS ({_PER_MILE_ROWS}),
c AS (
  SELECT * FROM p
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND pickup_longitude IS NOT NULL AND dropoff_longitude IS NOT NULL
    AND pickup_latitude_3 IS NOT NULL AND pickup_longitude_3 IS NOT NULL
    AND dropoff_latitude_3 IS NOT NULL AND dropoff_longitude_3 IS NOT NULL
    AND miles IS NOT NULL AND fare IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
    AND tip IS NOT NULL AND tolls IS NOT NULL AND total IS NOT NULL
    AND fare_amount_per_mile IS NOT NULL AND extra_per_mile IS NOT NULL AND mta_tax_per_mile IS NOT NULL
    AND tip_amount_per_mile IS NOT NULL AND tolls_amount_per_mile IS NOT NULL
    AND ehail_fee_per_mile IS NOT NULL AND improvement_surcharge_per_mile IS NOT NULL
    AND total_amount_per_mile IS NOT NULL AND total > 0
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS charge, count(*) AS rows, CAST(quantile_disc({expr}, 0.5) AS DECIMAL(14,2)) AS median FROM c"
    for name, expr in [
        ("fare_amount", "fare"), ("extra", "extra"), ("mta_tax", "mta_tax"), ("tip_amount", "tip"),
        ("tolls_amount", "tolls"), ("ehail_fee", "0.0"), ("improvement_surcharge", "0.0"), ("total_amount", "total"),
    ]
)

# Least-squares line of fare against miles over trips with positive fare per mile.
FARE_REGRESSION_SQL = f"""
WITH p AS ({_PER_MILE_ROWS}), d AS (SELECT miles AS x, fare AS y FROM p WHERE fare_amount_per_mile > 0),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy FROM d)
SELECT
  CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN 1 - (vy - cxy * cxy / vx) / vy END AS r2,
  n AS rows
FROM m
"""


def _layout_rows(table: str, year: int, lat: str, dlat: str, miles: str, fare: str, tip: str, total: str) -> str:
    return (
        f"SELECT {year} AS source_layout, TRY_CAST({lat} AS DOUBLE) AS plat, TRY_CAST({dlat} AS DOUBLE) AS dlat, "
        f"CAST(TRY_CAST({miles} AS DECIMAL(14,3)) AS DOUBLE) AS miles, "
        f"CAST(TRY_CAST({fare} AS DECIMAL(14,2)) AS DOUBLE) AS fare, "
        f"CAST(TRY_CAST({tip} AS DECIMAL(14,2)) AS DOUBLE) AS tip, "
        f"CAST(TRY_CAST({total} AS DECIMAL(14,2)) AS DOUBLE) AS total FROM {table}"
    )


# Fare, tip and total per mile for each yellow-cab layout year.
YEARLY_PER_MILE_COSTS_SQL = f"""
WITH t AS (
  {_layout_rows("yellow_2013", 2013, "Start_Lat", "End_Lat", "Trip_Distance", "Fare_Amt", "Tip_Amt", "Total_Amt")}
  UNION ALL
  {_layout_rows("yellow_2014", 2014, "pickup_latitude", "dropoff_latitude", "trip_distance", "fare_amount", "tip_amount", "total_amount")}
  UNION ALL
  {_layout_rows("yellow_2015", 2015, "pickup_latitude", "dropoff_latitude", "trip_distance", "fare_amount", "tip_amount", "total_amount")}
)
SELECT source_layout, count(*) AS trips, avg(fare / miles) AS mean_fare_per_mile,
  avg(tip / miles) AS mean_tip_per_mile, avg(total / miles) AS mean_total_per_mile
FROM t WHERE plat > 0 AND dlat > 0 AND miles > 0 GROUP BY source_layout
"""


def per_mile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-latitude NYC trips with every charge per mile."""
    return costs.per_mile_costs(yellow_trips(spark, data_dir))


def per_mile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the NYC per-mile extract as gzip CSV (never over an existing folder) and read it back."""
    extract = costs.per_mile_extract(costs.per_mile_costs(yellow_trips(spark, data_dir)))
    path = work_path(spark, "exports", "per_mile_extract", unique=True)
    write_gzip_csv(extract, path)
    return read_csv_export(spark, path, EXTRACT_SCHEMA)


def chicago_per_mile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same extract for Chicago trips, written as gzip CSV and read back."""
    extract = costs.per_mile_extract(costs.per_mile_costs(chicago_trips(spark, data_dir)))
    path = work_path(spark, "exports", "chicago_per_mile_extract", unique=True)
    write_gzip_csv(extract, path)
    return read_csv_export(spark, path, EXTRACT_SCHEMA)


def hourly_od_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC demand and fare per mile by hour, weekday, day of month and rounded ends."""
    return costs.hourly_od_profile(yellow_trips(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC trips and fare per mile by weekday and hour."""
    return costs.hourly_demand(yellow_trips(spark, data_dir))


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of each per-mile charge."""
    per_mile = costs.per_mile_costs(yellow_trips(spark, data_dir))
    return stats.describe_columns(per_mile, PER_MILE_COLUMNS)


def charge_medians(spark: SparkSession, data_dir: str, relative_error: float = 0.25) -> DataFrame:
    """Approximate median fare and tip of complete, paid NYC trips."""
    paid = stats.complete_paid(costs.per_mile_costs(yellow_trips(spark, data_dir)))
    return stats.approx_medians(paid, {"fare_median": "fare_amount", "tip_median": "tip_amount"}, relative_error)


def charge_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of every charge over complete, paid NYC trips."""
    paid = stats.complete_paid(costs.per_mile_costs(yellow_trips(spark, data_dir)))
    return stats.lower_medians(paid, CHARGE_COLUMNS)


def per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every per-mile charge of NYC trips."""
    per_mile = costs.per_mile_costs(yellow_trips(spark, data_dir))
    return stats.quantile_table(per_mile, PER_MILE_COLUMNS)


def yearly_per_mile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare, tip and total per mile for the 2013, 2014 and 2015 yellow-cab layouts."""
    raws = {year: read_feed(spark, data_dir, f"yellow_{year}") for year in (2013, 2014, 2015)}
    return costs.yearly_per_mile_costs(yellow_history(raws))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight line of fare against miles over trips with positive fare per mile."""
    per_mile = costs.per_mile_costs(yellow_trips(spark, data_dir))
    kept = per_mile.where(F.col("fare_amount_per_mile") > 0)
    return stats.linear_fit(kept, "trip_distance", "fare_amount")


# Per Chicago operator (normalised name): trips and mean charges per mile.
COMPANY_PER_MILE_COSTS_SQL = r"""
WITH t AS (
  SELECT coalesce(upper(regexp_replace(company, '^\s+|\s+$', '', 'g')), '') AS company,
    TRY_CAST(pickup_centroid_latitude AS DOUBLE) AS plat, TRY_CAST(dropoff_centroid_latitude AS DOUBLE) AS dlat,
    CAST(TRY_CAST(trip_miles AS DECIMAL(14,3)) AS DOUBLE) AS miles,
    CAST(TRY_CAST(replace(fare, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS fare,
    CAST(TRY_CAST(replace(tips, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS tip,
    CAST(TRY_CAST(replace(trip_total, '$', '') AS DECIMAL(14,2)) AS DOUBLE) AS total
  FROM chicago_trips
)
SELECT company, count(*) AS trips, avg(fare / miles) AS mean_fare_per_mile, avg(tip / miles) AS mean_tip_per_mile,
  avg(total / miles) AS mean_total_per_mile
FROM t WHERE plat > 0 AND dlat > 0 AND miles > 0 GROUP BY company
"""

# Per 2015 yellow-cab payment code: trips, tip per mile and share of tipped trips.
TIPS_BY_PAYMENT_SQL = r"""
WITH t AS (
  SELECT payment_type,
    CAST(TRY_CAST(trip_distance AS DECIMAL(14,3)) AS DOUBLE) AS miles,
    TRY_CAST(fare_amount AS DECIMAL(14,2)) AS fare,
    CAST(TRY_CAST(tip_amount AS DECIMAL(14,2)) AS DOUBLE) AS tip
  FROM yellow_2015
)
SELECT payment_type, count(*) AS trips, avg(tip / miles) AS mean_tip_per_mile,
  CAST(count(*) FILTER (WHERE tip > 0) AS DOUBLE) / count(*) AS tipped_share
FROM t WHERE miles > 0 AND fare IS NOT NULL GROUP BY payment_type
"""

# Per weekday and pickup hour: airport trips and fares per mile there and elsewhere.
AIRPORT_SHARE_SQL = f"""
WITH t AS (
  SELECT *, coalesce(pickup_latitude BETWEEN 40.644 AND 40.646 AND pickup_longitude BETWEEN -73.783 AND -73.781, false)
    OR coalesce(dropoff_latitude BETWEEN 40.644 AND 40.646 AND dropoff_longitude BETWEEN -73.783 AND -73.781, false) AS airport
  FROM ({_YELLOW_COST_ROWS})
)
SELECT dayname(pickup_datetime) AS day_of_week, hour(pickup_datetime) AS hour, count(*) AS trips,
  count(*) FILTER (WHERE airport) AS airport_trips,
  CAST(count(*) FILTER (WHERE airport) AS DOUBLE) / count(*) AS airport_share,
  avg(fare / NULLIF(miles, 0)) FILTER (WHERE airport) AS airport_fare_per_mile,
  avg(fare / NULLIF(miles, 0)) FILTER (WHERE NOT airport) AS other_fare_per_mile
FROM t GROUP BY 1, 2
"""

# Per city and whole-mile band of trip length: median fare and total per mile.
CITY_COST_COMPARISON_SQL = f"""
WITH t AS (
  SELECT dataset, pickup_latitude, dropoff_latitude, trip_distance, fare_amount, total_amount FROM ({CHICAGO_TRIP_TABLE_SQL})
  UNION ALL
  SELECT dataset, pickup_latitude, dropoff_latitude, trip_distance, fare_amount, total_amount FROM ({YELLOW_TRIP_TABLE_SQL})
)
SELECT dataset, CAST(least(floor(trip_distance), 30) AS INTEGER) AS mile_band, count(*) AS trips,
  quantile_disc(CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE), 0.5) AS median_fare_per_mile,
  quantile_disc(CAST(total_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE), 0.5) AS median_total_per_mile
FROM t WHERE pickup_latitude > 0 AND dropoff_latitude > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2
"""


def airport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NYC trips from or to the airport by weekday and hour, with fares per mile."""
    return costs.airport_share(yellow_trips(spark, data_dir))


def city_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a taxi mile costs in New York and Chicago at equal trip length."""
    return costs.city_cost_comparison(union_trip_tables(yellow_trips(spark, data_dir), chicago_trips(spark, data_dir)))


def company_per_mile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago fare, tip and total per mile for each operator."""
    return costs.company_per_mile_costs(chicago_trips(spark, data_dir))


def tips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC tip per mile and tipped share by payment type (cash tips go unrecorded).

    The trip table does not keep the payment code, so the few fields needed
    are parsed from the feed as the trip table parses them.
    """
    raw = read_feed(spark, data_dir, "yellow_2015")
    typed = raw.select(
        "payment_type",
        text_to_decimal("trip_distance", 14, 3).alias("trip_distance"),
        text_to_decimal("fare_amount", 14, 2).alias("fare_amount"),
        text_to_decimal("tip_amount", 14, 2).alias("tip_amount"),
    )
    return costs.tips_by_payment(typed)
