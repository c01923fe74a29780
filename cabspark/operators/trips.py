"""Normalising raw city feeds into the typed 22-column trip table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions import (
    TIMESTAMP_12H,
    TIMESTAMP_ISO,
    blank_to_null,
    cell_key,
    currency_amount,
    elapsed_hours,
    parse_timestamp,
    text_to_decimal,
    text_to_double,
    trim_white,
)
from cabspark.schema import MILES, MONEY, TRIP_COLUMNS, YELLOW_LAYOUTS

CHICAGO_DATASET = "Chicago Taxis"
YELLOW_DATASET = "NYC Yellow Taxi"
YELLOW_COMPANY = "NYC Yellow Cab"


def _zero_money():
    return F.lit(0).cast(MONEY)


def normalize_chicago(raw: DataFrame, precision: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw Chicago rows (all text) into the trip table, one row per row.

    Centroids keep full precision; ``src``/``dst`` are grid cells at
    ``precision`` decimals. Money loses its ``$``. Chicago has no passenger
    count or MTA tax, so those are NULL; the two fees it never charges are 0.
    Columns named in ``keep`` (such as ``source_file``) are carried along.
    """
    pick_lat = text_to_double("pickup_centroid_latitude")
    pick_lon = text_to_double("pickup_centroid_longitude")
    drop_lat = text_to_double("dropoff_centroid_latitude")
    drop_lon = text_to_double("dropoff_centroid_longitude")
    return raw.select(
        F.col("trip_id"),
        blank_to_null("taxi_id").alias("taxi_id"),
        parse_timestamp("trip_start_timestamp", TIMESTAMP_12H).alias("pickup_datetime"),
        parse_timestamp("trip_end_timestamp", TIMESTAMP_12H).alias("dropoff_datetime"),
        pick_lat.alias("pickup_latitude"),
        pick_lon.alias("pickup_longitude"),
        cell_key(pick_lat, pick_lon, precision).alias("src"),
        drop_lat.alias("dropoff_latitude"),
        drop_lon.alias("dropoff_longitude"),
        cell_key(drop_lat, drop_lon, precision).alias("dst"),
        F.lit(None).cast("int").alias("passenger_count"),
        text_to_decimal("trip_miles", MILES.precision, MILES.scale).alias("trip_distance"),
        currency_amount("fare").alias("fare_amount"),
        currency_amount("extras").alias("extra"),
        F.lit(None).cast(MONEY).alias("mta_tax"),
        currency_amount("tips").alias("tip_amount"),
        currency_amount("tolls").alias("tolls_amount"),
        _zero_money().alias("ehail_fee"),
        _zero_money().alias("improvement_surcharge"),
        currency_amount("trip_total").alias("total_amount"),
        F.col("company"),
        F.lit(CHICAGO_DATASET).alias("dataset"),
        *[F.col(c) for c in keep],
    )


def conform_yellow(raw: DataFrame, layout_year: int) -> DataFrame:
    """Rename a yearly yellow-cab layout to the 2015 field names, by position."""
    source = YELLOW_LAYOUTS[layout_year]
    target = YELLOW_LAYOUTS[2015]
    return raw.select([F.col(old).alias(new) for old, new in zip(source, target)])


def normalize_yellow(raw: DataFrame, id_prefix: str | None = "yellow-2015-", precision: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw yellow-cab rows in the 2015 naming into the trip table.

    Yellow feeds carry no trip or taxi id. ``trip_id`` is generated: the
    prefix plus a per-row id that is unique within one evaluation (write
    the table out before joining on it). With ``id_prefix=None`` it is left
    NULL, as streams cannot number rows. Columns named in ``keep`` are carried
    along.
    """
    pick_lat = text_to_double("pickup_latitude")
    pick_lon = text_to_double("pickup_longitude")
    drop_lat = text_to_double("dropoff_latitude")
    drop_lon = text_to_double("dropoff_longitude")

    def money(name: str):
        return text_to_decimal(name, MONEY.precision, MONEY.scale)

    return raw.select(
        (
            F.concat(F.lit(id_prefix), F.monotonically_increasing_id().cast("string"))
            if id_prefix is not None
            else F.lit(None).cast("string")
        ).alias("trip_id"),
        F.lit(None).cast("string").alias("taxi_id"),
        parse_timestamp("tpep_pickup_datetime", TIMESTAMP_ISO).alias("pickup_datetime"),
        parse_timestamp("tpep_dropoff_datetime", TIMESTAMP_ISO).alias("dropoff_datetime"),
        pick_lat.alias("pickup_latitude"),
        pick_lon.alias("pickup_longitude"),
        cell_key(pick_lat, pick_lon, precision).alias("src"),
        drop_lat.alias("dropoff_latitude"),
        drop_lon.alias("dropoff_longitude"),
        cell_key(drop_lat, drop_lon, precision).alias("dst"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        text_to_decimal("trip_distance", MILES.precision, MILES.scale).alias("trip_distance"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        _zero_money().alias("ehail_fee"),
        _zero_money().alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        F.lit(YELLOW_COMPANY).alias("company"),
        F.lit(YELLOW_DATASET).alias("dataset"),
        *[F.col(c) for c in keep],
    )


def yellow_history(raw_by_year: dict[int, DataFrame]) -> DataFrame:
    """Conform, parse and stack yearly yellow-cab layouts, tagging ``source_layout``."""
    parts = [
        normalize_yellow(conform_yellow(raw, year), id_prefix=f"yellow-{year}-").withColumn(
            "source_layout", F.lit(year)
        )
        for year, raw in sorted(raw_by_year.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def union_trip_tables(*tables: DataFrame) -> DataFrame:
    """Stack trip tables by column name, keeping repeated rows."""
    return reduce(DataFrame.unionByName, [t.select(TRIP_COLUMNS) for t in tables])


def latest_versions(raw: DataFrame, key: str | list[str] = "trip_id", version: str = "source_file") -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``version``.

    An aggregation that combines before its shuffle, so a key repeated
    across many parts never gathers its copies into one task before being
    reduced. Rows that tie on the version must be identical.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in raw.columns if c not in keys]
    winner = F.max_by(F.struct(*others), F.col(version)).alias("_row")
    return raw.groupBy(*keys).agg(winner).select(*keys, *[f"_row.{c}" for c in others]).select(raw.columns)


def company_dimension(raw: DataFrame) -> DataFrame:
    """One clean name per raw company text, with the number of its trips.

    Texts name the same company when they are equal after trimming white
    space and upper-casing. Its clean name is its trimmed text with the most
    distinct trips, the first in text order among equals. Missing and blank
    texts have no clean name.
    """
    name = trim_white("company")
    spellings = (
        raw.where(name != "")
        .groupBy(name.alias("_text")).agg(F.count_distinct("trip_id").alias("_trips"))
        .groupBy(F.upper("_text").alias("_key"))
        .agg(F.min_by("_text", F.struct(-F.col("_trips"), "_text")).alias("clean_name"))
    )
    texts = raw.groupBy("company").agg(F.count_distinct("trip_id").alias("trips"))
    return texts.join(spellings, F.upper(name) == F.col("_key"), "left").select("company", "clean_name", "trips")


def late_row_report(trip_times: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per source file, and how many precede its period and by how much they are late.

    ``trip_times`` holds ``feed``, ``source_file`` and ``trip_time``;
    ``files`` one row per landing with ``period_start`` and ``landed_at``, of
    which the earliest counts. A landed file without a period holds
    corrections: all its rows with a time are late. Files that never landed
    have NULL figures. Rows are counted per time before the join, so a large
    file's rows never meet in one task.
    """
    landed = files.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("period_start", "landed_at").alias("period_start"),
        F.lit(True).alias("known"),
    )
    times = trip_times.groupBy("feed", "source_file", "trip_time").agg(F.count(F.lit(1)).alias("rows"))
    early = F.coalesce(F.col("trip_time") < F.col("period_start"), F.col("period_start").isNull())
    late = F.col("known") & F.col("trip_time").isNotNull() & early
    hours = F.when(late, elapsed_hours("trip_time", "landed_at"))
    report = times.join(landed, "source_file", "left").groupBy("feed", "source_file").agg(
        F.sum("rows").alias("trip_rows"),
        F.sum(F.when(late, F.col("rows")).when(F.col("known"), 0)).alias("late_rows"),
        F.sum(hours * F.col("rows")).alias("_hours"),
        F.max(hours).alias("max_hours_late"),
    )
    mean = F.try_divide("_hours", "late_rows")
    return report.select("feed", "source_file", "trip_rows", "late_rows", mean.alias("mean_hours_late"), "max_hours_late")
