"""Shared steps of the jobs: the typed trip tables every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.operators.trips import normalize_chicago, normalize_yellow
from cabspark.sources.catalog import save_table
from cabspark.sources.feeds import read_feed

CHICAGO_TRIP_TABLE = "chicago_trip"
YELLOW_TRIP_TABLE = "yellow_trip"


def chicago_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed Chicago trip table, parsed from the raw feed (lazy)."""
    return normalize_chicago(read_feed(spark, data_dir, "chicago_trips"))


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 2015 yellow-cab trip table, parsed from the raw feed (lazy).

    The generated ``trip_id`` is only stable within one evaluation; jobs
    that use it more than once read the saved table instead.
    """
    return normalize_yellow(read_feed(spark, data_dir, "yellow_2015"))


def saved_chicago_trips(spark: SparkSession, data_dir: str, table: str = CHICAGO_TRIP_TABLE) -> DataFrame:
    """Parse the Chicago feed, save it as a catalog table and return the table."""
    return save_table(chicago_trips(spark, data_dir), table)


def saved_yellow_trips(spark: SparkSession, data_dir: str, table: str = YELLOW_TRIP_TABLE) -> DataFrame:
    """Parse the 2015 yellow-cab feed, save it and return the stored table."""
    return save_table(yellow_trips(spark, data_dir), table)
