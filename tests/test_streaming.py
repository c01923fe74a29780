"""Streaming jobs: restarts and arrival order do not change the final tables."""

import os

import pytest
from pyspark.sql import functions as F

from cabspark.plans import streams
from cabspark.plans.routes import ROUTE_ATTEMPT_MERGE_SQL
from cabspark.plans.streams import (
    STREAM_DAILY_REVISIONS_SQL,
    STREAM_HOURLY_DEMAND_SQL,
    stream_daily_revisions,
    stream_hourly_demand,
    stream_route_attempts,
)
from cabspark.plans.trips import CHICAGO_TRIP_TABLE_SQL, CHICAGO_TRIP_UPSERT_SQL
from cabspark.schema import CHICAGO_RAW_SCHEMA, TRIP_COLUMNS
from cabspark.session import feed_key, work_path
from cabspark.streaming import jobs, revisions
from tests.helpers import assert_same_rows, check_against_sql, duck_rows, spark_rows


def _land(spark, data_dir, landing, parts):
    raw = spark.read.parquet(f"{data_dir}/chicago_trips.parquet").where(F.col("source_file").isin(parts))
    (
        raw.write.mode("append").partitionBy("source_file").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(landing)
    )


def _parts(spark, data_dir):
    return sorted(r[0] for r in spark.read.parquet(f"{data_dir}/chicago_trips.parquet").select("source_file").distinct().collect())


def test_ingest_survives_a_restart(spark, odd, scratch):
    parts = _parts(spark, odd)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, odd, landing, parts[: len(parts) // 2])
    jobs.ingest_chicago(spark, jobs.chicago_parts(spark, landing, 2), table, ckpt).awaitTermination()
    _land(spark, odd, landing, parts[len(parts) // 2:])
    jobs.ingest_chicago(spark, jobs.chicago_parts(spark, landing, 2), table, ckpt).awaitTermination()
    got = spark.read.parquet(table).select(TRIP_COLUMNS)
    assert_same_rows(spark_rows(got), duck_rows(CHICAGO_TRIP_TABLE_SQL, odd, TRIP_COLUMNS))


def test_upsert_with_newest_part_first(spark, odd, scratch):
    parts = _parts(spark, odd)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    _land(spark, odd, landing, parts[::-1][: len(parts) // 2])
    jobs.upsert_chicago(spark, jobs.chicago_parts(spark, landing, 1), store, ckpt, buckets=8).awaitTermination()
    _land(spark, odd, landing, parts[::-1][len(parts) // 2:])
    jobs.upsert_chicago(spark, jobs.chicago_parts(spark, landing, 1), store, ckpt, buckets=8).awaitTermination()
    got = jobs.read_store(spark, store, TRIP_COLUMNS)
    assert_same_rows(spark_rows(got), duck_rows(CHICAGO_TRIP_UPSERT_SQL, odd, TRIP_COLUMNS))


def test_hourly_demand_stream_matches_sql(spark, odd):
    got = stream_hourly_demand(spark, odd)
    assert_same_rows(spark_rows(got), duck_rows(STREAM_HOURLY_DEMAND_SQL, odd, got.columns))
    # A second call finds nothing new and keeps the counts.
    assert_same_rows(spark_rows(stream_hourly_demand(spark, odd)), spark_rows(got))


def test_route_attempt_stream_matches_batch_merge(spark, odd):
    got = stream_route_attempts(spark, odd)
    assert_same_rows(spark_rows(got), duck_rows(ROUTE_ATTEMPT_MERGE_SQL, odd, got.columns))


def test_daily_revisions_match_sql_and_a_second_call_adds_none(spark, sf001):
    got = spark_rows(check_against_sql(spark, stream_daily_revisions, STREAM_DAILY_REVISIONS_SQL, sf001))
    assert_same_rows(spark_rows(stream_daily_revisions(spark, sf001)), got)


def test_daily_revisions_whatever_the_batches(spark, odd, scratch):
    # Split parts, a restart, and the newest parts first give the same revisions.
    parts = _parts(spark, odd)
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    for some in (parts[len(parts) // 2:], parts[: len(parts) // 2], parts[:3]):
        _land(spark, odd, landing, some)
        revisions.daily_revisions_stream(spark, jobs.chicago_parts(spark, landing, 40), store, ckpt).awaitTermination()
    got = revisions.read_revisions(spark, store)
    assert_same_rows(spark_rows(got), duck_rows(STREAM_DAILY_REVISIONS_SQL, odd, got.columns))


@pytest.mark.parametrize("name", ["chicago_upsert", "daily_revisions", "chicago_ingest"])
def test_a_backlog_of_many_parts_is_one_batch(spark, scratch, name):
    # Made-up trips: one per part, on the same day.
    known = {"trip_start_timestamp": "01/05/2015 10:00:00 AM", "trip_end_timestamp": "01/05/2015 10:30:00 AM", "trip_miles": "4.5", "fare": "$12.00"}
    part = F.format_string("part_%03d.csv", "id")
    values = {"trip_id": F.concat(F.lit("t"), "id"), "taxi_id": F.concat(F.lit("taxi"), "id"), "source_file": part} | {c: F.lit(v) for c, v in known.items()}
    columns = [values.get(c, F.lit(None).cast("string")).alias(c) for c in dict.fromkeys([*CHICAGO_RAW_SCHEMA.names, "source_file"])]
    spark.range(30).select(columns).write.parquet(f"{scratch}/chicago_trips.parquet")
    assert getattr(streams, f"stream_{name}")(spark, scratch).count() == 30
    commits = os.listdir(f"{work_path(spark, 'streams', name, feed_key(scratch))}/checkpoint/commits".removeprefix("file:"))
    assert [c for c in commits if c.isdigit()] == ["0"]
