"""Histories that grow by what is new: landed files, monthly loads, daily summaries and the fleet mix."""

import os

import pytest

from cabspark.plans import fleet, streams, trips
from cabspark.schema import TRIP_COLUMNS
from cabspark.sources import catalog
from tests.helpers import assert_same_rows, check_against_sql, duck_rows, spark_rows


def copy_part(spark, source: str, target: str, name: str, condition: str) -> None:
    spark.read.parquet(f"{source}/{name}.parquet").where(condition).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_fleet_mix_by_month_matches_sql(spark, folder, request):
    check_against_sql(spark, fleet.powertrain_history, fleet.POWERTRAIN_HISTORY_SQL, request.getfixturevalue(folder))


def test_chicago_rows_added_later_reach_the_stream(spark, odd, scratch):
    copy_part(spark, odd, scratch, "chicago_trips", "trip_id < '8'")
    assert streams.stream_chicago_ingest(spark, scratch).count() == spark.read.parquet(f"{scratch}/chicago_trips.parquet").count()
    copy_part(spark, odd, scratch, "chicago_trips", "trip_id >= '8'")
    got = streams.stream_chicago_ingest(spark, scratch)
    assert_same_rows(spark_rows(got), duck_rows(trips.CHICAGO_TRIP_TABLE_SQL, odd, TRIP_COLUMNS))


def exact_periods(rows: list) -> dict:
    periods: dict = {}
    for day, taxi, miles in rows:
        for key in (("month", day.replace(day=1)), ("year", day.replace(month=1, day=1)), ("all", min(r[0] for r in rows))):
            periods.setdefault(key, []).append((taxi, miles))
    return periods


def test_unfinished_table_versions_are_never_taken_up(spark, scratch):
    name = "test_versions"
    catalog.save_table(spark.range(3), name)
    done = catalog.latest_version(spark, name)
    # Made up for the test: a later version whose write was cut off.
    cut_off = f"{catalog.table_location(spark, name)}/v99999999999999999999"
    spark.range(9).write.parquet(cut_off)
    os.remove(f"{cut_off.removeprefix('file:')}/_SUCCESS")
    spark.sql(f"DROP TABLE {name}")
    assert catalog.latest_version(spark, name) == done
    catalog.define_table(spark, name, "id long")
    assert spark.table(name).count() == 3


def test_old_table_versions_of_this_run_are_removed(spark):
    name, folders = "test_old_versions", []
    for i in range(5):
        rows = catalog.save_table(spark.range(i + 1), name, keep=2)
        folders.append(catalog.latest_version(spark, name))
    assert rows.count() == 5 and spark.read.parquet(folders[-2]).count() == 4
    assert [os.path.exists(f.removeprefix("file:")) for f in folders] == [False] * 3 + [True] * 2
