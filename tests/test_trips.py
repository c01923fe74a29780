"""Trip tables and mileage against reference SQL, on clean and odd data."""

import pytest
from cabspark.plans import trips
from tests.helpers import assert_same_rows, check_against_sql, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chicago_trip_table_matches_sql(spark, folder, request):
    check_against_sql(spark, trips.chicago_trip_table, trips.CHICAGO_TRIP_TABLE_SQL, request.getfixturevalue(folder))


def test_upsert_matches_sql_and_is_idempotent(spark, odd):
    first = spark_rows(check_against_sql(spark, trips.chicago_trip_upsert, trips.CHICAGO_TRIP_UPSERT_SQL, odd))
    again = trips.chicago_trip_upsert(spark, odd)
    assert_same_rows(spark_rows(again), first)
    assert again.groupBy("trip_id").count().where("count > 1").count() == 0


def test_yellow_tables_have_distinct_ids_and_sql_values(spark, odd):
    table = trips.yellow_trip_table(spark, odd)
    assert table.select("trip_id").distinct().count() == table.count()
    cols = [c for c in table.columns if c != "trip_id"]
    expected = duck_rows(trips.YELLOW_TRIP_TABLE_SQL, odd, cols)
    assert_same_rows(spark_rows(table.select(cols)), expected)
    history = trips.yellow_history_table(spark, odd)
    assert history.select("trip_id").distinct().count() == history.count()
    sizes = {r.source_layout: r["count"] for r in history.groupBy("source_layout").count().collect()}
    for year in (2013, 2014, 2015):
        assert sizes[year] == spark.read.parquet(f"{odd}/yellow_{year}.parquet").count()


def test_city_union_keeps_every_row(spark, odd):
    union = trips.city_trip_union(spark, odd)
    assert union.count() == trips.chicago_trips(spark, odd).count() + trips.yellow_trips(spark, odd).count()
    assert union.select("trip_id").distinct().count() == union.select("trip_id", "dataset").distinct().count()


def test_first_trips_order(spark, odd):
    rows = trips.first_trips(spark, odd).collect()
    assert len(rows) == 20
    times = [r.pickup_datetime for r in rows]
    assert times == sorted(times, key=lambda t: (t is None, t))
