"""Demand forecasts against the plain mean per area and hour of the week, and areas without good transit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabspark.operators import demand
from cabspark.plans.demand import DEMAND_MODEL_TABLE, demand_forecast
from cabspark.plans.routes import TRANSIT_GAP_AREAS_SQL, transit_gap_areas
from cabspark.plans.trips import YELLOW_TRIP_TABLE_SQL
from tests.helpers import check_against_sql, duck_rows

# Training pickups per area, weekday and hour over the number of such hours, for every hour of June 2015.
PLAIN_FORECAST_SQL = f"""
WITH t AS (
  SELECT CAST(round(pickup_latitude, 2) AS DECIMAL(38,2))::VARCHAR || ',' || CAST(round(pickup_longitude, 2) AS DECIMAL(38,2))::VARCHAR AS area,
    date_trunc('hour', pickup_datetime) AS h FROM ({YELLOW_TRIP_TABLE_SQL}) WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
), past AS (SELECT area, dayofweek(h) AS d, hour(h) AS o, count(*) AS n FROM t WHERE h >= '2015-01-01' AND h < '2015-06-01' GROUP BY ALL),
hours AS (SELECT unnest(range(TIMESTAMP '2015-01-01', TIMESTAMP '2015-07-01', INTERVAL 1 HOUR)) AS h),
seen AS (SELECT dayofweek(h) AS d, hour(h) AS o, count(*) AS times FROM hours WHERE h < '2015-06-01' GROUP BY ALL),
came AS (SELECT area, h, count(*) AS trips FROM t GROUP BY ALL)
SELECT a.area, hours.h AS hour_start, coalesce(came.trips, 0) AS trips, coalesce(n, 0) / times AS plain
FROM (SELECT DISTINCT area FROM past) a JOIN hours ON hours.h >= '2015-06-01'
JOIN seen ON seen.d = dayofweek(hours.h) AND seen.o = hour(hours.h)
LEFT JOIN past ON past.area = a.area AND past.d = seen.d AND past.o = seen.o
LEFT JOIN came ON came.area = a.area AND came.h = hours.h
"""


def test_forecast_is_no_worse_than_the_plain_mean(spark, sf001):
    plain = {(a, h): (n, p) for a, h, n, p in duck_rows(PLAIN_FORECAST_SQL, sf001, ["area", "hour_start", "trips", "plain"])}
    got = {(r.area, r.hour_start): (r.trips, r.forecast) for r in demand_forecast(spark, sf001).collect()}
    assert got.keys() == plain.keys() and len(got) % 720 == 0
    assert all(got[k][0] == plain[k][0] and got[k][1] >= 0 for k in got)
    error = lambda rows: sum((n - f) ** 2 for n, f in rows.values())
    assert error(got) <= error(plain)
    assert sum(f for _, f in got.values()) == pytest.approx(sum(p for _, p in plain.values()), rel=0.2)
    assert spark.table(DEMAND_MODEL_TABLE).count() == len(got) / 720 * 168


def test_own_mean_where_an_area_is_busy_and_nothing_without_trips(spark):
    start, end = dt.datetime(2015, 1, 1), dt.datetime(2015, 3, 26)  # twelve whole weeks
    # Made up: 40 trips every Thursday at 0:00 in one area, 40 every Friday at 5:00 in the other.
    rows = [("a", start + dt.timedelta(weeks=w), 40) for w in range(12)] + [("b", start + dt.timedelta(weeks=w, hours=29), 40) for w in range(12)]
    hours = spark.createDataFrame(rows, "area string, hour_start timestamp_ntz, trips long")
    model = demand.fit_demand(demand.week_counts(hours, start, demand.trial_start(end)), start, end)
    ahead = demand.forecast_demand(model, start, dt.datetime(2015, 4, 1), dt.datetime(2015, 4, 8))
    busy = {(r.area, r.hour_start): r.forecast for r in ahead.where(F.col("forecast") > 0).collect()}
    assert busy == {("a", dt.datetime(2015, 4, 2)): 40.0, ("b", dt.datetime(2015, 4, 3, 5)): 40.0}
    empty = demand.fit_demand(demand.week_counts(hours.limit(0), start, demand.trial_start(end)), start, end)
    assert empty.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transit_gap_areas_match_sql(spark, folder, request):
    areas = check_against_sql(spark, transit_gap_areas, TRANSIT_GAP_AREAS_SQL, request.getfixturevalue(folder))
    hours = [r.extra_hours for r in areas.collect()]
    assert hours == sorted(hours, reverse=True)
