"""The battery simulation against driving every taxi's trips one after another."""

import datetime as dt
import itertools
import random

from cabspark.operators.charging import charging_simulation
from tests.helpers import assert_same_rows, spark_rows

RANGES = [50, 100, 150, 200, 250, 300]
GAPS = (
    "trip_id string, taxi_id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, gap_miles double, trip_distance double"
)


def drive_one_by_one(rows):
    """The expected report from rows of (trip, taxi, pickup, dropoff, gap, miles)."""
    taxis = {taxi: list(g) for taxi, g in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1])}
    for taxi, trips in list(taxis.items()):
        busy = {}
        for _, _, start, end, *_ in trips:
            busy[start.date()] = busy.get(start.date(), 0) + max(0, (end - start).total_seconds() if end else 0)
        if max(busy.values()) > 86400:
            del taxis[taxi]
    report = []
    for size in RANGES:
        short, never, needed, fuel = 0, 0, 0.0, 0.0
        for trips in taxis.values():
            level, latest, before = size, None, short
            for _, _, start, end, gap, miles in trips:
                if latest and start > latest:
                    level = min(size, level + 20 * (start - latest).total_seconds() / 3600)
                need = max(gap or 0, 0) + max(float(miles or 0), 0)
                beyond = max(0, need - level)
                level, needed, fuel, short = max(0, level - need), needed + need, fuel + beyond, short + (beyond > 0.0005)
                latest = max(latest or start, start, end or start)
            never += short == before
        report.append((size, len(taxis), never, sum(map(len, taxis.values())), short, (needed - fuel) / needed if needed else None))
    return report


def test_hours_driven_apart_equal_trips_driven_in_turn(spark):
    rng, rows = random.Random(5), []
    for taxi in "abcdef":
        at = dt.datetime(2015, 3, 1)
        for i in range(150):
            at += dt.timedelta(minutes=rng.choice([0, 3, 20, 45, 300]))
            end = rng.choice([None, at - dt.timedelta(minutes=5), at + dt.timedelta(minutes=rng.randrange(12))])
            rows.append((f"{taxi}{i:03}", taxi, at, end, rng.choice([None, 0.5, 3.0]), rng.choice([None, -4.0, 2.0, 9.5, 70.0, 400.0])))
    # One id for many cars: left out.
    rows += [(f"x{i}", "x", dt.datetime(2015, 3, 1, 8), dt.datetime(2015, 3, 1, 18), 1.0, 1.0) for i in range(3)]
    got = spark_rows(charging_simulation(spark.createDataFrame(rows, GAPS)))
    assert_same_rows(got, drive_one_by_one(rows))
    short = [r[4] for r in sorted(got)]
    assert short == sorted(short, reverse=True) and short[0] > short[-1] > 0


def test_no_trips_give_zeros(spark):
    assert spark_rows(charging_simulation(spark.createDataFrame([], GAPS))) == [(r, 0, 0, 0, 0, None) for r in RANGES]


def test_trips_of_no_taxi_or_time_are_not_reported(spark):
    at = dt.datetime(2015, 3, 1, 8)
    rows = [(f"t{i}", "a", at + dt.timedelta(hours=i), at + dt.timedelta(hours=i, minutes=10), None, 30.0) for i in range(4)]
    rows += rows[:1]  # a trip that comes twice is driven twice
    odd = [("n1", None, at, at, 1.0, 500.0), ("n2", None, None, None, None, None), ("n3", "b", None, None, 1.0, 500.0)]
    assert_same_rows(spark_rows(charging_simulation(spark.createDataFrame(rows + odd, GAPS))), drive_one_by_one(rows))
