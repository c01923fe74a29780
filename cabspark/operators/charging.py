"""Following each taxi's battery through its trips.

A battery's level after a trip depends on all trips before it. Over any run
of trips, the level afterwards is the level before plus a fixed number of
miles, kept between where an empty and where a full battery end up. So each
taxi's hours are reduced to these three figures on their own, the figures are
followed from hour to hour, and every hour's trips are then driven from the
level it starts with. A taxi's hours pass through one task in order, with
their trips; ids that stand for many cars are left out before any driving.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabspark.functions import elapsed_hours, elapsed_micros, hour_start
from cabspark.operators.lineage import cut_lineage
from cabspark.operators.mileage import BATTERY_RANGES_MILES

#: Miles on fuel up to which a trip still counts as driven on battery (rounding of sums).
TOLERANCE = 0.0005


def taxi_hours(gaps: DataFrame, miles_per_hour: float) -> DataFrame:
    """Each taxi's trips per pickup hour, as ``gained`` miles before and ``needed`` miles on each trip.

    Taxis whose trips of one day last more than 24 hours in total are left
    out. A taxi charges from the latest end of its earlier trips to a pickup.
    ``gaps`` that have their ``pickup_hour`` may already lie together by taxi
    and hour, and are then not shuffled for it.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    miles = [F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in ("gap_miles", "trip_distance")]
    hour = F.col("pickup_hour") if "pickup_hour" in gaps.columns else hour_start(pickup)
    trips = gaps.select(
        "taxi_id", "trip_id", "pickup_datetime", hour.alias("hour"), F.greatest(pickup, dropoff).alias("end"),
        (miles[0] + miles[1]).alias("needed"), F.greatest(elapsed_micros(pickup, dropoff), F.lit(0)).alias("busy"),
    )
    order = Window.partitionBy("taxi_id", "hour").orderBy("pickup_datetime", "trip_id")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    in_order = F.array_sort(F.collect_list(F.struct("pickup_datetime", "trip_id", "earlier", "needed")))
    hours = trips.withColumn("earlier", earlier).groupBy("taxi_id", "hour").agg(
        F.transform(in_order, lambda t: F.struct(t["pickup_datetime"], t["earlier"], t["needed"])).alias("trips"),
        F.max("end").alias("end"), F.sum("busy").alias("busy"),
    )
    # Ordered by date and hour, so that one sort serves all of a taxi's and a date's figures.
    taxi, date = Window.partitionBy("taxi_id"), Window.partitionBy("taxi_id", "date")
    before = F.max("end").over(taxi.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1))
    single = (
        hours.withColumn("date", F.to_date("hour")).withColumn("before", before)
        .withColumn("busy", F.sum("busy").over(date)).withColumn("busy", F.max("busy").over(taxi))
        .where(F.coalesce("busy", F.lit(0)) <= 24 * 3_600_000_000)
    )

    def charge(trip: Column) -> Column:
        idle = elapsed_hours(F.greatest(trip["earlier"], F.col("before")), trip["pickup_datetime"])
        gained = miles_per_hour * F.greatest(F.coalesce(idle, F.lit(0.0)), F.lit(0.0))
        return F.struct(gained.alias("gained"), trip["needed"].alias("needed"))

    return single.select("taxi_id", "date", "hour", F.transform("trips", charge).alias("trips"))


def drive(level: Column, size: Column) -> Column:
    """Drive ``trips`` from a battery ``level``: the level after them, trips that ran short, and miles on fuel."""

    def trip(state: Column, t: Column) -> Column:
        left = F.least(state["level"] + t["gained"], size) - t["needed"]
        return F.struct(
            F.greatest(left, F.lit(0.0)).alias("level"),
            (state["short"] + F.when(left < -TOLERANCE, 1).otherwise(0)).cast("long").alias("short"),
            (state["fuel"] + F.greatest(-left, F.lit(0.0))).alias("fuel"),
        )

    start = F.struct(level.cast("double").alias("level"), F.lit(0).cast("long").alias("short"), F.lit(0.0).alias("fuel"))
    return F.aggregate("trips", start, trip)


def starting_levels(hours: DataFrame, ranges: list[int]) -> DataFrame:
    """Add ``levels`` to each taxi's hours: the battery levels (one per range) with which it starts the hour.

    Hours that already lie together by taxi, as those of :func:`taxi_hours`,
    are followed where they are.
    """
    sizes = F.array(*[F.lit(float(r)) for r in ranges])
    added = F.aggregate("trips", F.lit(0.0), lambda total, t: total + t["gained"] - t["needed"])
    effects = hours.select(
        "taxi_id", "date", "hour", "trips", added.alias("added"),
        F.transform(sizes, lambda size: drive(F.lit(0.0), size)["level"]).alias("empty"),
        F.transform(sizes, lambda size: drive(size, size)["level"]).alias("full"),
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taxi, levels = None, []
        for batch in batches:
            found = []
            for name, added, empty, full in zip(*(batch.column(c).to_pylist() for c in ("taxi_id", "added", "empty", "full"))):
                if name != taxi:
                    taxi, levels = name, [float(r) for r in ranges]
                found.append(levels)
                levels = [min(max(level + added, low), high) for level, low, high in zip(levels, empty, full)]
            kept = ["taxi_id", "hour", "trips"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.list_(pa.float64()))], [*kept, "levels"])

    ordered = effects.repartition("taxi_id").sortWithinPartitions("taxi_id", "date", "hour")
    return ordered.mapInArrow(follow, "taxi_id string, hour timestamp_ntz, trips array<struct<gained:double,needed:double>>, levels array<double>")


def charging_simulation(gaps: DataFrame, ranges: list[int] = BATTERY_RANGES_MILES, miles_per_hour: float = 20.0) -> DataFrame:
    """Per battery range: taxis and trips that run short, and the share of miles driven on battery.

    ``gaps`` are the rows of :func:`~cabspark.operators.mileage.miles_between_fares`.
    Every taxi starts fully charged, gains ``miles_per_hour`` while idle, and
    drives on fuel once its battery is empty.
    """
    # Trips without a taxi or a pickup time are not reported.
    driven = starting_levels(taxi_hours(gaps, miles_per_hour), ranges).dropna(subset=["taxi_id", "hour"])
    outcomes = F.array(*[drive(F.col("levels")[i], F.lit(float(r))) for i, r in enumerate(ranges)])
    needed = F.aggregate("trips", F.lit(0.0), lambda total, t: total + t["needed"])
    taxis = driven.select("taxi_id", F.size("trips").alias("trips"), needed.alias("needed"), outcomes.alias("by_range")).groupBy("taxi_id").agg(
        F.sum("trips").alias("trips"), F.sum("needed").alias("needed"),
        *[F.sum(F.col("by_range")[i][c]).alias(f"{c}_{r}") for i, r in enumerate(ranges) for c in ("short", "fuel")],
    )
    # One short row per taxi is kept, so reading the report again follows no trips again.
    taxis = cut_lineage(taxis, "taxi-batteries")
    total = lambda column, zero: F.coalesce(F.sum(column), F.lit(zero))
    totals = taxis.agg(
        F.count("*").alias("taxis"), total("trips", 0).alias("trips"), total("needed", 0.0).alias("needed"),
        *[F.count_if(F.col(f"short_{r}") == 0).alias(f"never_{r}") for r in ranges],
        *[total(f"short_{r}", 0).alias(f"short_{r}") for r in ranges],
        *[total(f"fuel_{r}", 0.0).alias(f"fuel_{r}") for r in ranges],
    )
    rows = [
        F.struct(F.lit(r).alias("range_miles"), *[F.col(f"{c}_{r}").alias(c) for c in ("never", "short", "fuel")]) for r in ranges
    ]
    return totals.select("taxis", "trips", "needed", F.explode(F.array(*rows)).alias("r")).select(
        "r.range_miles", "taxis", F.col("r.never").alias("taxis_never_short"), "trips", F.col("r.short").alias("short_trips"),
        F.try_divide(F.col("needed") - F.col("r.fuel"), "needed").alias("electric_share"),
    )
