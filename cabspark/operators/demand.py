"""Forecasting taxi pickups per area and hour from a weekly rhythm.

An area's hour of the week is expected to see its past mean. Few areas are
busy enough for that mean to be reliable, so it is drawn towards what the
area's total and the whole city's rhythm suggest. How strongly is decided on
the last weeks of the training period.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabspark.functions import cell_key, elapsed_micros, hour_start

WEEK = 7 * 24

#: Weeks of evidence that the city's rhythm may count for; 0 leaves the area's own mean.
STRENGTHS = (0, 1, 2, 4, 8, 16, 32, 64)


def hours_between(start: datetime, end: datetime) -> int:
    return (end - start) // timedelta(hours=1)


def times_seen(hours: int) -> list[int]:
    """How often each hour of the week occurs in ``hours`` hours from the first one on."""
    return [(hours - 1 - slot) // WEEK + 1 for slot in range(WEEK)]


def area_hours(trips: DataFrame, start: datetime, end: datetime, precision: int = 2) -> DataFrame:
    """Trips per pickup area and hour from ``start`` up to ``end``; areas are grid cells at ``precision`` decimals."""
    area = cell_key("pickup_latitude", "pickup_longitude", precision)
    pickup = F.col("pickup_datetime")
    inside = (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz"))
    return (
        trips.where(inside).select(area.alias("area"), hour_start(pickup).alias("hour_start")).where("area is not null")
        .groupBy("area", "hour_start").agg(F.count("*").alias("trips"))
    )


def week_counts(hours: DataFrame, start: datetime, trial: datetime) -> DataFrame:
    """Trips per area and hour of the week (``slot``, counted from ``start``), with those before ``trial`` as ``early``."""
    since = elapsed_micros(F.lit(start).cast("timestamp_ntz"), "hour_start") / 3_600_000_000
    early = F.when(F.col("hour_start") < F.lit(trial).cast("timestamp_ntz"), F.col("trips")).otherwise(0)
    return hours.groupBy("area", F.pmod(F.round(since).cast("int"), F.lit(WEEK)).alias("slot")).agg(
        F.sum("trips").alias("trips"), F.sum(early).alias("early")
    )


def trial_start(end: datetime, weeks: int = 4) -> datetime:
    return end - timedelta(weeks=weeks)


def fit_demand(counts: DataFrame, start: datetime, end: datetime, weeks: int = 4) -> DataFrame:
    """Expected trips of every area in every hour of the week: ``area``, ``slot``, ``expected``.

    ``counts`` are those of :func:`week_counts`, split ``weeks`` weeks before
    ``end``. The city's rhythm is 168 numbers, whatever the size of the data.
    """
    rhythm = {r["slot"]: r for r in counts.groupBy("slot").agg(F.sum("trips").alias("trips"), F.sum("early").alias("early")).collect()}
    areas = counts.groupBy("area").agg(F.sum("trips").alias("all_trips"), F.sum("early").alias("all_early"))
    slots = areas.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot"))
    cells = slots.join(counts, ["area", "slot"], "left").fillna(0, ["trips", "early"])

    def expected(column: str, until: datetime, strength: int) -> Column:
        seen = times_seen(hours_between(start, until))
        total = sum(r[column] for r in rhythm.values()) or 1
        shares = [rhythm[s][column] / total / max(seen[s], 1) if s in rhythm else 0.0 for s in range(WEEK)]
        by_slot = lambda values: F.get(F.array(*map(F.lit, values)), F.col("slot"))
        # The count of the slot, and `strength` more weeks that follow the city's rhythm.
        return (F.col(column) + strength * F.col(f"all_{column}") * by_slot(shares)) / (by_slot([max(s, 1) for s in seen]) + strength)

    def error(strength: int) -> Column:
        # Squared error over the trial weeks, without the part that is equal for all strengths.
        guess = expected("early", trial_start(end, weeks), strength)
        return F.sum(weeks * guess * guess - 2 * guess * (F.col("trips") - F.col("early")))

    errors = cells.agg(*[error(s) for s in STRENGTHS]).first()
    best = min(zip((e or 0.0 for e in errors), STRENGTHS))[1]
    return cells.select("area", "slot", expected("trips", end, best).alias("expected"))


def forecast_demand(model: DataFrame, fitted_from: datetime, start: datetime, end: datetime) -> DataFrame:
    """Expected trips of every area in every hour from ``start`` up to ``end``: ``area``, ``hour_start``, ``forecast``.

    ``fitted_from`` is the start of the model's training period, from which its hours of the week count.
    """
    ahead = F.pmod(F.col("slot") - hours_between(fitted_from, start), F.lit(WEEK))
    first = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=ahead)
    last = F.lit(end - timedelta(hours=1)).cast("timestamp_ntz")
    weekly = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    return model.select("area", F.explode(weekly).alias("hour_start"), F.col("expected").alias("forecast"))
