"""Comparing travel modes over the enriched sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions import cell_key, elapsed_micros, haversine_miles
from cabspark.operators.routes import MODE_LABELS
from cabspark.schema import TRAVEL_MODES

WIDE_LABELS = [MODE_LABELS[m] for m in TRAVEL_MODES]


def _long_form(wide: DataFrame) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("mode"),
                F.col(f"{label}_distance").alias("distance"),
                F.col(f"{label}_duration").alias("duration"),
            )
            for label in WIDE_LABELS
        ]
    )
    return wide.select("trip_id", F.explode(rows).alias("m")).select("trip_id", "m.*")


def mode_time_summary(wide: DataFrame, modes: DataFrame) -> DataFrame:
    """Per mode: trips with distance and duration, mean duration and distance, overall speed.

    ``modes`` is a one-column table of the mode labels to report.
    """
    long = _long_form(wide).where(F.col("distance").isNotNull() & F.col("duration").isNotNull())
    per_mode = long.groupBy("mode").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration").alias("mean_duration_s"),
        F.avg("distance").alias("mean_distance_m"),
        F.try_divide(F.lit(3.6) * F.sum("distance").cast("double"), F.sum("duration").cast("double")).alias("speed_kmh"),
    )
    out = modes.join(per_mode, "mode", "left")
    return out.select(
        "mode",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        "mean_duration_s",
        "mean_distance_m",
        "speed_kmh",
    )


def mode_time_ratios(wide: DataFrame) -> DataFrame:
    """How much longer transit, cycling and walking take than driving, and the traffic factor."""
    drive = F.col("driving_duration").cast("double")
    return wide.where(F.col("driving_duration") > 0).select(
        "trip_id",
        (F.col("transit_duration") / drive).alias("transit_ratio"),
        (F.col("cycling_duration") / drive).alias("cycling_ratio"),
        (F.col("walking_duration") / drive).alias("walking_ratio"),
        (F.col("driving_duration_in_traffic") / drive).alias("traffic_ratio"),
    )


def straight_line_miles() -> F.Column:
    return haversine_miles("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def fit_mode_durations(valid: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per mode, a least-squares line of duration (s) on straight-line miles.

    Trained on the latest answered lookup of every (trip, mode); one pass of
    per-mode co-moment aggregates.
    """
    latest = (
        metrics.where(F.col("ok") & F.col("duration_s").isNotNull())
        .groupBy("trip_id", "mode")
        .agg(F.max_by("duration_s", "requested_at").alias("duration_s"))
    )
    train = latest.join(valid.select("trip_id", straight_line_miles().alias("x")), "trip_id")
    stats = train.groupBy("mode").agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.avg("x").alias("mx"),
        F.avg(F.col("duration_s").cast("double")).alias("my"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", F.col("duration_s").cast("double")).alias("cxy"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    return stats.select(
        "mode",
        "training_rows",
        slope.alias("seconds_per_mile"),
        (F.col("my") - slope * F.col("mx")).alias("intercept_s"),
    )


def predict_mode_durations(pending: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted duration per mode for trips that were never looked up."""
    modes = F.explode(F.array(*[F.lit(m) for m in TRAVEL_MODES])).alias("mode")
    trips = pending.select("trip_id", straight_line_miles().alias("straight_line_miles"), modes)
    joined = trips.join(F.broadcast(model), "mode", "left")
    return joined.select(
        "trip_id",
        "mode",
        "straight_line_miles",
        F.greatest(F.lit(0.0), F.col("intercept_s") + F.col("seconds_per_mile") * F.col("straight_line_miles")).alias(
            "predicted_duration_s"
        ),
        "training_rows",
    )


def taxi_time_comparison(wide: DataFrame, rides: DataFrame) -> DataFrame:
    """Per pickup hour and mode: how often the looked-up journey beats the taxi, and by how much.

    ``rides`` gives each trip's pickup and drop-off times; trips that lack
    one of them, or whose ride takes no time, are left out.
    """
    taxi = elapsed_micros("pickup_datetime", "dropoff_datetime") / 1_000_000
    timed = rides.select("trip_id", F.hour("pickup_datetime").alias("hour"), taxi.alias("taxi_s")).where("taxi_s > 0")
    compared = (
        _long_form(wide).where(F.col("duration").isNotNull()).join(timed, "trip_id")
        .groupBy("hour", "mode")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("duration") < F.col("taxi_s")).alias("faster_trips"),
            (F.avg(F.col("duration") - F.col("taxi_s")) / 60).alias("mean_extra_minutes"),
        )
    )
    share = F.col("faster_trips") / F.col("trips")
    return compared.select("hour", "mode", "trips", "faster_trips", share.alias("faster_share"), "mean_extra_minutes")


def transit_gap_areas(wide: DataFrame, trips: DataFrame, precision: int = 2) -> DataFrame:
    """Pickup areas by the time that all their taxi riders would lose by transit, most first.

    The mean extra time comes from an area's looked-up trips, its weight from
    all ``trips`` picked up there. Areas without a looked-up trip are absent.
    """
    extra = F.col("transit_duration") - F.col("driving_duration")
    area = cell_key("origin_latitude", "origin_longitude", precision)
    sampled = (
        wide.where(extra.isNotNull()).groupBy(area.alias("area"))
        .agg(F.count("*").alias("sampled_trips"), (F.avg(extra) / 60).alias("mean_extra_minutes")).where("area is not null")
    )
    riders = trips.groupBy(cell_key("pickup_latitude", "pickup_longitude", precision).alias("area")).agg(F.count("*").alias("trips"))
    return (
        sampled.join(riders, "area", "left").fillna(0, ["trips"])
        .withColumn("extra_hours", F.col("trips") * F.col("mean_extra_minutes") / 60)
        .select("area", "sampled_trips", "mean_extra_minutes", "trips", "extra_hours")
        .orderBy(F.desc("extra_hours"), "area")
    )
