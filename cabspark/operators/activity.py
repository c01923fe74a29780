"""Daily activity summaries that can be merged: trip counts, and sketches of taxis and trip lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch sizes: taxi counts are within 1 % and quantile ranks within half a point, nearly always.
TAXI_SKETCH, MILES_SKETCH = 14, 800


def summarize_days(trips: DataFrame) -> DataFrame:
    """One summary per pickup date: ``trips``, and sketches of the different ``taxis`` and of ``miles``."""
    return trips.where("pickup_datetime is not null").groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg("taxi_id", TAXI_SKETCH).alias("taxis"),
        F.count("trip_distance").alias("measured"),
        F.kll_sketch_agg_double(F.col("trip_distance").cast("double"), MILES_SKETCH).alias("miles"),
    )


def merge_summaries(summaries: DataFrame, keys: list) -> DataFrame:
    """Summaries combined for equal ``keys``; the trips themselves are not needed."""
    return summaries.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("taxis").alias("taxis"),
        F.sum("measured").alias("measured"), F.kll_merge_agg_double("miles", MILES_SKETCH).alias("miles"),
    )


def report_periods(days: DataFrame) -> DataFrame:
    """Trips, taxis, and median and 95th percentile of miles per month, per year and overall."""
    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
        for name, start in {"month": F.trunc("pickup_date", "month"), "year": F.trunc("pickup_date", "year"), "all": F.lit(None)}.items()
    ])
    first = days.agg(F.min("pickup_date")).scalar()
    merged = merge_summaries(days.withColumn("span", F.explode(periods)), ["span"])
    miles = lambda rank: F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("miles", F.lit(rank)))
    return merged.select(
        "span.period", F.coalesce("span.period_start", first).alias("period_start"), "trips",
        F.hll_sketch_estimate("taxis").alias("taxis"), miles(0.5).alias("median_miles"), miles(0.95).alias("p95_miles"),
    )
