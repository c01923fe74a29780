"""Demand jobs: where and when taxis will be wanted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators import demand
from cabspark.operators.lineage import staged
from cabspark.plans.common import yellow_trips
from cabspark.sources.catalog import save_table

DEMAND_MODEL_TABLE = "yellow_demand_model"


def demand_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2015, 1, 1), end: datetime = datetime(2015, 6, 1),
    until: datetime = datetime(2015, 7, 1),
) -> DataFrame:
    """Forecast yellow-cab pickups per area and hour from ``end`` up to ``until``, beside what came.

    The model is fitted on the pickups from ``start`` up to ``end`` and saved
    as a table, from which later forecasts can be made without the trips.
    """
    trips = yellow_trips(spark, data_dir)
    counts = demand.week_counts(demand.area_hours(trips, start, end), start, demand.trial_start(end))
    with staged(counts, "week-counts") as counts:
        model = save_table(demand.fit_demand(counts, start, end), DEMAND_MODEL_TABLE)
    ahead = demand.forecast_demand(model, start, end, until)
    came = demand.area_hours(trips, end, until)
    return ahead.join(came, ["area", "hour_start"], "left").select(
        "area", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"), "forecast"
    )
