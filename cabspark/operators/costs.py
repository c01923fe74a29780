"""What a mile costs: per-mile charges, demand profiles and cleaning counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions import safe_ratio, snap, weekday_name
from cabspark.operators.stats import grouped_lower_medians
from cabspark.schema import CHARGE_COLUMNS, TRIP_COLUMNS

EXTRACT_COLUMNS = [
    "pickup_datetime",
    "passenger_count",
    "dropoff_datetime",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "fare_amount_per_mile",
    "extra_per_mile",
    "mta_tax_per_mile",
    "tip_amount_per_mile",
    "total_amount_per_mile",
]


def positive_latitudes(trips: DataFrame) -> DataFrame:
    """Trips whose pickup and drop-off latitudes are both above 0 (NULL fails)."""
    return trips.where((F.col("pickup_latitude") > 0) & (F.col("dropoff_latitude") > 0))


def per_mile_costs(trips: DataFrame) -> DataFrame:
    """Positive-latitude trips with every charge divided by trip miles.

    A ratio is NULL when the charge or the distance is NULL or the distance
    is 0. Negative charges stay negative.
    """
    kept = positive_latitudes(trips)
    return kept.select(
        *TRIP_COLUMNS,
        *[safe_ratio(c, "trip_distance").alias(f"{c}_per_mile") for c in CHARGE_COLUMNS],
    )


def per_mile_extract(costs: DataFrame) -> DataFrame:
    """Rows with a positive fare per mile, projected to the 12 extract columns."""
    return costs.where(F.col("fare_amount_per_mile") > 0).select(EXTRACT_COLUMNS)


def fare_per_mile(trips: DataFrame):
    return safe_ratio("fare_amount", "trip_distance")


def hourly_od_profile(trips: DataFrame, precision: int = 3, by_day: bool = True) -> DataFrame:
    """Trips and mean fare per mile by pickup hour, weekday, day of month and rounded ends.

    Month is deliberately not a key (3 February and 3 March share groups).
    ``by_day=False`` drops the day of month from the keys.
    """
    pickup = F.col("pickup_datetime")
    keys = [
        F.hour(pickup).alias("hour"),
        weekday_name(pickup).alias("day_of_week"),
    ]
    if by_day:
        keys.append(F.dayofmonth(pickup).alias("day_of_month"))
    keys += [snap(c, precision).alias(c) for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")]
    out = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("number_trips"),
        F.avg(fare_per_mile(trips)).alias("avg_fare_per_mile"),
    )
    first = ["number_trips", "avg_fare_per_mile", "hour", "day_of_week"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per mile by weekday and pickup hour."""
    pickup = F.col("pickup_datetime")
    return trips.groupBy(weekday_name(pickup).alias("day_of_week"), F.hour(pickup).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(fare_per_mile(trips)).alias("avg_fare_per_mile"),
    )


def cleaning_stage_counts(trips: DataFrame, datasets: tuple[str, ...]) -> DataFrame:
    """Rows of each named dataset at each cleaning stage, counted in one pass; 0 for an empty one."""
    lat_ok = (F.col("pickup_latitude") > 0) & (F.col("dropoff_latitude") > 0)
    stages = {
        "all": F.lit(True),
        "positive_distance": F.col("trip_distance") > 0,
        "positive_latitudes": lat_ok,
        "per_mile_extract": lat_ok & (fare_per_mile(trips) > 0),
    }
    rows = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(stage).alias("stage"),
            F.count_if(F.coalesce((F.col("dataset") == dataset) & cond, F.lit(False))).alias("rows"),
        )
        for dataset in datasets
        for stage, cond in stages.items()
    ]
    return trips.agg(F.array(*rows).alias("counts")).select(F.inline("counts"))


def airport_share(trips: DataFrame, latitudes=(40.644, 40.646), longitudes=(-73.783, -73.781)) -> DataFrame:
    """Per weekday and pickup hour: trips that start or end at the airport, and fares per mile.

    The airport is the box of ``latitudes`` and ``longitudes``, bounds
    included; a point with a missing coordinate is not in it.
    """
    def at_airport(end: str):
        return F.col(f"{end}_latitude").between(*latitudes) & F.col(f"{end}_longitude").between(*longitudes)

    airport = F.coalesce(at_airport("pickup"), F.lit(False)) | F.coalesce(at_airport("dropoff"), F.lit(False))
    fare = fare_per_mile(trips)
    pickup = F.col("pickup_datetime")
    counts = trips.groupBy(weekday_name(pickup).alias("day_of_week"), F.hour(pickup).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(airport).alias("airport_trips"),
        F.avg(F.when(airport, fare)).alias("airport_fare_per_mile"),
        F.avg(F.when(~airport, fare)).alias("other_fare_per_mile"),
    )
    share = F.col("airport_trips") / F.col("trips")
    return counts.select(
        "day_of_week", "hour", "trips", "airport_trips", share.alias("airport_share"),
        "airport_fare_per_mile", "other_fare_per_mile",
    )


def city_cost_comparison(trips: DataFrame, longest_band: int = 30) -> DataFrame:
    """Median fare and total per mile for each dataset and whole-mile band of trip length.

    Trips need positive latitudes, distance and fare; those of
    ``longest_band`` miles or more share one band. Medians are exact.
    """
    kept = positive_latitudes(trips).where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    banded = kept.select(
        "dataset",
        F.least(F.floor("trip_distance"), F.lit(longest_band)).cast("int").alias("mile_band"),
        safe_ratio("fare_amount", "trip_distance").alias("median_fare_per_mile"),
        safe_ratio("total_amount", "trip_distance").alias("median_total_per_mile"),
    )
    return grouped_lower_medians(banded, ["dataset", "mile_band"], ["median_fare_per_mile", "median_total_per_mile"])


def yearly_per_mile_costs(history: DataFrame) -> DataFrame:
    """Mean fare, tip and total per mile for each yellow-cab layout year."""
    kept = positive_latitudes(history).where(F.col("trip_distance") > 0)
    return kept.groupBy("source_layout").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(safe_ratio("fare_amount", "trip_distance")).alias("mean_fare_per_mile"),
        F.avg(safe_ratio("tip_amount", "trip_distance")).alias("mean_tip_per_mile"),
        F.avg(safe_ratio("total_amount", "trip_distance")).alias("mean_total_per_mile"),
    )


def company_per_mile_costs(trips: DataFrame, company: str = "company") -> DataFrame:
    """Per operator: trips and mean fare, tip and total per mile.

    Company names are grouped after trimming white space and upper-casing
    (feeds spell one operator several ways); a missing name is ``""``.
    Means are over positive-latitude trips with a positive distance.
    """
    from cabspark.functions import trim_white

    name = F.coalesce(F.upper(trim_white(F.col(company))), F.lit(""))
    kept = positive_latitudes(trips).where(F.col("trip_distance") > 0)
    return kept.groupBy(name.alias("company")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(safe_ratio("fare_amount", "trip_distance")).alias("mean_fare_per_mile"),
        F.avg(safe_ratio("tip_amount", "trip_distance")).alias("mean_tip_per_mile"),
        F.avg(safe_ratio("total_amount", "trip_distance")).alias("mean_total_per_mile"),
    )


def tips_by_payment(trips_with_payment: DataFrame) -> DataFrame:
    """Per payment type: trips, mean tip per mile and the share of trips with a tip.

    Cash tips are usually not recorded, so this shows how far tip figures
    depend on the payment mix. Trips need a positive distance and a fare.
    """
    kept = trips_with_payment.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
    return kept.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(safe_ratio("tip_amount", "trip_distance")).alias("mean_tip_per_mile"),
        (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"),
    )
