"""The typed trip table and the raw feed layouts it is built from."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)
MILES = DecimalType(14, 3)

# The 22 columns every city's trips are normalised to, in table order.
TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("taxi_id", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("src", StringType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dst", StringType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", MILES),
        StructField("fare_amount", MONEY),
        StructField("extra", MONEY),
        StructField("mta_tax", MONEY),
        StructField("tip_amount", MONEY),
        StructField("tolls_amount", MONEY),
        StructField("ehail_fee", MONEY),
        StructField("improvement_surcharge", MONEY),
        StructField("total_amount", MONEY),
        StructField("company", StringType()),
        StructField("dataset", StringType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Charges that are divided by miles in the cost analysis, in report order.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]
PER_MILE_COLUMNS = [f"{c}_per_mile" for c in CHARGE_COLUMNS]

# Raw Chicago trip feed: every field is text.
CHICAGO_RAW_COLUMNS = [
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "source_file",
]
CHICAGO_RAW_SCHEMA = StructType([StructField(c, StringType()) for c in CHICAGO_RAW_COLUMNS])

# NYC yellow-cab header layouts. The same 18 fields appear in the same
# positions under three sets of names; 2015 is the target naming.
YELLOW_LAYOUTS = {
    2015: [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "pickup_longitude", "pickup_latitude", "RateCodeID",
        "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
    ],
    2014: [
        "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
        "trip_distance", "pickup_longitude", "pickup_latitude", "rate_code",
        "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
        "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount",
    ],
    2013: [
        "vendor_name", "Trip_Pickup_DateTime", "Trip_Dropoff_DateTime", "Passenger_Count",
        "Trip_Distance", "Start_Lon", "Start_Lat", "Rate_Code",
        "store_and_forward", "End_Lon", "End_Lat", "Payment_Type",
        "Fare_Amt", "surcharge", "mta_tax", "Tip_Amt", "Tolls_Amt", "Total_Amt",
    ],
}
YELLOW_RAW_SCHEMA = StructType([StructField(c, StringType()) for c in YELLOW_LAYOUTS[2015]])

# Travel modes of the travel-time lookups, in report order.
TRAVEL_MODES = ["driving", "transit", "bicycling", "walking"]
