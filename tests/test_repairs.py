"""Repaired trips against SQL, and each repair on made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabspark.operators.repairs import repair_chicago, repair_yellow
from cabspark.plans.trips import REPAIRED_TRIPS_SQL, repaired_trip_table
from cabspark.schema import CHICAGO_RAW_COLUMNS, YELLOW_LAYOUTS
from tests.helpers import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_trips_match_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = repaired_trip_table(spark, data)
    assert got.groupBy("trip_id").count().where("count > 1").isEmpty()
    # Generated ids differ; all else is the same.
    columns = [c for c in got.columns if c != "trip_id"]
    assert_same_rows(spark_rows(got.select(columns)), duck_rows(REPAIRED_TRIPS_SQL, data, columns))


def test_each_repair(spark):
    def rows(columns, *values):
        return spark.createDataFrame([[v.get(c) for c in columns] for v in values], ", ".join(f"`{c}` string" for c in columns))

    swapped = {"pickup_centroid_latitude": "-87.63", "pickup_centroid_longitude": "41.88"}
    raw = rows(CHICAGO_RAW_COLUMNS, {"trip_id": "a", "fare": "$1,250.00", "tips": "-$3.00", **swapped}, {"trip_id": "b", "fare": "1,x", "tips": "$2"})
    a, b = repair_chicago(raw).orderBy("trip_id").collect()
    assert a.repairs == ["negative_charge", "swapped_point", "thousands_comma"] and b.repairs == []
    assert (a.fare_amount, a.tip_amount, a.pickup_latitude, a.src) == (Decimal(1250), Decimal(3), 41.88, "41.9,-87.6")
    assert b.fare_amount is None and b.tip_amount == 2

    yellow = rows(YELLOW_LAYOUTS[2015], *[{"fare_amount": "-5", "extra": None}] * 3, {"fare_amount": "5"})
    assert sorted((r.fare_amount, len(r.repairs)) for r in repair_yellow(yellow).collect()) == [(5, 0), (5, 1)]
    assert repair_yellow(yellow).select(F.count_distinct("trip_id")).first()[0] == 2
