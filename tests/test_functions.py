"""Column expressions on hand-worked values."""

import datetime

from pyspark.sql import functions as F

from cabspark.functions import (
    TIMESTAMP_12H,
    cell_key,
    format_point,
    split_point,
    currency_amount,
    elapsed_hours,
    haversine_miles,
    legacy_speed_index,
    parse_timestamp,
    safe_ratio,
    shift_near,
    shift_weeks,
)
from cabspark.operators.routes import route_metrics


def test_currency_amount_removes_only_dollar_signs(spark):
    df = spark.createDataFrame([("-$2.50",), ("$1,200.00",), ("$12.25",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(currency_amount("s")).collect()]
    assert [None if v is None else float(v) for v in got] == [-2.5, None, 12.25, None, None]


def test_twelve_hour_clock_parses_midnight_and_noon(spark):
    df = spark.createDataFrame(
        [("03/31/2015 12:15:00 AM",), ("03/31/2015 12:15:00 PM",), ("junk",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_timestamp("s", TIMESTAMP_12H)).collect()]
    assert got == [datetime.datetime(2015, 3, 31, 0, 15), datetime.datetime(2015, 3, 31, 12, 15), None, None]


def test_parse_keeps_wall_clock_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/08/2015 02:30:00 AM",)], "s string")
        assert df.select(parse_timestamp("s", TIMESTAMP_12H)).first()[0] == datetime.datetime(2015, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cell_key_has_fixed_decimals_and_a_separator(spark):
    df = spark.createDataFrame([(40.75, -73.9996), (-0.0004, 1.0), (None, 1.0), (41.85, -87.65)], "a double, b double")
    got = [r[0] for r in df.select(cell_key("a", "b", 3)).collect()]
    assert got == ["40.750,-74.000", "0.000,1.000", None, "41.850,-87.650"]
    one = [r[0] for r in df.select(cell_key("a", "b", 1)).collect()]
    assert one[3] == "41.9,-87.7"


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 4.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, 0.25, None]


def test_speed_and_legacy_index_examples(spark):
    rows = [
        (datetime.datetime(2015, 1, 1, 10, 15), datetime.datetime(2015, 1, 1, 10, 45), 10.0),
        (datetime.datetime(2015, 1, 1, 23, 50), datetime.datetime(2015, 1, 2, 0, 10), 5.0),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, miles double")
    out = df.select(
        (F.col("miles") / elapsed_hours("p", "d")).alias("mph"), legacy_speed_index("p", "d", "miles").alias("idx")
    ).collect()
    assert abs(out[0].mph - 20.0) < 1e-9 and abs(out[0].idx - 4.475) < 1e-9
    assert abs(out[1].mph - 15.0) < 1e-9 and abs(out[1].idx - (-2.766667)) < 1e-6


def test_week_shifts(spark):
    df = spark.createDataFrame([(datetime.datetime(2015, 1, 8, 23, 15, 29),)], "t timestamp_ntz")
    row = df.select(shift_weeks("t", 156).alias("a"), shift_near("t", "2017-03-01 00:00:00").alias("b")).first()
    assert row.a == datetime.datetime(2018, 1, 4, 23, 15, 29)
    assert row.b == datetime.datetime(2017, 3, 9, 23, 15, 29)


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(40.0, -74.0, 41.0, -74.0)], "a double, b double, c double, d double")
    miles = df.select(haversine_miles("a", "b", "c", "d")).first()[0]
    assert abs(miles - 69.09) < 0.01


def test_response_metrics_fall_back_to_null(spark):
    # Invented lookup answers, shaped like the routing service's replies.
    log = spark.createDataFrame(
        [
            (1, "driving", datetime.datetime(2017, 3, 1), '{"rows":[]}', None),
            (2, "driving", datetime.datetime(2017, 3, 1), "junk", None),
            (3, "walking", datetime.datetime(2017, 3, 1), None, "timeout"),
            (4, "driving", datetime.datetime(2017, 3, 1),
             '{"rows":[{"elements":[{"distance":{"value":10},"duration":{"value":20}}]}]}', None),
            (4, "driving", datetime.datetime(2017, 3, 1),
             '{"rows":[{"elements":[{"distance":{"value":10},"duration":{"value":20}}]}]}', None),
        ],
        "trip_id bigint, mode string, requested_at timestamp_ntz, response string, error string",
    )
    got = {r.trip_id: r for r in route_metrics(log).collect()}
    assert len(got) == 4
    assert got[1].distance_m is None and not got[1].ok
    assert got[2].distance_m is None and got[3].error == "timeout"
    assert (got[4].distance_m, got[4].duration_s, got[4].duration_in_traffic_s, got[4].ok) == (10, 20, None, True)


def test_point_text_round_trip(spark):
    df = spark.createDataFrame([(40.75, -73.99), (None, 1.0)], "lat double, lon double")
    text = df.select(format_point("lat", "lon").alias("p"))
    back = text.select(*split_point("p")).collect()
    assert text.first().p == "40.75,-73.99" and tuple(back[0]) == (40.75, -73.99)
    assert text.collect()[1].p is None and tuple(back[1]) == (None, None)
