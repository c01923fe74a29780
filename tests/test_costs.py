"""Cost reports against reference SQL and their allowed error bounds."""

import pytest
from pyspark.sql import functions as F

from cabspark.operators import costs as cost_ops
from cabspark.operators import stats
from cabspark.plans import costs
from cabspark.plans.common import yellow_trips
from tests.helpers import check_against_sql

EXACT = [
    (costs.per_mile_extract, costs.PER_MILE_EXTRACT_SQL),
    (costs.chicago_per_mile_extract, costs.CHICAGO_PER_MILE_EXTRACT_SQL),
    (costs.hourly_od_profile, costs.HOURLY_OD_PROFILE_SQL),
    (costs.hourly_demand, costs.HOURLY_DEMAND_SQL),
    (costs.cost_summary, costs.COST_SUMMARY_SQL),
    (costs.charge_medians_exact, costs.CHARGE_MEDIANS_EXACT_SQL),
    (costs.fare_regression, costs.FARE_REGRESSION_SQL),
    (costs.company_per_mile_costs, costs.COMPANY_PER_MILE_COSTS_SQL),
    (costs.yearly_per_mile_costs, costs.YEARLY_PER_MILE_COSTS_SQL),
    (costs.tips_by_payment, costs.TIPS_BY_PAYMENT_SQL),
    (costs.airport_share, costs.AIRPORT_SHARE_SQL),
    (costs.city_cost_comparison, costs.CITY_COST_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_cost_reports_match_sql(spark, odd, job, sql):
    check_against_sql(spark, job, sql, odd)


def test_per_mile_costs_keep_negative_charges(spark, odd):
    per_mile = costs.per_mile_costs(spark, odd)
    assert per_mile.where("pickup_latitude <= 0 OR dropoff_latitude <= 0").count() == 0
    assert per_mile.where("fare_amount < 0 AND fare_amount_per_mile >= 0 AND trip_distance > 0").count() == 0


def _rank_bounds(values, v):
    return sum(x < v for x in values), sum(x <= v for x in values)


def test_charge_medians_within_their_error(spark, odd):
    row = costs.charge_medians(spark, odd).first()
    paid = stats.complete_paid(cost_ops.per_mile_costs(yellow_trips(spark, odd)))
    for out, col in (("fare_median", "fare_amount"), ("tip_median", "tip_amount")):
        values = [float(r[0]) for r in paid.select(col).collect()]
        n = len(values)
        below, at_or_below = _rank_bounds(values, row[out])
        assert row[out] in values and below <= 0.75 * n and at_or_below >= 0.25 * n


def test_per_mile_quantiles_within_their_error(spark, odd):
    per_mile = cost_ops.per_mile_costs(yellow_trips(spark, odd))
    table = costs.per_mile_quantiles(spark, odd).collect()
    assert len(table) == 24
    cache = {}
    for row in table:
        if row.column_name not in cache:
            cache[row.column_name] = [r[0] for r in per_mile.select(row.column_name).dropna().collect()]
        values = cache[row.column_name]
        n = len(values)
        if n == 0:
            assert row.value is None
            continue
        below, at_or_below = _rank_bounds(values, row.value)
        assert row.value in values
        assert below <= row.q * n + 0.001 * n and at_or_below >= row.q * n - 0.001 * n


def test_yearly_per_mile_costs_cover_three_layouts(spark, odd):
    out = {r.source_layout: r for r in costs.yearly_per_mile_costs(spark, odd).collect()}
    assert set(out) == {2013, 2014, 2015}
    assert all(r.trips > 0 and r.mean_fare_per_mile is not None for r in out.values())


def test_linear_fit_recovers_a_line(spark):
    df = spark.createDataFrame([(float(x), 2.5 + 3.0 * x) for x in range(10)], "x double, y double")
    row = stats.linear_fit(df, "x", "y").first()
    assert abs(row.intercept - 2.5) < 1e-9 and abs(row.slope - 3.0) < 1e-9 and abs(row.r2 - 1.0) < 1e-9
    flat = stats.linear_fit(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double"), "x", "y").first()
    assert flat.slope is None and flat.rows == 2


def test_describe_columns_is_numeric(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "a double")
    row = stats.describe_columns(df, ["a"]).first()
    assert (row["count"], row.mean, row["min"], row["max"]) == (2, 2.0, 1.0, 3.0)
    assert abs(row.stddev - 2 ** 0.5) < 1e-12
    assert F is not None


def test_per_mile_costs_and_first_trips_match_sql_without_ids(spark, odd):
    from cabspark.plans.trips import YELLOW_TRIP_TABLE_SQL, first_trips
    from cabspark.schema import CHARGE_COLUMNS, TRIP_COLUMNS
    from tests.helpers import assert_same_rows, duck_rows, spark_rows

    cols = [c for c in TRIP_COLUMNS if c != "trip_id"]
    ratios = ", ".join(
        f"CAST({c} AS DOUBLE) / NULLIF(CAST(trip_distance AS DOUBLE), 0) AS {c}_per_mile" for c in CHARGE_COLUMNS
    )
    per_mile_sql = (
        f"SELECT *, {ratios} FROM ({YELLOW_TRIP_TABLE_SQL}) WHERE pickup_latitude > 0 AND dropoff_latitude > 0"
    )
    got = costs.per_mile_costs(spark, odd)
    keep = [c for c in got.columns if c != "trip_id"]
    assert_same_rows(spark_rows(got.select(keep)), duck_rows(per_mile_sql, odd, keep))
    order = "pickup_datetime, dropoff_datetime, src, dst, trip_distance, total_amount"
    first_sql = f"SELECT * FROM ({YELLOW_TRIP_TABLE_SQL}) ORDER BY " + ", ".join(
        f"{c} ASC NULLS LAST" for c in order.split(", ")
    ) + " LIMIT 20"
    assert_same_rows(spark_rows(first_trips(spark, odd).select(cols)), duck_rows(first_sql, odd, cols))


def test_grouped_medians_with_ties_gaps_and_negative_values(spark):
    rows = [("a", v) for v in (-3.0, 0.004, 0.004, 0.001, 9.0, None)] + [("b", 2.0), ("b", 1.0), ("c", None)]
    out = stats.grouped_lower_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], ["v"])
    assert {r.k: (r.trips, r.v) for r in out.collect()} == {"a": (6, 0.004), "b": (2, 1.0), "c": (1, None)}


def test_cleaning_counts_name_an_empty_dataset(spark, odd):
    trips = yellow_trips(spark, odd)
    out = cost_ops.cleaning_stage_counts(trips, ("NYC Yellow Taxi", "Chicago Taxis")).collect()
    assert len(out) == 8 and {r.rows for r in out if r.dataset == "Chicago Taxis"} == {0}
