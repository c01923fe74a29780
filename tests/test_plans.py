"""Physical-plan properties the jobs rely on at scale."""

from cabspark.operators.trips import latest_versions
from cabspark.plans import costs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_combined_before_the_shuffle(spark):
    # A third of the rows are copies of one key.
    hot = spark.range(0, 3000).selectExpr("CASE WHEN id % 3 = 0 THEN 'hot' ELSE CAST(id AS STRING) END AS k",
                                          "CAST(id % 7 AS STRING) AS v", "id AS payload")
    out = latest_versions(hot, "k", "v")
    assert "partial_max_by" in _plan(out)
    assert out.where("k = 'hot'").count() == 1


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(costs.hourly_od_profile(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "tpep_pickup_datetime" in scan and "fare_amount" in scan
    for unused in ("VendorID", "RateCodeID", "store_and_fwd_flag", "payment_type", "tolls_amount"):
        assert unused not in scan
    assert "partial_count" in plan or "partial_avg" in plan
