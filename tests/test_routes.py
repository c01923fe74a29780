"""Travel-time enrichment against reference SQL, merges and the daily job."""

import json

import pytest
from pyspark.sql import functions as F

from cabspark.operators import routes as route_ops
from cabspark.plans import routes
from cabspark.session import feed_key
from tests.helpers import assert_same_rows, check_against_sql, spark_rows

SQL_JOBS = [
    (routes.route_requests, routes.ROUTE_REQUESTS_SQL),
    (routes.route_metrics, routes.ROUTE_METRICS_SQL),
    (routes.travel_times_wide, routes.TRAVEL_TIMES_WIDE_SQL),
    (routes.enrich_next_batch, routes.ENRICH_NEXT_BATCH_SQL),
    (routes.pending_trips, routes.PENDING_TRIPS_SQL),
    (routes.retry_candidates, routes.RETRY_CANDIDATES_SQL),
    (routes.route_attempt_merge, routes.ROUTE_ATTEMPT_MERGE_SQL),
    (routes.lookup_summary, routes.LOOKUP_SUMMARY_SQL),
    (routes.failed_lookup_cleanup, routes.FAILED_LOOKUP_CLEANUP_SQL),
    (routes.results_backup, routes.RESULTS_BACKUP_SQL),
    (routes.sample_database_export, routes.SAMPLE_DATABASE_EXPORT_SQL),
    (routes.tables_export, routes.TABLES_EXPORT_SQL),
    (routes.mode_time_summary, routes.MODE_TIME_SUMMARY_SQL),
    (routes.mode_time_ratios, routes.MODE_TIME_RATIOS_SQL),
    (routes.departure_check, routes.DEPARTURE_CHECK_SQL),
    (routes.taxi_time_comparison, routes.TAXI_TIME_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_route_jobs_match_sql(spark, odd, job, sql):
    check_against_sql(spark, job, sql, odd)


def test_merge_is_order_and_split_independent(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/route_responses.parquet")
    whole = route_ops.merge_attempts(spark, f"{scratch}/whole", log)
    late, early = log.randomSplit([0.5, 0.5], seed=3)
    route_ops.merge_attempts(spark, f"{scratch}/split", late)
    route_ops.merge_attempts(spark, f"{scratch}/split", early)
    split = route_ops.merge_attempts(spark, f"{scratch}/split", log)
    assert_same_rows(spark_rows(split.select(whole.columns)), spark_rows(whole))


def test_tables_export_counts_lines(spark, odd):
    out = {r.table_name: r.rows for r in routes.tables_export(spark, odd).collect()}
    assert out["green_sample"] == spark.read.parquet(f"{odd}/green_sample.parquet").count()
    assert out["taxis"] == out["green_sample"] + spark.read.parquet(f"{odd}/yellow_sample.parquet").count()


def test_daily_enrichment_resumes_without_repeats(spark, odd):
    calls = []

    def provider(req):
        # Made-up answers: walking always fails, other modes get a fixed route.
        if req["mode"] == "walking":
            raise RuntimeError("no route")
        calls.append(req["trip_id"])
        return json.dumps({"rows": [{"elements": [{"distance": {"value": 1000}, "duration": {"value": 60}}]}]})

    table = "test_attempt_log"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    first = routes.run_enrichment_day(spark, odd, provider, log_table=table, quota=40, results_table="test_results")
    assert spark.table("test_results").columns[:2] == ["trip_id", "origin_latitude"]
    assert first == {"requests_sent": 40, "quota_left": 0}
    second = routes.run_enrichment_day(spark, odd, provider, log_table=table, quota=40, results_table="test_results")
    log = spark.table(table)
    assert log.count() == 80 and second["requests_sent"] == 40
    assert log.groupBy("trip_id", "mode").count().where("count > 1").count() == 0
    assert log.where(F.col("mode") == "walking").where(F.col("error").isNull()).count() == 0


def test_each_enrichment_call_goes_on_with_the_following_trips(spark, scratch, sf001):
    for name in ("green_sample", "yellow_sample", "route_responses"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        # Hardly any lookup is logged, so several days are pending.
        (rows.where("trip_id % 40 = 0") if name == "route_responses" else rows).write.parquet(f"{scratch}/{name}.parquet")
    pending = [r.trip_id for r in sorted(routes.pending_trips(spark, scratch).collect(), key=lambda r: r.position)]
    for day in (0, 1):
        sent = routes.enrich_next_batch(spark, scratch)
        assert {r.trip_id for r in sent.collect()} == set(pending[625 * day:625 * (day + 1)])
    log = spark.table(f"{routes.ATTEMPT_LOG_TABLE}_{feed_key(scratch)}")
    assert log.count() == log.select("trip_id", "mode").distinct().count() == 4 * len(pending[:1250])
    assert log.where("response is not null").count() and log.where("(response is null) != (error is not null)").count() == 0


def test_mode_time_prediction_covers_pending_trips(spark, odd):
    pred = routes.mode_time_prediction(spark, odd)
    pending = routes.pending_trips(spark, odd)
    assert pred.count() == 4 * pending.count()
    assert pred.where("predicted_duration_s < 0").count() == 0


def test_duration_model_beats_the_mean_on_held_out_trips(spark, odd):
    from cabspark.operators import modes, sampling
    from cabspark.plans.sampling import combined_samples

    valid = sampling.valid_trips(combined_samples(spark, odd))
    metrics = route_ops.route_metrics(spark.read.parquet(f"{odd}/route_responses.parquet"))
    held = F.pmod(F.xxhash64("trip_id"), F.lit(5)) == 0
    model = modes.fit_mode_durations(valid.where(~held), metrics)
    test_trips = valid.where(held)
    predicted = modes.predict_mode_durations(test_trips, model)
    truth = (
        metrics.where("ok AND duration_s IS NOT NULL")
        .groupBy("trip_id", "mode")
        .agg(F.max_by("duration_s", "requested_at").alias("actual"))
    )
    train_mean = (
        truth.join(valid.where(~held).select("trip_id"), "trip_id")
        .groupBy("mode").agg(F.avg("actual").alias("mean_s"))
    )
    scored = predicted.join(truth, ["trip_id", "mode"]).join(train_mean, "mode")
    errors = scored.agg(
        F.avg(F.abs(F.col("predicted_duration_s") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("mean_s") - F.col("actual"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errors.n > 20 and errors.model < errors.baseline


def test_campaign_resumes_after_a_stop_and_then_sends_nothing(spark, scratch):
    # Made-up samples and answers: 1,300 trips need three daily runs.
    time = F.lit("2015-01-08 23:15:29")
    trips = spark.range(1, 1301).select("id", time.alias("pickup_datetime"), time.alias("dropoff_datetime"), *[
        F.lit(1.5).cast("float").alias(c) for c in (
            "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
            "trip_distance", "fare_amount", "tip_amount", "total_amount")
    ], F.lit(1).alias("passenger_count"))
    answer = json.dumps({"rows": [{"elements": [{"distance": {"value": 1000}, "duration": {"value": 60}}]}]})
    log = spark.range(1, 1001).select(
        F.col("id").alias("trip_id"), F.lit("driving").alias("mode"), F.lit("2017-03-01").cast("timestamp_ntz").alias("requested_at"),
        F.lit(answer).alias("response"), F.lit(None).cast("string").alias("error"))
    trips.write.parquet(f"{scratch}/yellow_sample.parquet")
    trips.limit(0).write.parquet(f"{scratch}/green_sample.parquet")
    log.write.parquet(f"{scratch}/route_responses.parquet")
    assert [r.run for r in routes.enrichment_campaign(spark, scratch, runs=1).collect()] == [1]
    rest = sorted(routes.enrichment_campaign(spark, scratch).collect())
    assert [(r.run, r.trips, r.driving_faults, r.walking_faults, r.stored_trips, r.remaining_quota) for r in rest] == [
        (1, 625, 0, 625, 625, 0), (2, 625, 250, 625, 375, 0), (3, 50, 50, 50, 0, 2300)]
    sent = [t.name for t in spark.catalog.listTables() if t.name.startswith(routes.CAMPAIGN_LOG_TABLE)]
    before = {name: spark.table(name).count() for name in sent}
    assert 5200 in before.values()
    assert sorted(routes.enrichment_campaign(spark, scratch).collect()) == rest
    assert {name: spark.table(name).count() for name in sent} == before


def test_campaign_matches_sql(spark, odd):
    check_against_sql(spark, routes.enrichment_campaign, routes.ENRICHMENT_CAMPAIGN_SQL, odd)
