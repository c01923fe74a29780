"""Allocation, samples and gap-free numbering."""

import math

import pytest
from pyspark.sql import functions as F

from cabspark.operators import sampling
from cabspark.plans import sampling as sampling_jobs
from tests.helpers import check_against_sql


def test_allocation_hand_worked(spark):
    # Published city and fleet weights of the original study.
    fleets = spark.createDataFrame(
        [("nyc_yellow", "New York", "yellow", 146087462), ("nyc_green", "New York", "green", 19233765),
         ("chicago_taxi", "Chicago", "taxi", 1), ("unpublished", "Chicago", "limo", None)],
        "stratum string, city string, fleet string, trips bigint",
    )
    population = spark.createDataFrame([("New York", 8550405), ("Chicago", 2720546)], "city string, population bigint")
    out = {r.stratum: r.target for r in sampling.sample_allocation(fleets, population).collect()}
    assert abs(out["nyc_yellow"] - 12569.32) < 0.01
    assert abs(out["nyc_green"] - 1654.87) < 0.01
    assert abs(out["chicago_taxi"] - 4525.81) < 0.01
    assert out["unpublished"] is None


@pytest.mark.parametrize("job,sql", [
    (sampling_jobs.sample_allocation, sampling_jobs.SAMPLE_ALLOCATION_SQL),
    (sampling_jobs.combine_fleets, sampling_jobs.COMBINE_FLEETS_SQL),
    (sampling_jobs.sequential_ids, sampling_jobs.SEQUENTIAL_IDS_SQL),
    (sampling_jobs.quota_batches, sampling_jobs.QUOTA_BATCHES_SQL),
    (sampling_jobs.sample_summary, sampling_jobs.SAMPLE_SUMMARY_SQL),
], ids=["allocation", "combine", "ids", "batches", "summary"])
def test_sampling_jobs_match_sql(spark, odd, job, sql):
    check_against_sql(spark, job, sql, odd)


def test_sequential_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 16):
        out = sampling.sequential_ids(df.repartition(parts), ["k"], partitions=parts)
        rows = out.collect()
        assert sorted(r.seq for r in rows) == list(range(1, 5001))
        assert all(r.seq == r.k + 1 for r in rows)


def test_quota_batches_of_625(spark):
    ordered = spark.range(1, 14219).select(F.col("id").alias("trip_id"), F.col("id").alias("position"))
    sizes = {r.batch: r["count"] for r in sampling.quota_batches(ordered).groupBy("batch").count().collect()}
    assert len(sizes) == 23 and sizes[23] == 468 and all(sizes[b] == 625 for b in range(1, 23))


def _within(n, p, got):
    return abs(got - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_bernoulli_sample_size_and_rows(spark):
    df = spark.range(0, 20000)
    for p in (0.0, 0.1, 0.5, 1.0):
        got = sampling.bernoulli_sample(df, p, seed=100).count()
        assert _within(20000, p, got)
    assert sampling.keep_fraction(0, 10.0) == 0.0 and sampling.keep_fraction(10, 100.0) == 1.0


def test_stratified_sample_per_stratum(spark):
    strata = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("stratum"), "id"
    )
    out = sampling.stratified_sample(strata, {"a": 0.2, "b": 0.05}, seed=7)
    got = {r.stratum: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert _within(10000, 0.2, got["a"]) and _within(20000, 0.05, got["b"])


def test_bernoulli_job_is_a_sub_multiset(spark, odd):
    sample = sampling_jobs.bernoulli_sample(spark, odd)
    full = sampling.sample_projection(spark.read.parquet(f"{odd}/yellow_2015.parquet"))
    assert sample.exceptAll(full).count() == 0


def test_sampling_jobs_keep_a_small_share_of_large_feeds(spark, odd, scratch):
    # The odd feeds repeated, so that each holds several times its target.
    for name, copies in (("yellow_2015", 12), ("chicago_trips", 3)):
        feed = spark.read.parquet(f"{odd}/{name}.parquet")
        feed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy").write.parquet(f"{scratch}/{name}.parquet")
    for name in ("fleet_volumes", "city_population"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    targets = {r.stratum: r.target for r in sampling_jobs.sample_allocation(spark, scratch).collect()}
    raw = spark.read.parquet(f"{scratch}/yellow_2015.parquet")
    n = raw.count()
    assert targets["nyc_yellow"] / n < 0.5
    sample = sampling_jobs.bernoulli_sample(spark, scratch)
    assert _within(n, targets["nyc_yellow"] / n, sample.count())
    assert sample.exceptAll(sampling.sample_projection(raw)).count() == 0
    strata = sampling_jobs.stratified_sample(spark, scratch)
    got = {r.stratum: r["count"] for r in strata.groupBy("stratum").count().collect()}
    sizes = {"nyc_yellow": n, "chicago_taxi": spark.read.parquet(f"{scratch}/chicago_trips.parquet").count()}
    for stratum, size in sizes.items():
        assert targets[stratum] / size < 0.5
        assert _within(size, targets[stratum] / size, got[stratum])
