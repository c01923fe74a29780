"""Readers and writers: CSV round trips, catalog operations, powertrain, validation."""

import pytest

from cabspark.operators.trips import normalize_chicago
from cabspark.schema import CHICAGO_RAW_COLUMNS
from cabspark.sources import catalog
from cabspark.sources.feeds import read_text_csv
from tests.helpers import assert_same_rows, spark_rows


def test_csv_feed_round_trip(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/chicago_trips.parquet")
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("compression", "gzip").csv(f"{scratch}/parts")
    back = read_text_csv(spark, f"{scratch}/parts", CHICAGO_RAW_COLUMNS)
    assert_same_rows(spark_rows(normalize_chicago(back)), spark_rows(normalize_chicago(raw)))


def test_replace_clone_and_delete(spark):
    df = spark.range(0, 10).selectExpr("id", "id % 3 AS k")
    catalog.save_table(df, "t_source")
    catalog.replace_table(spark, spark.table("t_source").where("k <> 0"), "t_source")
    assert spark.table("t_source").count() == 6
    catalog.clone_table(spark, "t_source", "t_clone")
    assert sorted(spark_rows(spark.table("t_clone"))) == sorted(spark_rows(spark.table("t_source")))
    catalog.delete_where(spark, "t_clone", "k = 1")
    assert spark.table("t_clone").count() == 3


def test_share_labels_hand_worked(spark):
    from cabspark.operators import powertrain

    # Category counts recorded for the 2016 medallion registry.
    counts = spark.createDataFrame(
        [("HYB", 1267081), ("LV1", 119), ("CNG", 223), ("DSE", 527), ("", 635431), ("WAV", 69247)],
        "vehicle_type string, records bigint",
    )
    out = {r.vehicle_type: (r.percent, r.percent_label) for r in powertrain.category_shares(counts).collect()}
    assert out["HYB"] == (64.23, "64.23%") and out["LV1"] == (0.01, "0.01%") and out[""] == (32.21, "32.21%")
    assert out["WAV"] == (3.51, "3.51%") and out["DSE"] == (0.03, "0.03%")


def test_share_rounding_is_exact_for_large_totals(spark):
    from cabspark.operators import powertrain

    # 6,423,999,999 of 10^10 records is 64.23999999%: rounds to 64.24, never up past it.
    counts = spark.createDataFrame(
        [("A", 6_423_999_999), ("B", 10_000_000_000 - 6_423_999_999)], "vehicle_type string, records bigint"
    )
    out = {r.vehicle_type: r.percent_label for r in powertrain.category_shares(counts).collect()}
    assert out == {"A": "64.24%", "B": "35.76%"}
    edge = spark.createDataFrame([("A", 642_349_999), ("B", 357_650_001)], "vehicle_type string, records bigint")
    out = {r.vehicle_type: r.percent_label for r in powertrain.category_shares(edge).collect()}
    assert out == {"A": "64.23%", "B": "35.77%"}


def test_extract_writer_refuses_an_existing_folder(spark, scratch):
    from pyspark.errors import AnalysisException

    from cabspark.sources.files import write_gzip_csv

    df = spark.range(3)
    write_gzip_csv(df, f"{scratch}/extract")
    with pytest.raises(AnalysisException):
        write_gzip_csv(df, f"{scratch}/extract")


def test_merge_result_does_not_depend_on_slots(spark, scratch):
    from pyspark.sql import functions as F

    from cabspark.sources.merge import merge_latest

    # Versions 0-4 of 500 keys, one key repeated far more often than the rest.
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"),
        (F.col("id") % 5).alias("v"),
        (F.col("id") % 5 * 10).alias("payload"),
    )
    first, second = rows.where("v < 3"), rows.where("v >= 2")
    results = []
    for slots in (1, 3):
        path = f"{scratch}/slots{slots}"
        merge_latest(spark, path, first, ["k"], "v", buckets=4, slots=slots)
        out = merge_latest(spark, path, second, ["k"], "v", buckets=4, slots=slots)
        results.append(sorted(spark_rows(out.select("k", "v", "payload"))))
    assert results[0] == results[1]
    latest = {}
    for i in range(5000):
        k, v = (7 if i % 3 == 0 else i % 500), i % 5
        latest[k] = max(latest.get(k, -1), v)
    assert results[0] == sorted((k, v, 10 * v) for k, v in latest.items())


def test_delete_where_keeps_rows_with_unknown_predicate(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 99999)], "id int, driving_distance int")
    catalog.save_table(df, "t_results")
    kept = catalog.delete_where(spark, "t_results", "driving_distance = 99999")
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    with catalog.cached(kept) as rows:
        assert rows.count() == 2


def test_single_gzip_csv_is_spread_before_parsing(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/vehicle_registry.parquet")
    raw.coalesce(1).write.option("header", True).option("compression", "gzip").csv(f"{scratch}/registry")
    back = read_text_csv(spark, f"{scratch}/registry", list(raw.columns))
    assert back.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert back.count() == raw.count()


def test_deletes_in_a_row_keep_the_other_rows(spark):
    first = catalog.save_table(spark.range(10), "t_deletes")
    for k in (1, 2, 3):
        left = catalog.delete_where(spark, "t_deletes", f"id = {k}")
    assert sorted(r.id for r in left.collect()) == [0, 4, 5, 6, 7, 8, 9]
    assert first.count() == 10


def test_tables_can_be_defined_again(spark):
    catalog.define_table(spark, "t_again", "id int")
    spark.createDataFrame([(7,)], "id int").write.insertInto("t_again")
    # A session whose catalog is gone takes up the stored rows.
    spark.sql("DROP TABLE t_again")
    catalog.define_table(spark, "t_again", "id int")
    assert [r.id for r in spark.table("t_again").collect()] == [7]
    catalog.drop_table(spark, "t_again")
    catalog.define_table(spark, "t_again", "id int")
    assert spark.table("t_again").count() == 0


def test_feeds_do_not_share_merge_stores(spark, odd, sf001):
    from cabspark.plans import trips

    counts = [trips.chicago_trip_upsert(spark, d).count() for d in (odd, sf001, odd)]
    wanted = [spark.read.parquet(f"{d}/chicago_trips.parquet").select("trip_id").distinct().count() for d in (odd, sf001, odd)]
    assert counts == wanted


def test_merge_without_news_rewrites_nothing(spark, scratch):
    from cabspark.sources.merge import merge_latest

    rows = spark.range(100).selectExpr("id AS k", "1 AS v")
    merge_latest(spark, f"{scratch}/m", rows, key=["k"], version="v", buckets=4)
    before = sorted(spark.read.parquet(f"{scratch}/m").inputFiles())
    merge_latest(spark, f"{scratch}/m", rows, key=["k"], version="v", buckets=4)
    assert sorted(spark.read.parquet(f"{scratch}/m").inputFiles()) == before


def test_first_merge_stores_rows_without_copying_them(spark, scratch, monkeypatch):
    from cabspark.operators import lineage
    from cabspark.sources.merge import merge_latest

    copies, staged = [], lineage.staged
    monkeypatch.setattr(lineage, "staged", lambda df, label: copies.append(label) or staged(df, label))
    # Keys and values that are missing, a row that comes twice, and a key whose only version is missing.
    rows = [("a", "1", "old"), ("a", "2", None), ("a", "2", None), (None, "1", "x"), ("b", None, "y"), ("", "1", "")]
    first = spark.createDataFrame(rows, "k string, v string, payload string")
    wanted = [("a", "2", None), (None, "1", "x"), ("b", None, None), ("", "1", "")]
    assert_same_rows(spark_rows(merge_latest(spark, f"{scratch}/m", first, ["k"], "v", buckets=4).select("k", "v", "payload")), wanted)
    assert copies == []
    second = spark.createDataFrame([("a", "1", "late"), ("", "3", "new")], first.schema)
    out = merge_latest(spark, f"{scratch}/m", second, ["k"], "v", buckets=4).select("k", "v", "payload")
    assert_same_rows(spark_rows(out), [*wanted[:3], ("", "3", "new")])
