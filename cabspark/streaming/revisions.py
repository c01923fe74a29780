"""Daily trip figures published as parts stream in, with a log of every revision.

A trip may come again in a later part, with corrections. What a part changes
is what its version of each trip adds to one date, less what the version
before took part in. Changes are stored per part and date, so figures after
any part are sums over them, in whatever batches the parts were read.

Nothing is held between batches. A batch reads the stored versions of its own
trips and the changes of its own dates; a date without news costs nothing,
and a late row finds what it needs in the store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabspark.operators.lineage import staged
from cabspark.operators.trips import normalize_chicago
from cabspark.streaming.jobs import BATCH_COLUMN, start_query

FIGURES = {"trips": "bigint", "fare_miles": "decimal(24,3)", "fares": "decimal(24,2)"}
VERSION_DDL = "trip_id STRING, source_file STRING, pickup_date DATE, fare_miles DECIMAL(14,3), fares DECIMAL(14,2)"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} BIGINT")  # the first batch


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file", "pickup_date").agg(*[F.sum(c).cast(t).alias(c) for c, t in FIGURES.items()])


def daily_changes(versions: DataFrame) -> DataFrame:
    """What each part changes in the figures of each date, from one row per trip and part."""
    figures = F.struct("pickup_date", F.coalesce("fare_miles", F.lit(0)).alias("fare_miles"), F.coalesce("fares", F.lit(0)).alias("fares"))
    earlier = F.lag(figures).over(Window.partitionBy("trip_id").orderBy("source_file"))
    both = versions.select("source_file", figures.alias("now"), earlier.alias("before"))

    def signed(name: str, sign: int):
        return F.struct(
            F.col(name)["pickup_date"].alias("pickup_date"), F.lit(sign).alias("trips"),
            *[(F.col(name)[c] * sign).cast(FIGURES[c]).alias(c) for c in ("fare_miles", "fares")],
        )

    steps = both.select("source_file", F.explode(F.array(signed("now", 1), signed("before", -1))).alias("step"))
    return _sums(steps.select("source_file", "step.*").where("pickup_date is not null"))


def number_revisions(changes: DataFrame) -> DataFrame:
    """Figures of each date after each part that touched it; ``revision`` counts those that changed them (``changed``)."""
    so_far = Window.partitionBy("pickup_date").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    changed = (F.col("trips") != 0) | (F.col("fare_miles") != 0) | (F.col("fares") != 0)
    return _sums(changes).withColumn("changed", changed).select(
        "source_file", "pickup_date", F.count_if("changed").over(so_far).cast("int").alias("revision"),
        *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in FIGURES.items()], "changed",
    )


def revise_days(batch: DataFrame, batch_id: int, store: str) -> None:
    """Add a batch of trip versions to ``store`` and publish the dates it changes; a repeated batch replaces itself."""
    spark = batch.sparkSession
    versions = _stored(spark, f"{store}/versions", VERSION_DDL).where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
    with staged(batch.dropDuplicates(["trip_id", "source_file"]), "versions") as batch:
        with staged(versions.join(batch.select("trip_id").distinct(), "trip_id", "left_semi"), "known") as known:
            fresh = batch.join(known, ["trip_id", "source_file"], "left_anti")
            undone = daily_changes(known).select("source_file", "pickup_date", *[(-F.col(c)).alias(c) for c in FIGURES])
            changes = _sums(daily_changes(known.unionByName(fresh)).unionByName(undone))
            changes.write.mode("overwrite").parquet(f"{store}/changes/{BATCH_COLUMN}={batch_id}")
            fresh.write.mode("overwrite").parquet(f"{store}/versions/{BATCH_COLUMN}={batch_id}")
    log = _stored(spark, f"{store}/changes", "source_file STRING, pickup_date DATE, " + ", ".join(f"{c} {t}" for c, t in FIGURES.items()))
    dates = log.where(F.col(BATCH_COLUMN) == batch_id).select("pickup_date").distinct()
    published = number_revisions(log.join(dates, "pickup_date", "left_semi"))
    # A fixed number of tasks: few bytes, but a folder for each date, would else be written by one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        published.repartition(tasks, "pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_date").parquet(f"{store}/published")
    )


def daily_revisions_stream(spark: SparkSession, raw: DataFrame, store: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the daily figures at ``store`` current from streamed raw Chicago rows, one revision per part and changed date."""
    trips = normalize_chicago(raw, keep=("source_file",)).select(
        "trip_id", "source_file", F.to_date("pickup_datetime").alias("pickup_date"),
        F.col("trip_distance").alias("fare_miles"), F.col("fare_amount").alias("fares"),
    )
    return start_query(trips.writeStream.foreachBatch(lambda batch, number: revise_days(batch, number, store)), checkpoint, once)


def read_revisions(spark: SparkSession, store: str) -> DataFrame:
    """The published revisions: ``source_file``, ``pickup_date``, ``revision`` and the figures after that part."""
    columns = ", ".join(f"{c} {t}" for c, t in FIGURES.items())
    published = spark.read.schema(f"source_file STRING, revision INT, {columns}, changed BOOLEAN, pickup_date DATE").parquet(f"{store}/published")
    return published.where("changed").select("source_file", "pickup_date", "revision", *FIGURES)
