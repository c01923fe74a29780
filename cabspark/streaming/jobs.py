"""Streaming jobs over Chicago CSV parts, yellow-cab rows and the lookup log."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabspark.functions import hour_start
from cabspark.operators import mileage, routes
from cabspark.operators.trips import normalize_chicago
from cabspark.schema import CHICAGO_RAW_SCHEMA
from cabspark.sources.catalog import cached
from cabspark.sources.merge import merge_latest

BATCH_COLUMN = "stream_batch"


@contextmanager
def setting(spark: SparkSession, key: str, value: int | None):
    """Run a block with a session setting changed, unless ``value`` is None; streams started in it keep the setting."""
    if value is None:
        yield
        return
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _state_partitions(spark: SparkSession, partitions: int | None):
    """Fix the number of state partitions of a new stateful query.

    Spark records the shuffle partition count in the checkpoint when a
    stateful query first starts; later restarts reuse it.
    """
    return setting(spark, "spark.sql.shuffle.partitions", partitions or None)


def chicago_parts(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw Chicago rows from CSV parts landing under ``landing_dir``.

    CSV files have a header and every field is text. ``source_file`` is their
    last column, or comes from folders ``<landing_dir>/source_file=<part name>``.
    """
    reader = (
        spark.readStream.schema(CHICAGO_RAW_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(landing_dir)


def parquet_rows(
    spark: SparkSession, path: str, schema: StructType, base_path: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream of rows from Parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_query(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_chicago(
    spark: SparkSession, raw: DataFrame, table_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Parse streamed Chicago rows and append them to the Parquet trip table at ``table_dir``.

    The file sink commits each micro-batch exactly once, so restarts neither
    lose nor double a part.
    """
    parsed = normalize_chicago(raw)
    writer = parsed.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return start_query(writer, checkpoint, once)


def upsert_chicago(
    spark: SparkSession, raw: DataFrame, store: str, checkpoint: str, once: bool = True, buckets: int = 64
) -> StreamingQuery:
    """Merge streamed Chicago rows into a trip table keyed by trip id.

    The stored rows keep their ``source_file``; the greatest one wins, even
    when an older part arrives later.
    """
    typed = normalize_chicago(raw, keep=("source_file",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, store, batch, key=["trip_id"], version="source_file", buckets=buckets)

    return start_query(typed.writeStream.foreachBatch(merge), checkpoint, once)


def _replace_keys(store: str, key: list[str], buckets: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        merge_latest(batch.sparkSession, store, stamped, key=key, version=BATCH_COLUMN, buckets=buckets)

    return merge


def daily_mileage_stream(
    spark: SparkSession,
    raw: DataFrame,
    store: str,
    checkpoint: str,
    once: bool = True,
    state_partitions: int | None = None,
    buckets: int = 64,
) -> StreamingQuery:
    """Keep per-taxi daily mileage current as Chicago parts arrive.

    A stateful aggregation keeps every taxi-day (late rows are never
    dropped, so there is no watermark); each micro-batch emits only the
    changed taxi-days, which replace their rows in the output table.
    """
    daily = mileage.daily_mileage(normalize_chicago(raw))
    writer = daily.writeStream.outputMode("update").foreachBatch(
        _replace_keys(store, ["taxi_id", "year", "day_of_year"], buckets)
    )
    with _state_partitions(spark, state_partitions):
        return start_query(writer, checkpoint, once)


def hourly_demand_stream(
    spark: SparkSession,
    trips: DataFrame,
    store: str,
    checkpoint: str,
    once: bool = True,
    state_partitions: int | None = None,
    buckets: int = 16,
) -> StreamingQuery:
    """Trips and miles per pickup hour from streamed, parsed yellow-cab rows.

    Rows without a pickup time are ignored; late rows still count.
    """
    hourly = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(hour_start("pickup_datetime").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("trip_distance"), F.lit(0).cast("decimal(24,3)")).alias("miles"),
        )
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(_replace_keys(store, ["hour_start"], buckets))
    with _state_partitions(spark, state_partitions):
        return start_query(writer, checkpoint, once)


def route_attempts_stream(
    spark: SparkSession, log: DataFrame, store: str, checkpoint: str, once: bool = True, buckets: int = 64
) -> StreamingQuery:
    """Fold the lookup log, read as a stream, into the per-(trip, mode) results store."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            routes.merge_attempts(batch.sparkSession, store, batch, buckets=buckets)

    return start_query(log.writeStream.foreachBatch(merge), checkpoint, once)


def read_store(spark: SparkSession, store: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows of a merge store, without bookkeeping columns."""
    from cabspark.sources.merge import BUCKET_COLUMN

    df = spark.read.parquet(store).drop(BUCKET_COLUMN, BATCH_COLUMN)
    return df.select(columns) if columns else df

