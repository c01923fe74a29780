"""Keyed upserts into Parquet tables without a transactional table format.

The table is hash-partitioned on its key into a fixed number of buckets
(``merge_bucket=<n>`` folders). A merge compares its incoming rows with the
stored keys, and rewrites only the buckets in which a key is new or gets a
newer version, with dynamic partition overwrite. Where keys are hashes, a
batch of many new keys changes every bucket, and the merge costs as much as
rewriting the table; a batch that brings nothing new rewrites nothing. Resolution is deterministic (greatest version
wins; ties must be identical rows), which makes a merge idempotent: running
it again, or after a stop, yields the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "merge_bucket"


def _read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def bucket_of(columns: list[str], buckets: int = 64):
    """The bucket number of a row: a hash of ``columns`` modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame) -> list[int]:
    """Bucket numbers present in ``rows`` (at most the bucket count)."""
    return [r[0] for r in rows.select(BUCKET_COLUMN).distinct().collect()]


def merge_latest(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    key: list[str],
    version: str,
    buckets: int = 64,
    bucket_by: list[str] | None = None,
    slots: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into the table at ``path``; per key the greatest ``version`` wins.

    ``bucket_by`` (a prefix of the key, by default the key) decides the
    bucket, so rows that later need to be read together can share one.
    ``buckets`` is the rewrite unit and must stay fixed for a table;
    ``slots`` splits each bucket over that many tasks (and files), by default
    so that all shuffle partitions of the session have work. Returns the
    whole stored table (without the bucket column).
    """
    from cabspark.operators.lineage import staged
    from cabspark.operators.trips import latest_versions

    slots = slots or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)

    def routed(rows: DataFrame) -> DataFrame:
        # Send each (bucket, slot) to one task: the (at most two) versions of a
        # key meet in one task, and a bucket is written as `slots` files.
        slot = F.pmod(F.xxhash64(F.lit(17), *[F.col(k) for k in key]), F.lit(slots)).cast("int")
        return rows.withColumn("_slot", slot).repartition(buckets * slots, BUCKET_COLUMN, "_slot")

    # Resolve the batch's own copies first: this aggregation combines copies
    # map-side, so a key repeated across a large share of the batch never
    # reaches one task as raw rows. The batch is evaluated once.
    latest = latest_versions(incoming, key, version).withColumn(BUCKET_COLUMN, bucket_of(bucket_by or key, buckets))
    existing = _read_existing(spark, path)
    if existing is None:
        # With nothing stored yet, these rows are the table.
        overwrite_buckets(routed(latest).drop("_slot"), path)
        return spark.read.parquet(path).drop(BUCKET_COLUMN)
    with staged(latest, "batch") as batch:
        stored = existing.select(BUCKET_COLUMN, *key, F.col(version).alias("_stored"), F.lit(True).alias("_known"))
        fresh = batch.join(stored, [BUCKET_COLUMN, *dict.fromkeys(key)], "left").where(
            F.col("_known").isNull() | (F.col(version) > F.col("_stored"))
        )
        changed = touched_buckets(fresh)
        if not changed:
            return existing.drop(BUCKET_COLUMN)
        both = existing.select(batch.columns).unionByName(batch).where(F.col(BUCKET_COLUMN).isin(changed))
        merged = latest_versions(routed(both), [BUCKET_COLUMN, "_slot", *key], version).drop("_slot")
        # Cut the lineage to the files about to be replaced before overwriting them.
        with staged(merged, "merged") as rows:
            overwrite_buckets(rows, path)
    return spark.read.parquet(path).drop(BUCKET_COLUMN)


def overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace only the buckets present in ``df`` (which carries the bucket column)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )
