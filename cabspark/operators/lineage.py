"""Cutting long lineages of iterative and rewrite jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cabspark.session import remove_folder, work_path


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The folder is the one the cluster names in ``spark.checkpoint.dir``, so a
    lost executor's part is re-read from shared storage, never recomputed
    through earlier rounds. Parquet staging is columnar and compressed, which
    is much cheaper than ``Dataset.checkpoint``'s serialised rows. The
    partition layout is not kept: callers that need a row's partition or
    place store them as columns first.
    """
    spark = df.sparkSession
    path = work_path(spark, "staged", label, unique=True)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged(df: DataFrame, label: str = "stage") -> Iterator[DataFrame]:
    """Like :func:`cut_lineage`, for rows that are only needed while the block runs; the copy is removed after it."""
    spark = df.sparkSession
    path = work_path(spark, "staged", label, unique=True)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_folder(spark, path)
