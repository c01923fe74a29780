"""Reading raw feeds.

Feeds come as header CSV files whose fields are all text, or as Parquet
copies of them. Types are never inferred: everything is read as text and
parsed by the operators, so a bad field spoils only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def feed_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet feed tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet feed table from ``data_dir``."""
    return spark.read.parquet(feed_path(data_dir, name))


def read_text_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, compression: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Read header CSV (a file, folder or glob) with every field as text.

    Each part must carry its own header. With ``columns`` the fields are
    bound by header name, not position, and must all be present. A gzip file
    cannot be split, so rows of gzip files are always spread before any
    parsing, over ``partitions`` (by default the session's shuffle
    partitions).
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
    )
    if compression:
        reader = reader.option("compression", compression)
    df = reader.csv(path)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"CSV at {path} lacks columns {missing}")
        df = df.select(columns)
    if compression == "gzip" or any(file.endswith(".gz") for file in df.inputFiles()):
        return df.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df
