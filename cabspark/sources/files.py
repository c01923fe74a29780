"""File exports: compressed CSV extracts and headerless table dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_gzip_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Write ``df`` as a folder of gzip CSV parts.

    The default mode refuses to write when the folder already exists.
    """
    df.write.mode(mode).option("header", header).option("compression", "gzip").csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read an export back with the schema it was written from."""
    return spark.read.schema(schema).option("header", header).option("mode", "FAILFAST").csv(path)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as a headerless CSV folder ``root/<name>``, replacing earlier files.

    Returns one row per table with the number of data lines found in the
    folder after the write, read back from storage.
    """
    counts = []
    for name, df in tables.items():
        folder = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("header", False).csv(folder)
        written = spark.read.text(folder)
        counts.append(_line_count(written, name))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def _line_count(lines: DataFrame, name: str) -> DataFrame:
    from pyspark.sql import functions as F

    return lines.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
