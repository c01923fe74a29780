"""Catalog tables: save, replace, append, clone and delete-by-rewrite.

Tables are Parquet-backed catalog tables. Parquet tables cannot be updated
in place, so every change of existing rows writes a new version into a
folder of its own and then points the table there. A stop at any moment
leaves the table at its old or its new version, and rows that were read from
an old version stay readable until several newer ones exist.
"""

from __future__ import annotations

import time
from collections import defaultdict
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabspark.session import remove_folder

#: Versions of each table that this process wrote, oldest first.
_written: defaultdict[str, list[str]] = defaultdict(list)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``name``'s versions under the session's warehouse folder."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def latest_version(spark: SparkSession, name: str) -> str | None:
    """Folder of the newest finished version of ``name``, whether or not the catalog knows the table."""
    return finished_version(spark, table_location(spark, name))


def finished_version(spark: SparkSession, root: str, last: str = "_SUCCESS") -> str | None:
    """The newest folder ``root/v...`` that holds ``last``, the file written when all others are there."""
    context = spark.sparkContext
    pattern = context._jvm.org.apache.hadoop.fs.Path(f"{root}/v*/{last}")
    found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((str(status.getPath())[:-len(last) - 1] for status in found), default=None)


def save_table(df: DataFrame, name: str, keep: int = 5) -> DataFrame:
    """Write ``df`` as the new version of catalog table ``name`` and return the stored table.

    ``df`` may read the table itself. Of the versions that this process wrote,
    the newest ``keep`` stay, so rows read shortly before remain readable;
    versions of earlier processes are never removed.
    """
    spark = df.sparkSession
    folder = f"{table_location(spark, name)}/v{time.time_ns():020d}"
    df.write.parquet(folder)
    if table_exists(spark, name) and spark.table(name).dtypes == spark.read.parquet(folder).dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet")
    versions = _written[table_location(spark, name)]
    versions.append(folder)
    while len(versions) > max(1, keep):
        remove_folder(spark, versions.pop(0))
    return spark.table(name)


def define_table(spark: SparkSession, name: str, schema_ddl: str) -> None:
    """Create a typed Parquet table when the catalog lacks it.

    A version stored earlier, as by a session whose catalog is gone, is taken
    up again with its rows; otherwise the table is empty.
    """
    if table_exists(spark, name):
        return
    folder = latest_version(spark, name)
    if folder is None:
        save_table(spark.createDataFrame([], schema_ddl), name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")


def drop_table(spark: SparkSession, name: str) -> None:
    """Empty a table and drop it from the catalog when it exists; stored versions stay readable."""
    if table_exists(spark, name):
        save_table(spark.table(name).limit(0), name)
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` in executor memory (spilling to disk) while the block runs."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with ``df``, even when ``df`` reads ``name``."""
    return save_table(df, name)


def clone_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy schema and rows of ``source`` to ``target``, replacing what it held."""
    return save_table(spark.table(source), target)


def delete_where(spark: SparkSession, name: str, predicate: str) -> DataFrame:
    """Remove the rows matching a SQL ``predicate`` by rewriting the table.

    Rows where the predicate is NULL are kept.
    """
    return save_table(spark.table(name).where(f"NOT coalesce(({predicate}), false)"), name)
