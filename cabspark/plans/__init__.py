"""End-to-end jobs, one function per analysis.

Each job takes ``(spark, data_dir)``: ``data_dir`` is a folder of Parquet
feed tables (``chicago_trips.parquet``, ``yellow_2015.parquet``, ...). A
job reads the feeds it needs, runs the operators, performs the writes the
analysis calls for (catalog tables, CSV exports) and returns the result as
a DataFrame. Where a result can be stated in SQL, the module carries it as
a ``*_SQL`` constant (DuckDB dialect, feed tables registered as views under
their names), which the tests use as an independent check.
"""
