"""cabspark: taxi and trip analytics on Apache Spark.

The package turns raw city trip feeds (Chicago taxi parts, NYC yellow-cab
yearly layouts, sampled fleet trips, travel-time lookup logs and the
medallion vehicle registry) into one typed trip table, then answers the
questions a transport analyst asks of it: daily mileage per taxi, per-mile
costs, hourly demand, the location network (routes, degrees, PageRank,
communities), proportional samples, travel-time enrichment and fleet
powertrain shares.

Layout:
    functions  column expressions (parsing, cell keys, calendar, geometry)
    sources    readers and writers (parquet, CSV, catalog tables, JDBC)
    operators  DataFrame -> DataFrame transformations
    plans      end-to-end jobs, one per analysis, reading a data folder
    streaming  Structured Streaming versions of the ingest and roll-ups
"""

__version__ = "0.1.0"
