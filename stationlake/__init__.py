"""stationlake: weather-station and taxi-trip analytics on Spark.

The package turns ten-minute weather-station snapshots and monthly taxi-trip
files into cleaned tables, views and reports with the DataFrame, SQL and
Structured Streaming APIs.

Layout:

* ``functions`` -- column expressions (time handling, file names, strict
  text parsing, payment labels).
* ``sources`` -- table, CSV, lake and file-listing readers.
* ``sinks`` -- Parquet, partitioned-lake, catalog, view and JDBC writers.
* ``operators`` -- reusable DataFrame operators (row fingerprints,
  grid flattening, bucketed time windows, nearest-neighbour search,
  size-checked lookups, least squares).
* ``plans`` -- the jobs: each public job takes ``(spark, data_dir)``.
* ``streaming`` -- incremental versions of the jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
