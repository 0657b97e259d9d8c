"""parcelwise: Spark-native analytics for parcel and last-mile logistics.

The package is organised as:

* ``functions`` - column expressions (locale-aware parsing, null-safe
  comparison, calendar arithmetic) that stay inside whole-stage codegen;
* ``operators`` - reusable relational building blocks (best row per key,
  dated lookups, change points, connected components, data-quality checks);
* ``sources`` - reading the raw extracts and publishing tables (replace,
  mapped replace, rolling history, compaction, JDBC export, workbooks);
* ``plans`` - the business jobs (carrier cost, route settlement, attendance,
  fleet compliance, delivery SLAs, claims, reports, forecasts);
* ``streaming`` - Structured Streaming versions of the incremental feeds.

Every job is a function ``DataFrame -> DataFrame`` plus a thin
``(spark, data_dir)`` wrapper that reads the raw tables from a folder.
"""

__version__ = "0.1.0"
