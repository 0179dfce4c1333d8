"""quarterflow: batch and streaming analytics over landed trip extracts and a run ledger.

The package turns raw CSV extracts of trips into cleaned, deduplicated trips and
calendar-period statistics, publishes them as partitioned Parquet runs, loads a
serving table and keeps a queryable history of every job run.  Everything is a
``DataFrame -> DataFrame`` transformation on built-in Spark; jobs that write take
their locations as arguments.

Layout:

* ``functions``  column expressions (timestamp parsing, grid cells, distances)
* ``operators``  reusable DataFrame operators (validation, deduplication,
  exact and approximate statistics, ledger folding)
* ``sources``    readers and writers (tables, CSV lines and files, object
  listings, snapshots, published runs, JDBC)
* ``plans``      the named jobs and reports, each ``(spark, data_dir) -> DataFrame``
* ``streaming``  Structured Streaming versions of the ingestion and status jobs
"""

__version__ = "0.1.0"
