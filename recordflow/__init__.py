"""recordflow: Spark-native jobs that turn customer records pulled from a
paged REST API into clean, published tables, quality reports and model
summaries.

Layout:

* ``functions``  -- Column expressions (normalising, validating, rendering).
* ``operators``  -- DataFrame -> DataFrame transforms (dedup, latest version,
  batching, history, profiling, matching, geo).
* ``sources``    -- readers and writers (HTTP fetch, JSON, Parquet, catalog).
* ``plans``      -- multi-step runs that chain sources and operators.
* ``streaming``  -- Structured Streaming versions of the ingest jobs.
* ``jobs``       -- ready-to-run jobs of ``(spark, root)`` over a folder of
  Parquet tables.
"""

__version__ = "0.1.0"
