"""tallyspark: reconciliation and data-quality checks for listing data on Spark.

Listings move from provider feeds and a replica database through a warehouse
fact table into nested serving documents and price predictions. Every check in
this package takes DataFrames (or a folder of Parquet tables), states which
records ought to be present at each store, and reports missing, surplus,
repeated and mismatched records as findings that gates reduce to ratios and
verdicts.

Layout:

* ``sources``   - readers for tables, landed feed pages, raw drops and the
  portal export; writers for findings history and change files.
* ``functions`` - Column-level helpers (null-aware text tests, date and epoch
  handling, open-house time labels, provider code tables, polygons).
* ``operators`` - generic DataFrame operators: keep-one, key differences,
  overlays, reconciliation of keys, counts and fields, gates and rollups,
  connected components and point-in-polygon joins.
* ``plans``     - the monitoring jobs, each a function of (spark, root) that
  reads the tables under ``root`` and returns its result DataFrame.
* ``streaming`` - Structured Streaming jobs and the incremental extract.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
