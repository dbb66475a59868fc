"""ledgerline: sales analytics and data verification on Spark.

The library loads retail sales (customer and product masters plus sale
envelopes whose details sit in a JSON payload), joins them into an analysis
table, reports revenue by day, category, product, customer segment and
region, verifies the data (payload contracts, row-count expectations,
golden results, snapshot diffs) and maintains the tables (replace, back
up, restore, upsert, stream).

Sub-packages:

* ``functions``  - column expressions: payload extraction and typing, UTC
  calendar arithmetic, row serialisation and digests.
* ``sources``    - readers and writers: input tables, CSV and NDJSON text,
  exports.
* ``operators``  - DataFrame-to-DataFrame transformations: joins,
  analyses, upserts, comparisons, litmus and contract checks.
* ``plans``      - multi-step jobs that write tables: dataset build,
  result refresh, backup and restore, feed loading, SQL step runs.
* ``streaming``  - Structured Streaming versions of the feed jobs.
* ``jobs``       - one function per named job, taking ``(spark, folder)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
