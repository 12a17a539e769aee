"""supplyscope: supplier and procurement analytics on Spark.

The package turns raw procurement exports (purchase lines, store sales,
a supplier price list, supplier invoices and two stock snapshots) into
vendor, brand and category profitability tables, vendor scorecards, a risk
watchlist and report datasets. Every step is a DataFrame transformation, so
the work is planned by Catalyst and spread over the cluster.

Layout:

* ``functions``  column expressions: text cleaning, number and date parsing,
  guarded ratios, tiering and rounding.
* ``sources``    readers for the raw inputs and the published tables, schema
  checks, CSV and catalog sinks.
* ``operators``  the table operators: summaries, brand and vendor grain
  metrics, exact distributed ranks and quantiles, roll-ups, watchlist, data
  quality checks, sketches, vendor graph groups and segments.
* ``plans``      multi-step jobs: the full refresh, reports and dashboard
  datasets, incremental merges.
* ``streaming``  Structured Streaming versions of the running summaries.
* ``jobs``       one ``(spark, data_dir) -> DataFrame`` function per query.
"""

__version__ = "0.1.0"
