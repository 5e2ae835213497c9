"""orderlens: shop order analytics on Apache Spark.

The library turns raw shop exports (customers, products, orders, order lines,
order status events and report requests) into clean tables, data-quality
counts and business reports. Every job is a Spark DataFrame plan, so the same
code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions: money, dates, ids, names, emails, ratios
* ``sources``    typed readers of the raw tables, CSV and text outputs
* ``operators``  reusable distributed building blocks (global rank, prefix
  sums, top-k per group, baskets, connected components)
* ``plans``      the analyses themselves, as functions of DataFrames
* ``streaming``  Structured Streaming ingest, merge and running counts
* ``jobs``       one runner per query, taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
