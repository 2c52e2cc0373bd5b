"""linkrank: link-graph analytics on Spark.

The package turns a directed web-link table (``from_page``, ``to_page``) into
page ranks and reports, entirely as Spark DataFrame jobs:

* ``linkrank.sources``   -- reading edge, rank, feed and generator tables; replacing tables.
* ``linkrank.functions`` -- reusable column expressions (null guards, damping, hashing).
* ``linkrank.operators`` -- graph, ranking, quality, report, statistics, sketch,
  feed and generator operators (DataFrame in, DataFrame out).
* ``linkrank.plans``     -- end-to-end jobs over a folder of tables, one function per report.
* ``linkrank.streaming`` -- Structured Streaming jobs over the crawler link feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
