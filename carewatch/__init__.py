"""carewatch: nursing-facility staffing, quality and risk analytics on Spark.

The package loads facility deliveries into typed raw tables, derives staging
and intermediate models, builds five mart tables, and answers report,
profiling, analysis and data-quality queries as lazy DataFrames.

Layout:

* ``sources``    readers for raw tables, CSV deliveries, folder listings and
                 storage notifications
* ``functions``  reusable Column expressions (labels, safe statistics, parsing)
* ``operators``  DataFrame -> DataFrame transformations (models, marts,
                 reports, profiling, analyses, checks)
* ``plans``      jobs that read tables from a folder, compose operators and
                 write results
* ``streaming``  Structured Streaming versions of the ingest and arrival jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
