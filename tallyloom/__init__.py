"""tallyloom: warehouse preparation and running term counts on Spark.

The library covers four workloads, each written against the DataFrame, Spark SQL
and Structured Streaming APIs:

* HR warehouse: import employee and salary tables into staging, build curated
  tables (hire dates, closed salary periods) and report short salary periods.
* Tweet archive: decode JSON-lines tweet archives with case-folded keys and
  query them by author, day or line quality.
* Hashtag stream: running hashtag counts over a landed status feed, written as a
  restart-safe changelog of text files.
* Word stream: running word counts over a landed sentence feed.

Subpackages:

``functions``  column expressions (word splitting, record lines, UTC hours, JSON decode)
``sources``    readers and writers for tables, JDBC sources and archive folders
``operators``  DataFrame -> DataFrame transforms for each workload
``streaming``  Structured Streaming jobs: running counts, changelogs, landing
``plans``      end-to-end jobs that take ``(spark, folder)`` and return a DataFrame
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
