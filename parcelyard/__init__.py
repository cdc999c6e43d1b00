"""parcelyard: a last-mile delivery warehouse built as Spark DataFrame jobs.

The package turns landed marketplace, driver, attempt, weather and calendar
tables into a star schema (six dimensions, three facts), answers KPI,
ranking and drill-down questions over it, and checks the data on the way.

Layout:

* ``sources``   - reading landed tables, JSON API payloads, CSV and file audits, sinks.
* ``functions`` - column expressions (keys, dates, zips, ratios, distances, tiers).
* ``operators`` - reusable DataFrame -> DataFrame steps (staging, dedupe, SCD2,
  point-in-time and range joins, dispatch matching, hex zoning, clustering).
* ``plans``     - the warehouse builders, reports, calendar scoring and data checks.
* ``streaming`` - the weather landing job as a Structured Streaming query.
* ``queries``   - one function per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
