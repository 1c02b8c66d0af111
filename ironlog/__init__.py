"""ironlog: Spark jobs for strength-meet results.

The package cleans raw competition result files, profiles them, models them as a
star schema and answers the dashboard's questions (participation trends, country
and category statistics, athlete records and projections, cohort percentiles)
for whole tables of athletes, probes and filter states in single Spark jobs.

Layout:

* ``functions``  column expressions (text, dates, bands, rounding, lookups)
* ``sources``    reading the tables, archive ingest, writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      named jobs taking ``(spark, data_dir)`` that read the tables
* ``streaming``  incremental archive ingest with Structured Streaming
"""

__version__ = "0.1.0"
