"""platewise: meal-log and nutrition analytics on Spark DataFrames.

The package turns landed meal lines, a food catalog and its type list into
typed, enriched and cleaned meal tables, daily and per-diner aggregates,
rolling baselines, shares and percentage changes, and on top of those tables
anomaly scoring, diner clustering and food recommendations.

Layout:
  functions/  column expressions (parsers, safe arithmetic, statistics helpers)
  sources/    readers and writers of landed files, API replies, pages, listings
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs: one function of (spark, data_dir) per published query
  streaming/  incremental (Structured Streaming) versions of the jobs
"""

__version__ = "0.1.0"
