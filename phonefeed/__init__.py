"""phonefeed: Spark jobs that turn raw phone-listing CSV snapshots into analysis-ready tables.

The package is organised by role:

- ``functions``: column expressions (trimming, price and rating parsing, matching keys).
- ``sources``: readers and writers for the landing CSV files, the lookup file, the
  source tables and the versioned table store.
- ``operators``: lazy ``DataFrame -> DataFrame`` building blocks (cleaning, profiling,
  enrichment, ranking, reports, history, sketches, models).
- ``plans``: batch jobs that compose the operators and store every layer.
- ``streaming``: Structured Streaming jobs over arriving files and notifications.
- ``jobs``: one ready-to-run function per report, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
