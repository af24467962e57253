"""enginewatch: signed industrial sensor telemetry on Spark.

Readings from factory engines arrive as signed JSON feed lines.  This package
verifies and routes them to per-factory topics, decodes topic messages into a
typed raw table, averages readings over event-time windows with per-engine
lateness, keeps the latest values per engine for a dashboard, and runs
analytics over the stored raw and aggregate history.  Every operator is a
DataFrame-to-DataFrame function, shared by batch jobs and Structured
Streaming queries.
"""

__all__ = ["config", "session"]
