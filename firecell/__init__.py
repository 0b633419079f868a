"""firecell: fire-weather analytics for sensor feeds on Spark.

Readings arrive as JSON text from a stream, from collector log files or from a
record-transform service.  firecell parses and judges them, scores each with a
simplified fire-weather index, summarises them per 0.1 degree grid cell and UTC
day, and maintains date-partitioned Parquet tables that dashboards query as new
files land.  Every step is a DataFrame transformation, so the same code runs in
batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
