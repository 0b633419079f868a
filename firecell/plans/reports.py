"""Operational reports over the stream and the transform service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.operators import diagnostics
from firecell.plans.readings import judged_records, stream_records, valid_reading_rows
from firecell.operators.readings import with_date_parts
from firecell.plans.transform import transform_enrichment_job
from firecell.session import configure
from firecell.sources.tables import read_table

# SQL statements of what some queries here return, written for DuckDB over the
# stored tables registered as views under their table names.  The test suite
# runs each one and compares it with the query.

# Rows, share of all rows and distinct shards per partition key.
PARTITION_KEY_LOAD_SQL = """
SELECT partition_key, count(*) AS records,
       count(*) / (SELECT count(*) FROM sensor_stream)::DOUBLE AS share,
       count(DISTINCT shard_id) AS shards
FROM sensor_stream
GROUP BY partition_key
"""


# Keys delivered more than once, and texts held by two or more distinct records
# named by their earliest holder (arrival time, then shard, then sequence number).
DUPLICATE_DELIVERIES_SQL = """
SELECT 'redelivered' AS kind, shard_id, sequence_number, count(*) AS copies
FROM sensor_stream
GROUP BY shard_id, sequence_number
HAVING count(*) > 1
UNION ALL
SELECT 'resent' AS kind,
       arg_min(shard_id, (arrival_ts, shard_id, sequence_number)) AS shard_id,
       arg_min(sequence_number, (arrival_ts, shard_id, sequence_number)) AS sequence_number,
       count(*) AS copies
FROM (SELECT DISTINCT shard_id, sequence_number, arrival_ts, data FROM sensor_stream)
GROUP BY data
HAVING count(*) >= 2
"""


def records_per_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and distinct shards per partition key, copies included."""
    return diagnostics.records_per_partition_key(stream_records(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, and texts resent under new sequence numbers."""
    return diagnostics.duplicate_deliveries(stream_records(spark, data_dir))


def reject_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per UTC arrival date and reject reason ('accepted' when none)."""
    return diagnostics.reject_counts_by_day(judged_records(spark, data_dir))


def sensor_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: accepted readings, first and last reading time."""
    return diagnostics.sensor_day_activity(with_date_parts(valid_reading_rows(spark, data_dir)))


def sensor_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor (exact coordinates): runs of UTC days without an accepted
    reading between its first and last reading day, to find sensors that
    went silent."""
    return diagnostics.sensor_gaps(valid_reading_rows(spark, data_dir))


def sensor_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: mean differences from other sensors in the same grid cell and
    hour, to find sensors that read wrongly yet plausibly."""
    return diagnostics.sensor_bias(valid_reading_rows(spark, data_dir))


def late_arrival_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading days that received readings after they ended, with counts and delays."""
    return diagnostics.late_arrival_partitions(with_date_parts(valid_reading_rows(spark, data_dir)))


def preview_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recently arrived distinct records with their parsed fields."""
    return diagnostics.latest_records(stream_records(spark, data_dir), 20).select(
        "shard_id", "sequence_number", "arrival_ts", "timestamp", "latitude", "longitude",
        "temperature", "humidity", "windSpeed", "malformed")


def transform_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transform invocation: records received, and how many came back Ok or failed."""
    batches = read_table(configure(spark), data_dir, "transform_batches")
    results = transform_enrichment_job(spark, data_dir)
    per = results.groupBy("invocation_id").agg(
        F.count(F.when(F.col("result") == "Ok", 1)).alias("ok"),
        F.count(F.when(F.col("result") == "ProcessingFailed", 1)).alias("failed"))
    return (batches.select("invocation_id", "received_at", F.size("records").cast("bigint").alias("records"))
            .join(per, "invocation_id", "left")
            .select("invocation_id", "received_at", "records",
                    F.coalesce("ok", F.lit(0)).cast("bigint").alias("ok"),
                    F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))
