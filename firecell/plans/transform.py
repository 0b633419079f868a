"""The record-transform service as Spark jobs over stored invocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firecell.operators.delivery import deliver, delivered_table, failed_table
from firecell.operators.transform import decode_records, flatten_records, transform_records
from firecell.session import configure, scratch_path
from firecell.sources.tables import read_table, spread

DECODED_COLUMNS = ("invocation_id", "position", "recordId", "status", "timestamp", "latitude", "longitude",
                   "temperature", "humidity", "windSpeed", "has_ffwi")


def _decoded(spark: SparkSession, data_dir: str, keep=("invocation_id",)) -> DataFrame:
    batches = read_table(configure(spark), data_dir, "transform_batches")
    return decode_records(spread(flatten_records(batches, keep)))


def decode_transform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invocation record with its decode status and reading fields."""
    return _decoded(spark, data_dir).select(*DECODED_COLUMNS)


def transform_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record scored and re-encoded ('Ok'), or returned unchanged ('ProcessingFailed')."""
    out = transform_records(_decoded(spark, data_dir), validate=False)
    return out.select("invocation_id", "recordId", "result", "data")


def transform_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``transform_enrichment_job`` with the plausibility rules: implausible
    or missing readings come back 'Dropped'."""
    out = transform_records(_decoded(spark, data_dir), validate=True)
    return out.select("invocation_id", "recordId", "result", "data")


def transform_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the stored invocations once: delivered by reading day, or set aside as failed."""
    results = transform_records(_decoded(spark, data_dir, ("invocation_id", "received_at")))
    base = scratch_path(spark, "delivery")
    delivered, failed = delivered_table(base + "/delivered"), failed_table(base + "/failed")
    deliver(results, delivered, failed)
    return delivered.read(spark).unionByName(failed.read(spark))
