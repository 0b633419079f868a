"""Delivery of transformed records: each once, although failed invocations are retried."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.functions.codecs import base64_to_text
from firecell.functions.timestamps import date_part_columns, reading_instant
from firecell.operators.transform import OK
from firecell.schemas import DATE_PARTS
from firecell.sinks.batches import BatchTable

DELIVERY = ("recordId string, invocation_id string, received_at timestamp, result string, attempts bigint, "
            "payload string, ffwi double, year int, month int, day int")


def delivered_table(path: str) -> BatchTable:
    """Delivered records in day folders of their reading time, undatable ones in a null partition."""
    return BatchTable(path, DELIVERY, DATE_PARTS)


def failed_table(path: str) -> BatchTable:
    """Records that no attempt could transform."""
    return BatchTable(path, DELIVERY, [])


def settle_attempts(results: DataFrame) -> DataFrame:
    """One row per ``recordId`` of ``transform_records``' output with the number of attempts.

    A successful attempt is preferred, then the one received first.  Records
    without an id cannot be matched and are left out.  A delivered payload is
    JSON text with its score and reading day; a failed one stays as it came.
    """
    ok = F.col("result") == OK
    attempt = results.where("recordId IS NOT NULL").select(
        "recordId", "invocation_id", "received_at", "position", "result", "data", "timestamp", F.col("_score").alias("ffwi"))
    rank = F.struct(~ok, "received_at", "invocation_id", "position")
    best = attempt.groupBy("recordId").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(F.struct("invocation_id", "received_at", "result", "data", "timestamp", "ffwi"), rank).alias("best"))
    rows = best.select("recordId", "attempts", "best.*")
    return rows.select(
        "recordId", "invocation_id", "received_at", "result", "attempts",
        F.when(ok, base64_to_text(F.col("data"))).otherwise(F.col("data")).alias("payload"),
        F.when(ok, F.col("ffwi")).alias("ffwi"), *date_part_columns(F.when(ok, reading_instant("timestamp"))))


def deliver(results: DataFrame, delivered: BatchTable, failed: BatchTable) -> None:
    """Store all attempts' outcome, in place of that of an earlier run.

    ``results`` holds every attempt so far, so a record that succeeds at last
    moves from the failed records to the delivered ones.
    """
    rows = settle_attempts(results).persist()
    try:
        delivered.rewrite(rows.where(F.col("result") == OK), whole=True)
        failed.rewrite(rows.where(F.col("result") != OK), whole=True)
    finally:
        rows.unpersist()
