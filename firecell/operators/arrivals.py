"""File-arrival notifications and the day partitions they name.

A notification body is ``{"Records": [{"eventTime", "eventName", "s3":
{"bucket": {"name"}, "object": {"key", "size"}}}]}`` with URL-encoded keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.functions.codecs import percent_decode
from firecell.functions.timestamps import reading_instant

ARRIVAL_BODY_SCHEMA = ("Records array<struct<eventTime: string, eventName: string, "
                       "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>")

# Partition folders in an object key: year=YYYY/month=M[M]/day=D[D], first match.
PARTITION_PATTERN = r"year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})"


def parse_arrivals(events: DataFrame) -> DataFrame:
    """One row per object record of each notification.

    Columns: ``message_id``, ``record_index`` (0-based), ``bucket``,
    ``raw_key``, ``object_key`` (percent-decoded, ``+`` kept) and
    ``event_time``.  Bodies that are not JSON or have no records give no rows.
    Redelivered notifications are not removed here; see ``distinct_messages``.
    """
    body = F.from_json(F.col("body"), ARRIVAL_BODY_SCHEMA, {"mode": "PERMISSIVE"})
    recs = events.select("message_id", F.posexplode(body["Records"]).alias("record_index", "_r"))
    return recs.select(
        "message_id",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_r.s3.bucket.name").alias("bucket"),
        F.col("_r.s3.object.key").alias("raw_key"),
        percent_decode(F.col("_r.s3.object.key")).alias("object_key"),
        reading_instant(F.col("_r.eventTime")).alias("event_time"),
    )


def distinct_messages(events: DataFrame) -> DataFrame:
    """One notification per ``message_id``; redelivered copies are equal rows."""
    return events.dropDuplicates(["message_id"])


def with_path_partition(df: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Add ``year``, ``month``, ``day`` read from the key and ``status`` 200 or 400.

    The first unanchored match wins and digit runs are as long as allowed, so
    ``day=123`` reads 12; there is no calendar check (``month=13`` gives 13).
    Keys without a match (markers, query results) or null keys get 400.
    """
    key = F.col(key_col)
    found = F.coalesce(key.rlike(PARTITION_PATTERN), F.lit(False))
    parts = [F.when(found, F.regexp_extract(key, PARTITION_PATTERN, i).cast("int")).alias(n)
             for i, n in ((1, "year"), (2, "month"), (3, "day"))]
    return df.select("*", *parts, F.when(found, F.lit(200)).otherwise(F.lit(400)).alias("status"))
