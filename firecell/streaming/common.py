"""Pieces every streaming job uses: record de-duplication and starting a query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firecell.schemas import RECORD_KEY

# The stream's own micro-batch interval.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}

HAS_KEY = " AND ".join(f"{c} IS NOT NULL" for c in RECORD_KEY)


def dedup_records(records: DataFrame) -> DataFrame:
    """Drop redelivered copies of ``(shard_id, sequence_number)`` across batches.

    Every key is remembered, so a record counts once however late it or its
    copies arrive.  Records of a source without keys are all distinct.
    """
    keyed = records.where(HAS_KEY).dropDuplicates(list(RECORD_KEY))
    return keyed.unionByName(records.where(f"NOT ({HAS_KEY})"))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint (progress and state survive restarts)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()
