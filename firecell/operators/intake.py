"""Judged intake from each source, in one layout.

Both sources give rows of ``source``, ``record_ref``, ``raw``, ``arrival_ts``,
the six parsed reading fields, ``reason`` (null when accepted) and ``ts`` (the
reading instant of accepted rows).  Accepted rows feed the summaries; the
others go to quarantine with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.operators.envelopes import unwrap_envelopes
from firecell.operators.readings import judge_readings
from firecell.schemas import READING_FIELDS

INTAKE_COLUMNS = ("source", "record_ref", "raw", "arrival_ts") + READING_FIELDS + ("reason", "ts")


def judge_stream_records(records: DataFrame, bounds: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Judge stream records; ``record_ref`` is ``shard_id/sequence_number``.
    ``keep`` names further record columns to carry along."""
    judged = judge_readings(records.select("shard_id", "sequence_number", "arrival_ts", "data"), bounds=bounds)
    return judged.select(
        F.lit("stream").alias("source"),
        F.concat_ws("/", "shard_id", "sequence_number").alias("record_ref"),
        F.col("data").alias("raw"), "arrival_ts", *READING_FIELDS, "reason", "ts", *keep)


def judge_agent_lines(lines: DataFrame, bounds: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Unwrap collector lines and judge the reading text inside.  ``keep`` may
    name ``file_name``, ``line_no`` and ``envelope_ok`` to carry along.

    A line that is not a valid envelope is 'malformed'; ``record_ref`` is
    ``file_name:line_no`` and ``arrival_ts`` is null.
    """
    unwrapped = unwrap_envelopes(lines.select("file_name", "line_no", "line"))
    judged = judge_readings(unwrapped, text_col="data", bounds=bounds)
    reason = F.when(~F.col("envelope_ok"), F.lit("malformed")).otherwise(F.col("reason"))
    return judged.select(
        F.lit("agent").alias("source"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("record_ref"),
        F.col("line").alias("raw"), F.lit(None).cast("timestamp").alias("arrival_ts"),
        *READING_FIELDS, reason.alias("reason"),
        F.when(F.col("envelope_ok"), F.col("ts")).alias("ts"), *keep)
