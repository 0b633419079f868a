"""Keyed envelopes ``{"Data": "<reading JSON>", "PartitionKey": "<1..100>"}``.

Collectors write one envelope per log line; ``unwrap_envelopes`` recovers the
reading text, and ``to_envelopes`` produces envelopes from readings so they can
be sent to another stream or collector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.functions.json_text import is_object_text, with_member_kinds, with_members
from firecell.operators.columns import evaluate_once
from firecell.schemas import READING_FIELDS


def unwrap_envelopes(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``envelope_ok``, ``partition_key`` and ``data`` unwrapped from ``line_col``.

    A line is a valid envelope when, white space around it aside, it is one
    JSON object whose ``Data`` member is a JSON string; ``data`` is then that
    string's value, else null.  ``partition_key`` is ``PartitionKey`` as text
    when it is a string or an integer, whatever ``envelope_ok`` is.
    """
    j = with_members(df, F.col(line_col), ("Data", "PartitionKey"), "_e_")
    j = evaluate_once(j, {"_obj": is_object_text(F.col(line_col), F.col("_e__corrupt"))})
    j = with_member_kinds(j, "_e_", ("Data", "PartitionKey"))
    j = j.withColumnRenamed("_k_Data", "_kd").withColumnRenamed("_k_PartitionKey", "_kp")
    ok = F.col("_obj") & (F.col("_kd") == "string")
    key = (F.when(F.col("_obj") & (F.col("_kp") == "string"),
                  F.try_variant_get(F.col("_e_PartitionKey"), "$", "string"))
           .when(F.col("_obj") & (F.col("_kp") == "integer"),
                 F.try_variant_get(F.col("_e_PartitionKey"), "$", "decimal(38,0)").cast("string")))
    data = F.when(ok, F.try_variant_get(F.col("_e_Data"), "$", "string"))
    keep = [c for c in df.columns if c not in ("envelope_ok", "partition_key", "data")]
    internal = ["_e_Data", "_e_PartitionKey", "_obj", "_kd", "_kp"]
    out = evaluate_once(j.select(*keep, *internal), {"envelope_ok": ok, "partition_key": key, "data": data})
    return out.drop(*internal)


def envelope_key(data_col, n_keys: int = 100):
    """A partition key from 1 to ``n_keys`` that depends on the text only.

    A hash rather than a random draw, so retries and replays send a record
    to the same shard.
    """
    c = F.col(data_col) if isinstance(data_col, str) else data_col
    return (F.pmod(F.xxhash64(c), F.lit(n_keys)) + F.lit(1)).cast("string")


def to_envelopes(df: DataFrame, n_keys: int = 100, keep=()) -> DataFrame:
    """Serialise readings as ``Data`` (six members, nulls written) and ``PartitionKey``."""
    data = F.to_json(F.struct(*[F.col(f) for f in READING_FIELDS]), {"ignoreNullFields": "false"})
    # Non-finite numbers are written as text; a reading holds them as bare tokens.
    data = F.regexp_replace(data, r'"(latitude|longitude|temperature|humidity|windSpeed)":"(NaN|-?Infinity)"', '"$1":$2')
    out = df.select(*keep, data.alias("Data"))
    return out.withColumn("PartitionKey", envelope_key("Data", n_keys))


def envelope_line(df: DataFrame) -> DataFrame:
    """The log-line form of an envelope: one JSON object per line."""
    return df.select(F.to_json(F.struct("Data", "PartitionKey")).alias("line"))
