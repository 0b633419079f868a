"""Repair rejected records whose fault loses no information, and judge them again.

Repairs, in order: a collector line's ``Data`` may be the reading itself
instead of its text; the reading may be the only element of an array; a
member's name may differ in letter case; a number may be written as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.functions.json_text import PARSE_OPTIONS, is_object_text, stands_alone, with_members
from firecell.operators.columns import evaluate_once
from firecell.operators.readings import judge_readings, with_date_parts
from firecell.schemas import ACCEPTED_SCHEMA, DATE_PARTS, QUARANTINE_SCHEMA, READING_FIELDS
from firecell.sinks.batches import BatchTable

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"
# Repairs are dealt evenly to so many tasks.
TASKS_PER_CORE = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def accepted_table(path: str, progress: str | None = None) -> BatchTable:
    """Accepted readings of all sources by day; ``reason`` is set on recovered ones."""
    return BatchTable(path, ACCEPTED_SCHEMA, DATE_PARTS, progress)


def quarantine_table(path: str, progress: str | None = None) -> BatchTable:
    """Rejected records by source."""
    return BatchTable(path, QUARANTINE_SCHEMA, ["source"], progress)


def _member(name: str) -> Column:
    """A reading's member by its exact name, or by the only name that differs in letter case."""
    alike = F.filter(F.map_keys("members"), lambda k: F.translate(k, UPPER, LOWER) == name.lower())
    found = F.when(F.array_contains(F.map_keys("members"), name), F.lit(name)).when(F.size(alike) == 1, F.get(alike, F.lit(0)))
    return F.element_at("members", found)


def _number(value: Column, kind: Column) -> Column:
    text = F.trim(F.regexp_replace(F.try_variant_get(value, "$", "string"), r"^\s+|\s+$", ""))
    return F.when((kind == "STRING") & text.rlike(JSON_NUMBER), F.try_parse_json(text)).otherwise(value)


def repaired_readings(rejected: DataFrame) -> DataFrame:
    """Judge quarantined records again after repairs.

    Adds the parsed reading fields, ``verdict`` (the reason a record still
    fails, null when it is now accepted) and ``ts``.
    """
    lines = with_members(rejected, F.col("raw"), ("Data",), "_e_")
    data = F.when(is_object_text(F.col("raw"), F.col("_e__corrupt")), F.col("_e_Data"))
    lines = evaluate_once(lines, {"_data": data, "_kind": F.schema_of_variant(data)})
    inner = (F.when(F.col("_kind") == "STRING", F.try_variant_get("_data", "$", "string"))
             .when(F.startswith("_kind", F.lit("OBJECT")), F.to_json("_data")))
    texts = evaluate_once(lines, {"_text": F.when(F.col("source") == "agent", inner).otherwise(F.col("raw"))})
    listed = F.from_json("_text", "array<variant>", PARSE_OPTIONS)
    first = F.get(listed, F.lit(0))
    single = (F.startswith(F.ltrim(F.translate("_text", "\t\r\n", "   ")), F.lit("[")) & (F.size(listed) == 1)
              & F.startswith(F.schema_of_variant(first), F.lit("OBJECT")) & stands_alone(F.col("_text"), "ARRAY"))
    texts = evaluate_once(texts, {"_text": F.when(F.coalesce(single, F.lit(False)), F.to_json(first)).otherwise(F.col("_text"))})
    whole = with_members(texts, F.col("_text"), ("timestamp",), "_w_")
    members = F.when(is_object_text(F.col("_text"), F.col("_w__corrupt")), F.from_json("_text", "map<string,variant>", PARSE_OPTIONS))
    fields = evaluate_once(evaluate_once(whole, {"members": members}), {f"_f_{f}": _member(f) for f in READING_FIELDS})
    kinds = evaluate_once(fields, {f"_t_{f}": F.schema_of_variant(f"_f_{f}") for f in READING_FIELDS})
    mended = [F.col(f"_f_{f}").alias(f) if f == "timestamp" else _number(F.col(f"_f_{f}"), F.col(f"_t_{f}")).alias(f) for f in READING_FIELDS]
    reading = F.when(F.col("members").isNotNull(), F.to_json(F.struct(*mended)))
    texts = evaluate_once(kinds, {"_reading": reading}).select(*(F.col(c).alias(f"_q_{c}") for c in rejected.columns), "_reading")
    judged = judge_readings(texts, text_col="_reading", keep_text=False).withColumnRenamed("reason", "verdict")
    return judged.select(*(F.col(f"_q_{c}").alias(c) for c in rejected.columns), *READING_FIELDS, "verdict", "ts")


def recover(quarantine: BatchTable, accepted: BatchTable) -> None:
    """Move the records that repairs make acceptable from the quarantine to the accepted readings.

    A run that stops midway is completed by the next one, and no record is
    moved twice.  No other job may write to the quarantine meanwhile.
    """
    spark = SparkSession.active()
    # The table has few files, of which one may hold most records, and repairs take long.
    rejected = quarantine.read(spark).repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    judged = repaired_readings(rejected).persist()
    try:
        rows = with_date_parts(judged.where("verdict IS NULL")).select(*accepted.columns)
        if rows.isEmpty():
            return
        moved = accepted.read(spark).where("reason IS NOT NULL").select("source", "record_ref")
        accepted.add(rows.join(moved, ["source", "record_ref"], "left_anti"))
        quarantine.rewrite(judged.where("verdict IS NOT NULL").select(*quarantine.columns), whole=True)
    finally:
        judged.unpersist()
