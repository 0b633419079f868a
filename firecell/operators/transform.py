"""Record transform of a delivery stream: base64 JSON records in and out.

Each invocation carries ``records: array<struct<recordId, data>>`` where
``data`` is base64 of UTF-8 JSON.  The transform returns one output record per
input record, matched by ``recordId``, with ``result`` 'Ok' and the re-encoded
object carrying its fire-weather score, or another result and the input data
unchanged.  Everything is a projection, so it scales with the record count and
runs the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.functions.codecs import base64_clean, base64_to_text, is_padded_base64, text_to_base64
from firecell.functions.ffwi import ffwi
from firecell.operators.columns import evaluate_once
from firecell.functions.json_text import (PARSE_OPTIONS, as_double, as_string, is_number_kind,
                                          is_object_text, with_member_kinds, with_members)
from firecell.schemas import DEFAULT_BOUNDS, MEASUREMENTS, READING_FIELDS

OK, FAILED, DROPPED = "Ok", "ProcessingFailed", "Dropped"


def flatten_records(batches: DataFrame, keep=("invocation_id",)) -> DataFrame:
    """One row per record: the kept columns, ``position`` (0-based), ``recordId``, ``data``."""
    exploded = batches.select(*keep, F.posexplode("records").alias("position", "_r"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           F.col("_r.recordId").alias("recordId"), F.col("_r.data").alias("data"))


def decode_records(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Decode each record's payload and add ``status``, the reading fields and ``has_ffwi``.

    ``status`` is 'bad_base64', 'bad_utf8', 'bad_json' or 'ok'.  Characters
    outside the base64 alphabet (line wrapping) are ignored.  Fields of the
    wrong JSON type are null here; the internal ``_p`` (parsed members) and
    ``_text`` columns are kept for re-encoding and dropped by the callers.
    """
    clean = base64_clean(F.col(data_col))
    df = evaluate_once(records, {"_clean": clean})
    df = evaluate_once(df, {"_b64ok": F.coalesce(is_padded_base64(F.col("_clean")), F.lit(False))})
    df = evaluate_once(df, {"_text": F.when(F.col("_b64ok"), base64_to_text(F.col("_clean")))})
    df = evaluate_once(df, {"_utf8ok": F.coalesce(F.is_valid_utf8(F.col("_text")), F.lit(False))})
    names = READING_FIELDS + ("ffwi",)
    df = with_members(df, F.when(F.col("_utf8ok"), F.col("_text")), names, "_p_")
    status = (F.when(~F.col("_b64ok"), F.lit("bad_base64"))
              .when(~F.col("_utf8ok"), F.lit("bad_utf8"))
              .when(~is_object_text(F.col("_text"), F.col("_p__corrupt")), F.lit("bad_json"))
              .otherwise(F.lit("ok")))
    df = evaluate_once(df, {"status": status})
    df = with_member_kinds(df, "_p_", names)
    ok = F.col("status") == "ok"
    fields = {"timestamp": F.when(ok, as_string(F.col("_p_timestamp"), F.col("_k_timestamp")))}
    fields.update({f: F.when(ok, as_double(F.col(f"_p_{f}"), F.col(f"_k_{f}"))) for f in READING_FIELDS[1:]})
    fields["has_ffwi"] = F.when(ok, F.col("_p_ffwi").isNotNull())
    kinds = [f"_k_{n}" for n in names]
    members = [f"_p_{n}" for n in names]
    df = evaluate_once(df.select(*records.columns, "status", "_text", *members, *kinds), fields)
    return df.select(*records.columns, "status", *fields.keys(), "_text", *kinds)


def transform_records(decoded: DataFrame, validate: bool = False, bounds: dict | None = None) -> DataFrame:
    """Score decoded records and build ``result`` and the output ``data``.

    Without ``validate`` every decodable record is scored, whatever its range.
    With ``validate``: a measurement of a non-number type fails the record,
    an absent, null, non-finite or out-of-range one drops it.  A null score
    fails the record.  Failed and dropped records keep their input data.
    """
    bounds = bounds or DEFAULT_BOUNDS
    kinds = {m: F.col(f"_k_{m}") for m in MEASUREMENTS}
    wrong_type = F.lit(False)
    for m in MEASUREMENTS:
        wrong_type = wrong_type | ~(kinds[m].isin("absent", "null") | is_number_kind(kinds[m]))
    score = F.when(~wrong_type, ffwi("temperature", "humidity", "windSpeed"))
    decoded = evaluate_once(decoded, {"_score": F.when(F.col("status") == "ok", score)})
    if validate:
        implausible = F.lit(False)
        for m in MEASUREMENTS:
            lo, hi = bounds[m]
            c = F.col(m)
            implausible = implausible | c.isNull() | F.isnan(c) | ~c.between(F.lit(lo), F.lit(hi))
        result = (F.when(F.col("status") != "ok", F.lit(FAILED))
                  .when(wrong_type, F.lit(FAILED))
                  .when(implausible, F.lit(DROPPED))
                  .when(F.col("_score").isNull(), F.lit(FAILED))
                  .otherwise(F.lit(OK)))
    else:
        result = F.when((F.col("status") == "ok") & F.col("_score").isNotNull(), F.lit(OK)).otherwise(F.lit(FAILED))
    decoded = evaluate_once(decoded, {"result": result})
    members = F.from_json(F.col("_text"), "map<string,variant>", PARSE_OPTIONS)
    enriched = F.map_concat(F.map_filter(members, lambda k, v: k != F.lit("ffwi")),
                            F.create_map(F.lit("ffwi"), F.col("_score").cast("variant")))
    out_data = F.when(F.col("result") == OK, text_to_base64(F.to_json(enriched))).otherwise(F.col("data"))
    return decoded.withColumn("data", out_data)


def encode_records(results: DataFrame) -> DataFrame:
    """Output records of one invocation: ``array<struct<recordId, result, data>>``
    per ``invocation_id``, in input order (``position``).

    Every input record gives exactly one output record, matched by recordId.
    Grouping is by invocation, and an invocation holds at most the records of
    one delivery request.
    """
    rec = F.struct("position", "recordId", "result", "data")
    grouped = results.groupBy("invocation_id").agg(F.array_sort(F.collect_list(rec)).alias("_r"))
    return grouped.select("invocation_id", F.transform("_r", lambda r: F.struct(
        r["recordId"].alias("recordId"), r["result"].alias("result"), r["data"].alias("data"))).alias("records"))


def enrich_payload(df: DataFrame, text_col: str = "data") -> DataFrame:
    """Add ``payload``: the record's own JSON object with ``ffwi`` set, filtering nothing.

    Every member is kept, unknown ones included; an earlier ``ffwi`` is
    replaced.  The score reads temperature, humidity and windSpeed when they
    are numbers and treats other values as null; a null score is written as
    JSON null.  Records whose text is not one JSON object get a null payload.
    """
    names = ("temperature", "humidity", "windSpeed")
    p = with_members(df, F.col(text_col), names, "_p_")
    p = evaluate_once(p, {"_obj": is_object_text(F.col(text_col), F.col("_p__corrupt"))})
    p = with_member_kinds(p, "_p_", names)
    score = ffwi(*[as_double(F.col(f"_p_{n}"), F.col(f"_k_{n}")) for n in names])
    members = F.from_json(F.col(text_col), "map<string,variant>", PARSE_OPTIONS)
    enriched = F.map_concat(F.map_filter(members, lambda k, v: k != F.lit("ffwi")),
                            F.create_map(F.lit("ffwi"), F.coalesce(score.cast("variant"),
                                                                   F.parse_json(F.lit("null")))))
    payload = F.when(F.col("_obj"), F.to_json(enriched))
    internal = ["_obj", "_p__corrupt"] + [f"_p_{n}" for n in names] + [f"_k_{n}" for n in names]
    return p.withColumn("payload", payload).drop(*internal)
