"""Parsing, judging and enriching sensor readings.

These are plain ``DataFrame -> DataFrame`` transformations, shared by batch
queries and by streaming micro-batches.  All of them are built-in expressions
that stay inside whole-stage code generation; none needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecell.functions.ffwi import ffwi
from firecell.functions.json_text import is_number_kind, is_object_text, kind_of, with_members
from firecell.operators.columns import evaluate_once
from firecell.functions.region import region_key
from firecell.functions.timestamps import date_part_columns, reading_instant
from firecell.schemas import DEFAULT_BOUNDS, MEASUREMENTS, READING_FIELDS, RECORD_KEY

_NUMERIC_FIELDS = READING_FIELDS[1:]


def parse_readings(df: DataFrame, text_col: str = "data", keep_text: bool = True) -> DataFrame:
    """Add the six typed reading fields and ``malformed`` parsed from ``text_col``.

    The reading schema is declared, never inferred.  A record is malformed,
    with all six fields null, when its text is not one JSON object or a known
    member has the wrong JSON type (``timestamp`` must be a string, the others
    numbers; integers read as doubles).  Absent or null members give nulls,
    unknown members are ignored.
    """
    parsed = with_members(df, F.col(text_col), READING_FIELDS, "_m_")
    parsed = evaluate_once(parsed, {
        "_obj": is_object_text(F.col(text_col), F.col("_m__corrupt")),
        **{f"_t_{f}": F.schema_of_variant(F.col(f"_m_{f}")) for f in READING_FIELDS}})
    kind = {f: kind_of(F.col(f"_t_{f}")) for f in READING_FIELDS}
    well_formed = F.col("_obj") & kind["timestamp"].isin("absent", "null", "string")
    for f in _NUMERIC_FIELDS:
        well_formed = well_formed & (kind[f].isin("absent", "null") | is_number_kind(kind[f]))
    parsed = evaluate_once(parsed, {"_well_formed": well_formed})
    ok = F.col("_well_formed")
    fields = {"timestamp": F.when(ok & (F.col("_t_timestamp") == "STRING"),
                                  F.try_variant_get(F.col("_m_timestamp"), "$", "string"))}
    for f in _NUMERIC_FIELDS:
        fields[f] = F.when(ok, F.try_variant_get(F.col(f"_m_{f}"), "$", "double"))
    fields["malformed"] = ~ok
    base = [c for c in df.columns if c not in READING_FIELDS and c != "malformed"
            and (keep_text or c != text_col)]
    internal = (["_obj", "_well_formed"] + [f"_m_{f}" for f in READING_FIELDS]
                + [f"_t_{f}" for f in READING_FIELDS])
    out = evaluate_once(parsed.select(*base, *internal), fields)
    return out.drop(*internal)


def out_of_range(bounds: dict | None = None) -> Column:
    """True when a measurement is outside its inclusive range, NaN or infinite."""
    bounds = bounds or DEFAULT_BOUNDS
    cond = F.lit(False)
    for name in MEASUREMENTS:
        lo, hi = bounds[name]
        c = F.col(name)
        cond = cond | F.isnan(c) | ~c.between(F.lit(lo), F.lit(hi))
    return cond


def filter_valid(parsed: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Keep parsed readings whose three measurements are present and within
    their inclusive ranges (NaN and infinity fail).  The timestamp is not
    checked here; ``judge_readings`` applies every rule."""
    present = F.col("temperature").isNotNull() & F.col("humidity").isNotNull() & F.col("windSpeed").isNotNull()
    return parsed.filter(present & ~out_of_range(bounds))


def reject_reason(bounds: dict | None = None, instant: Column | None = None) -> Column:
    """The first reason a parsed reading fails, or null when it is accepted.

    'malformed', then 'missing_measurement', then 'out_of_range' (plausibility
    bounds, NaN, infinity), then 'bad_timestamp'.  Coordinates are not checked.
    ``instant`` is the reading instant if already computed.
    """
    instant = reading_instant(F.col("timestamp")) if instant is None else instant
    missing = F.col("temperature").isNull() | F.col("humidity").isNull() | F.col("windSpeed").isNull()
    return (F.when(F.col("malformed"), F.lit("malformed"))
            .when(missing, F.lit("missing_measurement"))
            .when(out_of_range(bounds), F.lit("out_of_range"))
            .when(instant.isNull(), F.lit("bad_timestamp")))


def judge_readings(df: DataFrame, text_col: str = "data", bounds: dict | None = None,
                   keep_text: bool = True) -> DataFrame:
    """Parse ``text_col`` and add ``reason`` and the reading instant ``ts``."""
    parsed = evaluate_once(parse_readings(df, text_col, keep_text=keep_text),
                           {"_instant": reading_instant(F.col("timestamp"))})
    judged = evaluate_once(parsed, {"reason": reject_reason(bounds, F.col("_instant"))})
    return judged.withColumn("ts", F.when(F.col("reason").isNull(), F.col("_instant"))).drop("_instant")


def split_rejects(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a judged frame; together they are all rows."""
    return judged.filter(F.col("reason").isNull()), judged.filter(F.col("reason").isNotNull())


def with_ffwi(df: DataFrame) -> DataFrame:
    """Add ``ffwi``, the fire-weather score of each reading."""
    return df.withColumn("ffwi", ffwi("temperature", "humidity", "windSpeed"))


def with_region(df: DataFrame, precision: int = 1) -> DataFrame:
    """Add ``region``, the grid-cell key of the reading's coordinates."""
    return df.withColumn("region", region_key("latitude", "longitude", precision))


def with_date_parts(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``year``, ``month``, ``day``: the UTC date of the reading time itself."""
    return df.select("*", *date_part_columns(F.col(ts_col)))


def distinct_records(df: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per record key.

    Redelivered copies of a record are whole-row equal, and every column here
    is computed from the record alone, so removing equal rows keeps exactly
    one row per key.  That runs as a hash aggregation that already drops
    copies map-side, where keeping one row per key would need a sort.
    Project narrow columns before calling this: the shuffle then moves parsed
    fields, not raw text.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()


def accepted_readings(records: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Distinct accepted readings with score, grid key and UTC date parts.

    Parsing happens before de-duplication so the shuffle carries the narrow
    parsed columns instead of the raw text.
    """
    judged = judge_readings(records.select(*RECORD_KEY, "arrival_ts", "data"), bounds=bounds,
                            keep_text=False)
    good = judged.filter(F.col("reason").isNull()).drop("reason", "malformed")
    return with_date_parts(with_region(with_ffwi(distinct_records(good))))
