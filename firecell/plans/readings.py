"""Record-level queries over the sensor stream: parse, judge, score, key, date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.functions.ffwi import register_ffwi
from firecell.operators.envelopes import to_envelopes, unwrap_envelopes
from firecell.operators.readings import (distinct_records, judge_readings, parse_readings, with_date_parts,
                                         with_ffwi, with_region)
from firecell.operators.transform import enrich_payload
from firecell.schemas import RECORD_KEY
from firecell.session import configure
from firecell.sources.tables import read_table, spread


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "sensor_stream")


def records_to_parse(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Record key, text and ``extra`` columns, spread over every core for parsing."""
    return spread(stream_records(spark, data_dir).select(*RECORD_KEY, *extra, "data"))


def judged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stream records, parsed and judged (text dropped before the shuffle)."""
    return distinct_records(judge_readings(records_to_parse(spark, data_dir, "arrival_ts"), keep_text=False))


def valid_reading_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted distinct records with the original timestamp text and ``ts``."""
    return judged_records(spark, data_dir).filter(F.col("reason").isNull())


def parse_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record's JSON text parsed into typed reading fields, with ``malformed``."""
    parsed = parse_readings(records_to_parse(spark, data_dir), keep_text=False)
    return distinct_records(parsed).select(*RECORD_KEY, "timestamp", "latitude", "longitude",
                                           "temperature", "humidity", "windSpeed", "malformed")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reason each distinct record fails, null when accepted."""
    return judged_records(spark, data_dir).select(*RECORD_KEY, "reason")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings as typed rows with the reading time as a UTC instant."""
    return valid_reading_rows(spark, data_dir).select(
        *RECORD_KEY, "ts", "latitude", "longitude", "temperature", "humidity", "windSpeed")


def ffwi_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fire-weather score of each accepted reading."""
    return with_ffwi(valid_reading_rows(spark, data_dir)).select(*RECORD_KEY, "ffwi")


def ffwi_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score through the registered SQL function, on every well-formed record
    with no range filter (null, NaN and out-of-range inputs included)."""
    register_ffwi(configure(spark))
    parsed = distinct_records(parse_readings(records_to_parse(spark, data_dir), keep_text=False))
    parsed = parsed.filter(~F.col("malformed"))
    return parsed.select(*RECORD_KEY, F.expr("ffwi(temperature, humidity, windSpeed)").alias("ffwi"))


def region_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid-cell key of each accepted reading."""
    return with_region(valid_reading_rows(spark, data_dir)).select(*RECORD_KEY, "region")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month and day of each accepted reading's own time."""
    return with_date_parts(valid_reading_rows(spark, data_dir)).select(
        *RECORD_KEY, "ts", "year", "month", "day")


def enrich_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct JSON-object record's own members plus its score, filtering nothing."""
    enriched = enrich_payload(records_to_parse(spark, data_dir)).select(*RECORD_KEY, "payload")
    return distinct_records(enriched.filter(F.col("payload").isNotNull()))


def publish_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings as keyed JSON envelopes with a stable key from 1 to 100."""
    return to_envelopes(valid_reading_rows(spark, data_dir), keep=RECORD_KEY)


def unwrap_agent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector log lines turned into reading texts with their partition keys."""
    lines = spread(read_table(configure(spark), data_dir, "agent_log_lines").select("file_name", "line_no", "line"))
    return unwrap_envelopes(lines).select(
        "file_name", "line_no", "envelope_ok", "partition_key", "data")
