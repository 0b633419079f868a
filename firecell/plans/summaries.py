"""Batch regional summaries over accepted readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firecell.functions.ffwi import published_ffwi
from firecell.operators.audit import audit_summaries
from firecell.operators.diagnostics import late_arrival_partitions as late_days_of
from firecell.operators.intake import judge_agent_lines
from firecell.operators.readings import with_date_parts, with_ffwi, with_region
from firecell.operators.summary import (MEDIAN_COLUMNS, lower_medians_from_counts, mean_ffwi, median_columns, of_measure,
                                       ranged_counts, summarize, value_counts)
from firecell.operators.weather_map import map_scores
from firecell.plans.readings import valid_reading_rows
from firecell.functions.timestamps import utc_date, utc_hour
from firecell.schemas import DATE_PARTS, READING_FIELDS, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from firecell.session import configure, scratch_path, shared_dir
from firecell.sinks.parquet import replace_days
from firecell.sources.tables import read_table, spread
from firecell.streaming.arrival_job import select_days


def scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted stream readings with score, grid key and date parts."""
    return with_date_parts(with_region(with_ffwi(valid_reading_rows(spark, data_dir))))


def region_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell and UTC day: lower medians of wind, temperature, humidity and mean score,
    as stored in a table partitioned by day."""
    return _stored_days(spark, summarize(scored_readings(spark, data_dir)), "region-days")


def _stored_days(spark: SparkSession, rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace the days of ``rows`` in the summary table at ``path`` (default: a new one) and return them."""
    path = path or scratch_path(spark, name)
    rows = rows.persist()
    try:
        days = [tuple(r) for r in rows.select(*DATE_PARTS).distinct().collect()]
        replace_days(rows, path)
    finally:
        rows.unpersist()
    return select_days(spark.read.schema(SUMMARY_SCHEMA).parquet(path), days) if days else spark.createDataFrame([], SUMMARY_SCHEMA)


def region_summary_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell over all days: lower medians and mean score."""
    return summarize(scored_readings(spark, data_dir), by_day=False)


def exact_region_day_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-cell, per-day lower medians with reading counts and the mean score.

    One pass over the readings yields (cell, day, measure, value) counts for
    the three measurements and the score; the counts, the means and the
    medians all come from those checkpointed counts.
    """
    shared_dir(spark)
    keys = ["region"] + list(DATE_PARTS)
    measures = ["windSpeed", "temperature", "humidity"]
    counts = value_counts(scored_readings(spark, data_dir), keys, measures + ["ffwi"])
    ranged = ranged_counts(spark, counts, keys)
    picked = lower_medians_from_counts(ranged, keys, measures)
    scores = ranged.filter(F.col("measure") == "ffwi").groupBy(*keys).agg(
        F.lit("ffwi").alias("measure"), (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("value"), F.sum("c").alias("n"))
    return picked.unionByName(scores).groupBy(*keys).agg(
        of_measure("windSpeed", "n").alias("n"), *(of_measure(source, "value").alias(name) for name, source in MEDIAN_COLUMNS),
        of_measure("ffwi", "value").alias("AverageFFWI"))


def pooled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings of the stream (distinct records) and of every collector line."""
    stream = valid_reading_rows(spark, data_dir).select(*READING_FIELDS, "ts")
    lines = spread(read_table(configure(spark), data_dir, "agent_log_lines").select("file_name", "line_no", "line"))
    agent = judge_agent_lines(lines).filter(F.col("reason").isNull()).select(*READING_FIELDS, "ts")
    return stream.unionByName(agent)


def all_sources_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-cell summary over stream and collector readings pooled."""
    return summarize(with_date_parts(with_region(with_ffwi(pooled_readings(spark, data_dir)))))


def summary_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and days whose stored summaries are missing, unfounded, impossible or fine."""
    return audit_summaries(scored_readings(spark, data_dir), read_table(spark, data_dir, "weather_summary"))


def published_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell and UTC day: the mean of the feed's score beside that of the
    published index, to see where the simplified score misleads."""
    scored = scored_readings(spark, data_dir).where("ffwi IS NOT NULL")
    return scored.groupBy("region", *DATE_PARTS).agg(
        F.count(F.lit(1)).alias("readings"), mean_ffwi(),
        F.avg(published_ffwi("temperature", "humidity", "windSpeed")).alias("PublishedFFWI"))


def fire_weather_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the score of every grid cell within 25 km of a sensor, estimated from the sensors around it."""
    return map_scores(scored_readings(spark, data_dir), radius_km=25.0)


def late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_days_of(with_date_parts(valid_reading_rows(spark, data_dir)))


def late_day_rebuild(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The daily summary of only the days that received late readings, computed
    over all accepted readings of those days.  Replaces these days, and no
    others, in the summary table at ``path`` (default: a new one)."""
    readings = scored_readings(spark, data_dir)
    # One pass: summarise every cell-day and note whether it got a late
    # reading, then keep the days where any cell did.  The window over a day
    # holds one row per cell, never the readings themselves.
    late = (utc_date("arrival_ts") > utc_date("ts")).cast("int")
    per_cell = readings.groupBy("region", *DATE_PARTS).agg(
        *median_columns(), mean_ffwi(), F.max(late).alias("_late"))
    day_is_late = F.max("_late").over(Window.partitionBy(*DATE_PARTS))
    rebuilt = per_cell.withColumn("_day_late", day_is_late).filter(F.col("_day_late") == 1).select(*SUMMARY_COLUMNS)
    return _stored_days(spark, rebuilt, "late-days", path)


def region_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell and UTC hour of day (0-23), over all days: accepted
    readings, readings with a score, and the mean score with its lower and
    upper quartile, which shows each cell's daily fire-weather cycle."""
    readings = scored_readings(spark, data_dir)
    hour = utc_hour("ts").alias("hour")
    return (readings.groupBy("region", hour).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("ffwi").alias("scored"),
        F.avg("ffwi").alias("AverageFFWI"),
        F.percentile_approx("ffwi", 0.25, 10000).alias("LowerQuartileFFWI"),
        F.percentile_approx("ffwi", 0.75, 10000).alias("UpperQuartileFFWI")))
