"""Queries and maintenance of the date-partitioned summary table, and the
file-arrival notifications that announce new summary files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.operators.arrivals import distinct_messages, parse_arrivals, with_path_partition
from firecell.schemas import DATE_PARTS, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from firecell.session import configure, scratch_path
from firecell.sinks.catalog import compact_table, define_summary_table, query_day, recover_partitions as recover
from firecell.sinks.parquet import by_day, export_result, remove_repeated_rows
from firecell.sources.tables import read_table
from firecell.streaming.arrival_job import refresh_on_arrival

# The day a dashboard asks for in the day queries below.
DAY = (2024, 7, 15)

# SQL statements of what some queries here return, written for DuckDB over the
# stored tables registered as views under their table names.  The test suite
# runs each one and compares it with the query.

# Every summary row of 2024-07-15, repeated rows included.
DAY_ROWS_SQL = """
SELECT region, MedianWindSpeed, MedianTemperature, MedianHumidity, AverageFFWI, year, month, day
FROM weather_summary
WHERE year = 2024 AND month = 7 AND day = 15
"""

# One row per distinct combination of all summary columns.
DISTINCT_SUMMARY_ROWS_SQL = """
SELECT DISTINCT region, MedianWindSpeed, MedianTemperature, MedianHumidity, AverageFFWI, year, month, day
FROM weather_summary
"""

# Rows in each day partition of the summary table.
ROWS_PER_DAY_PARTITION_SQL = """
SELECT year, month, day, count(*) AS rows
FROM weather_summary
GROUP BY year, month, day
"""


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "weather_summary").select(*SUMMARY_COLUMNS)


def publish_summary_table(spark: SparkSession, data_dir: str, files_per_day: int | None = None) -> str:
    """Write the stored summary rows as day folders outside the catalog, define
    a table over them, and return the table name (partitions not yet registered).

    With ``files_per_day``, days hold about that many files, as they do after
    as many micro-batches.
    """
    path = scratch_path(spark, "weather-summary")
    rows = summary_rows(spark, data_dir)
    arranged = rows.repartition(files_per_day) if files_per_day else by_day(rows)
    arranged.write.partitionBy(*DATE_PARTS).parquet(path)
    name = f"weather_summary_{uuid.uuid4().hex[:10]}"
    define_summary_table(spark, name, path)
    return name


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the day folders of the summary table, then count rows per partition."""
    name = publish_summary_table(spark, data_dir)
    recover(spark, name)
    return (spark.table(name).groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("rows"))
            .select(*[F.col(c).cast("int").alias(c) for c in DATE_PARTS], "rows"))


def day_query(spark: SparkSession, data_dir: str, day: tuple[int, int, int] = DAY) -> DataFrame:
    """Every summary row of one day, all columns, repeated rows included."""
    return query_day(summary_rows(spark, data_dir), *day)


def export_day_results(spark: SparkSession, data_dir: str, day: tuple[int, int, int] = DAY,
                       out_folder: str | None = None) -> DataFrame:
    """Export one day's rows as CSV with a header under ``query-results/`` and return them."""
    out_folder = out_folder or scratch_path(spark, "export")
    rows = day_query(spark, data_dir, day)
    path = export_result(rows, out_folder, "year={}_month={}_day={}".format(*day))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return spark.read.schema(schema).option("header", "true").csv(path)


def summary_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after keeping once the rows that replayed appends repeated;
    only the days that held such rows are written anew."""
    path = scratch_path(spark, "distinct-summary")
    by_day(summary_rows(spark, data_dir)).write.partitionBy(*DATE_PARTS).parquet(path)
    remove_repeated_rows(spark, path, scratch_path(spark, "distinct-staging"))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def parse_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object record of each distinct arrival notification."""
    events = read_table(configure(spark), data_dir, "arrival_events")
    return parse_arrivals(distinct_messages(events))


def arrival_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year, month and day each arrived object key names, with status 200 or 400."""
    parsed = parse_arrival_events(spark, data_dir)
    return with_path_partition(parsed).select("message_id", "record_index", "object_key",
                                              *DATE_PARTS, "status")


def refresh_on_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle the stored arrival notifications: register partitions, select the
    arrived days, export them and refresh the serving snapshot."""
    name = publish_summary_table(spark, data_dir)
    events = read_table(configure(spark), data_dir, "arrival_events")
    out = scratch_path(spark, "arrivals")
    return refresh_on_arrival(spark, events, name, out, out + "/snapshot", "arrivals")


def summary_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table, served by name, after its days of many small files were rewritten into few."""
    name = publish_summary_table(spark, data_dir, files_per_day=12)
    recover(spark, name)
    compact_table(spark, name)
    return spark.table(name)
