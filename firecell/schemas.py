"""Column names and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Members of one sensor reading, in the order the sensors send them.
READING_FIELDS = ("timestamp", "latitude", "longitude", "temperature", "humidity", "windSpeed")
MEASUREMENTS = ("temperature", "humidity", "windSpeed")

READING_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("windSpeed", T.DoubleType()),
])

# One record as a stream source delivers it.
STREAM_RECORD_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("data", T.StringType()),
])
RECORD_KEY = ("shard_id", "sequence_number")

AGENT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The regional summary table; year, month and day are its partition columns.
SUMMARY_MEASURES = ("MedianWindSpeed", "MedianTemperature", "MedianHumidity", "AverageFFWI")
DATE_PARTS = ("year", "month", "day")
SUMMARY_COLUMNS = ("region",) + SUMMARY_MEASURES + DATE_PARTS
SUMMARY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("MedianWindSpeed", T.DoubleType()),
    T.StructField("MedianTemperature", T.DoubleType()),
    T.StructField("MedianHumidity", T.DoubleType()),
    T.StructField("AverageFFWI", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Plausible measurement ranges, bounds inclusive: degrees Fahrenheit, percent
# relative humidity, miles per hour.
DEFAULT_BOUNDS = {
    "temperature": (-80.0, 80.0),
    "humidity": (0.0, 100.0),
    "windSpeed": (0.0, 50.0),
}

# Reasons a record is set aside, in the order they are tested.
REJECT_REASONS = ("malformed", "missing_measurement", "out_of_range", "bad_timestamp")

# Accepted readings by day; ``reason`` is the original one of recovered readings, else null.
ACCEPTED_SCHEMA = ("source string, record_ref string, reason string, ts timestamp, latitude double, longitude double, "
                   "temperature double, humidity double, windSpeed double, batch_id bigint, year int, month int, day int")
# Rejected records by source.
QUARANTINE_SCHEMA = "record_ref string, raw string, reason string, arrival_ts timestamp, batch_id bigint, source string"
