"""Stream sources normalised to the record layout the jobs expect.

Every stream of readings is turned into rows of
``(shard_id, sequence_number, partition_key, arrival_ts, data)``.  Connectors
name these differently; ``read_stream`` maps the common spellings, so the jobs
run unchanged on a file source in tests and on a message-bus connector in
production.  Start positions (oldest retained record first) are connector
options and pass through untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firecell.files import exists, read_text, replace_text
from firecell.schemas import AGENT_LINE_SCHEMA
from firecell.session import shared_dir
from firecell.sinks.snapshot import read_snapshot, refresh_snapshot

# How far each log file has been read.
LOG_PROGRESS = "file_name string, bytes bigint, lines bigint"

# Connector column spellings for each normalised column, first match wins.
_ALIASES = {
    "shard_id": ("shard_id", "shardId", "partition"),
    "sequence_number": ("sequence_number", "sequenceNumber", "offset"),
    "partition_key": ("partition_key", "partitionKey", "key"),
    "arrival_ts": ("arrival_ts", "approximateArrivalTimestamp", "timestamp"),
    "data": ("data", "value"),
}


def normalise_records(df: DataFrame) -> DataFrame:
    """Project a connector's columns onto the record layout; bytes become UTF-8 text."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for target, candidates in _ALIASES.items():
        found = next((by_lower[c.lower()] for c in candidates if c.lower() in by_lower), None)
        if found is None:
            cols.append(F.lit(None).cast("string" if target != "arrival_ts" else "timestamp").alias(target))
            continue
        c = F.col(found)
        dtype = df.schema[found].dataType
        if target == "arrival_ts":
            c = c.cast("timestamp")
        elif isinstance(dtype, T.BinaryType):
            c = F.decode(c, "UTF-8")
        else:
            c = c.cast("string")
        cols.append(c.alias(target))
    return df.select(*cols)


def read_stream(spark: SparkSession, fmt: str, options: dict | None = None,
                path: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Open a streaming source and normalise it to the record layout.

    ``fmt`` and ``options`` go straight to ``spark.readStream``; for a
    message-bus connector pass its start-position option for the oldest
    retained record.  File sources need ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path else reader.load()
    return normalise_records(df)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table ``<data_dir>/<name>.parquet`` with the file source.

    The file source starts from the files already present, so the first
    micro-batch reads the table from its oldest row, and later files are
    picked up as they land.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if _is_directory(spark, path):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", os.path.basename(path))
    return reader.parquet(os.path.dirname(path) or ".")


def _numbered_lines(files: DataFrame) -> DataFrame:
    lines = F.split(F.col("value"), "\n")
    # A final line break ends the last line rather than starting an empty one.
    lines = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    exploded = files.select(F.col("_file").alias("file_name"), F.posexplode(lines).alias("_i", "line"))
    return exploded.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def _log_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line with its file, the file's listed size, and the block it was read in."""
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"))


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based number in its file, and the lines and bytes of the file.

    A block's lines have consecutive ids, so only one row per block is needed
    to number them, and blocks of a long file are handled side by side.
    """
    blocks = lines.groupBy("file_name", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.sum(F.octet_length("line") + 1).alias("_b"))
    whole = Window.partitionBy("file_name")
    before = F.sum("_n").over(whole.orderBy("_block")) - F.col("_n")
    blocks = blocks.select("file_name", "_block", (before - F.col("_first") + 1).alias("_shift"),
                           F.sum("_n").over(whole).alias("_lines"), F.sum("_b").over(whole).alias("_bytes"))
    return lines.join(blocks, ["file_name", "_block"]).withColumn("line_no", F.col("_id") + F.col("_shift"))


def read_agent_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Collector log files as ``(file_name, line_no, line)``, one row per line.

    Lines keep their 1-based numbers; a carriage return before a line break
    stays in the line, as the envelope parser ignores white space around it.
    """
    return _number_lines(_log_lines(spark, folder)).select("file_name", "line_no", "line")


def take_new_log_lines(spark: SparkSession, folder: str, taken: str) -> int:
    """Append to the table ``taken`` the log lines that it does not hold yet.

    Run it again whenever the logs may have grown: each line is taken once,
    also after a run that stopped midway.  How far each log was read is kept
    beside the table, and logs that have not grown since are not opened.  A
    last line without a line break is still being written and waits for a
    later run.  The table can be read as a stream, which sees the new lines as
    new files.  Returns how many logs were read.
    """
    shared_dir(spark)
    taken = taken.rstrip("/")
    progress, begun = taken + "-progress", taken + "-begun"
    known = read_snapshot(spark, progress) if exists(spark, progress) else spark.createDataFrame([], LOG_PROGRESS)
    listed = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file_name"), F.col("length").alias("size"))
    grown = (listed.join(known, "file_name", "left").where("size > coalesce(bytes, 0)").select("file_name").collect())
    if not grown:
        return 0
    # The logs may grow while they are read, so all steps use one reading.
    lines = _number_lines(_log_lines(spark, [r.file_name for r in grown]).checkpoint())
    ended = lines.where("line_no < _lines OR _bytes <= _size").join(known.select("file_name", "lines"), "file_name", "left")
    new = ended.where("line_no > coalesce(lines, 0)").select("file_name", "line_no", "line")
    spark.createDataFrame([], AGENT_LINE_SCHEMA).write.mode("ignore").parquet(taken)
    if read_text(spark, begun):
        # The last run stopped between storing its lines and noting how far it had read.
        stored = spark.read.schema(AGENT_LINE_SCHEMA).parquet(taken).select("file_name", "line_no")
        new = new.join(stored, ["file_name", "line_no"], "left_anti")
    replace_text(spark, begun, "begun")
    new.write.mode("append").parquet(taken)
    read = (lines.groupBy("file_name").agg(F.max("_size").alias("bytes"), F.max(
        F.when(F.expr("line_no < _lines OR _bytes <= _size"), F.col("line_no")).otherwise(0)).alias("lines")))
    refresh_snapshot(known.join(read, "file_name", "left_anti").unionByName(read), progress)
    replace_text(spark, begun, "")
    return len(grown)


def stream_agent_log_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream collector log files that are complete when they land, one row per line.

    The file source reads each new file once, across restarts; for files that
    still grow, stream the table of ``take_new_log_lines``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True).select(F.input_file_name().alias("_file"), "value")
    return _numbered_lines(files)
