"""Collect readings from log files that keep growing.

Lines come as a stream of ``(file_name, line_no, line)``, for instance of the
table that ``take_new_log_lines`` extends as the logs grow.  Each batch stores
its accepted readings and rejected lines once, and what it took of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.operators.intake import judge_agent_lines
from firecell.operators.readings import with_date_parts
from firecell.operators.recovery import accepted_table, quarantine_table
from firecell.session import configure
from firecell.sinks.batches import BatchTable
from firecell.sources.tables import spread
from firecell.streaming.common import start

FILES = ("file_name string, lines bigint, last_line_no bigint, envelopes bigint, accepted bigint, last_ts timestamp, "
         "batch_id bigint, taken_on date")


def _files_table(path: str, progress: str | None = None) -> BatchTable:
    return BatchTable(path.rstrip("/") + "/files", FILES, ["taken_on"], progress)


def run_log_intake(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start taking log lines; ``readings``, ``quarantine`` and ``files`` come under ``path``."""
    configure(lines.sparkSession)
    path, progress = path.rstrip("/"), checkpoint.rstrip("/") + "-progress"
    readings, quarantine = accepted_table(path + "/readings", progress), quarantine_table(path + "/quarantine", progress)
    files = _files_table(path, progress)

    def take(batch: DataFrame, batch_id: int) -> None:
        judged = judge_agent_lines(spread(batch), keep=("file_name", "line_no", "envelope_ok")).persist()
        try:
            good = F.col("reason").isNull()
            readings.append(with_date_parts(judged.where(good)), batch_id)
            quarantine.append(judged.where(~good), batch_id)
            files.append(judged.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("last_line_no"), F.count_if("envelope_ok").alias("envelopes"),
                F.count_if(good).alias("accepted"), F.max("ts").alias("last_ts")).withColumn("taken_on", F.current_date()), batch_id)
        finally:
            judged.unpersist()

    return start(lines.writeStream.foreachBatch(take), checkpoint, trigger)


def log_progress(spark: SparkSession, path: str) -> DataFrame:
    """How far each log file has been taken, and what it held."""
    return _files_table(path).read(spark).groupBy("file_name").agg(
        *(F.sum(c).alias(c) if c in ("lines", "envelopes", "accepted") else F.max(c).alias(c)
          for c in ("lines", "last_line_no", "envelopes", "accepted", "last_ts")))
