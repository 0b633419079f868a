"""The streaming jobs, run over stored tables until they have read everything.

Each function starts the job with an ``availableNow`` trigger on a file
stream of the table, waits for it to finish, and returns what it wrote.
Output and checkpoints go to a new folder under the session's shared folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.operators.intake import judge_agent_lines, judge_stream_records
from firecell.operators.readings import with_date_parts
from firecell.operators.recovery import accepted_table, quarantine_table, recover
from firecell.operators.rollup import roll_up
from firecell.schemas import DATE_PARTS, MEASUREMENTS, RECORD_KEY
from firecell.session import configure, scratch_path
from firecell.sinks.parquet import write_quarantine
from firecell.sinks.snapshot import read_snapshot
from firecell.sources.stream import table_stream
from firecell.sources.tables import read_table, spread
from firecell.streaming.alert_job import current_alerts, run_alert_stream
from firecell.streaming.archive_job import ARCHIVE_COLUMNS, run_raw_archive
from firecell.streaming.conditions_job import current_conditions, run_conditions_stream
from firecell.streaming.day_state import current_day_summary, run_day_summary_stream
from firecell.streaming.ledger import DeliveryLedger, run_delivery_ledger
from firecell.streaming.log_job import log_progress, run_log_intake
from firecell.streaming.profile_job import run_batch_profile_stream
from firecell.streaming.snapshot_job import run_snapshot_stream
from firecell.streaming.summary_job import (read_summary_output, run_agent_summary_stream, run_summary_stream,
                                            sketch_table)

UNTIL_READ = {"availableNow": True}
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def _bounded_run(spark: SparkSession):
    """Start queries over a bounded input without the extra micro-batch that
    only advances the watermark; the query copies the setting when it starts."""
    before = spark.conf.get(NO_DATA_BATCHES, None)
    spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(NO_DATA_BATCHES)
        else:
            spark.conf.set(NO_DATA_BATCHES, before)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_stream_summary(spark: SparkSession, data_dir: str, sketches: bool = False) -> str:
    configure(spark)
    base = scratch_path(spark, "stream-summary")
    records = table_stream(spark, data_dir, "sensor_stream")
    with _bounded_run(spark):
        query = run_summary_stream(records, base + "/summary", base + "/checkpoint",
                                   quarantine_path=base + "/quarantine", counts_path=base + "/counts",
                                   trigger=UNTIL_READ, sketches_path=base + "/sketches" if sketches else None)
    _finish(query)
    return base


def stream_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, grid-cell and day summaries of the sensor stream."""
    base = _run_stream_summary(spark, data_dir)
    return read_summary_output(spark, base + "/summary")


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the main job: records read, accepted, rejected, summary rows written."""
    base = _run_stream_summary(spark, data_dir)
    return spark.read.parquet(base + "/counts").select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "records_in", "accepted", "rejected", "rows_out")


def summary_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, monthly and all-time summaries per grid cell, merged from what the main job stored per batch."""
    base = _run_stream_summary(spark, data_dir, sketches=True)
    return roll_up(sketch_table(base + "/sketches").read(spark))


def stream_to_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sensor stream, serve its days by table name, export them and refresh the snapshot."""
    configure(spark)
    base = scratch_path(spark, "stream-snapshot")
    with _bounded_run(spark):
        query = run_snapshot_stream(table_stream(spark, data_dir, "sensor_stream"), base, base + "/checkpoint",
                                    f"stream_summary_{uuid.uuid4().hex[:10]}", trigger=UNTIL_READ)
    _finish(query)
    return read_snapshot(spark, base + "/snapshot")


def fire_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells and hours whose mean score reaches the alert level, after the whole stream has been read."""
    configure(spark)
    base = scratch_path(spark, "fire-alerts")
    with _bounded_run(spark):
        query = run_alert_stream(table_stream(spark, data_dir, "sensor_stream"), base + "/alerts", base + "/checkpoint", trigger=UNTIL_READ)
    _finish(query)
    return current_alerts(spark, base + "/alerts")


def current_conditions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest plausible reading with its score, after the whole stream has been read."""
    configure(spark)
    base = scratch_path(spark, "conditions")
    with _bounded_run(spark):
        query = run_conditions_stream(table_stream(spark, data_dir, "sensor_stream"), base + "/conditions", base + "/checkpoint", UNTIL_READ)
    _finish(query)
    return current_conditions(spark, base + "/conditions")


def delivery_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, deliveries and redelivered records per arrival date and shard, from the ledger of the whole stream."""
    configure(spark)
    base = scratch_path(spark, "delivery-ledger")
    with _bounded_run(spark):
        query = run_delivery_ledger(table_stream(spark, data_dir, "sensor_stream"), base + "/ledger", base + "/checkpoint", UNTIL_READ)
    _finish(query)
    return DeliveryLedger(base + "/ledger").report(spark)


def agent_log_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch cell and day summaries of the collector log lines."""
    configure(spark)
    base = scratch_path(spark, "agent-summary")
    lines = table_stream(spark, data_dir, "agent_log_lines")
    with _bounded_run(spark):
        query = run_agent_summary_stream(lines, base + "/summary", base + "/checkpoint",
                                         quarantine_path=base + "/quarantine", trigger=UNTIL_READ)
    _finish(query)
    return read_summary_output(spark, base + "/summary")


def raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stream record archived unmodified, in folders by reading day."""
    configure(spark)
    base = scratch_path(spark, "raw-archive")
    with _bounded_run(spark):
        query = run_raw_archive(table_stream(spark, data_dir, "sensor_stream"), base + "/archive",
                                base + "/checkpoint", trigger=UNTIL_READ)
    _finish(query)
    archived = spark.read.parquet(base + "/archive")
    return archived.select(*[F.col(c).cast("int").alias(c) if c in ("year", "month", "day") else F.col(c)
                             for c in ARCHIVE_COLUMNS])


def streaming_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-cell, per-day summary after the whole stream has been read."""
    configure(spark)
    base = scratch_path(spark, "day-summary")
    with _bounded_run(spark):
        query = run_day_summary_stream(table_stream(spark, data_dir, "sensor_stream"), base + "/changes",
                                       base + "/checkpoint", trigger=UNTIL_READ)
    _finish(query)
    return current_day_summary(spark, base + "/changes")


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: non-empty partitions, record count and first record."""
    configure(spark)
    base = scratch_path(spark, "batch-profile")
    with _bounded_run(spark):
        query = run_batch_profile_stream(table_stream(spark, data_dir, "sensor_stream"), base + "/profile",
                                         base + "/checkpoint", trigger=UNTIL_READ)
    _finish(query)
    out = spark.read.parquet(base + "/profile")
    return out.select(F.col("batch_id").cast("bigint").alias("batch_id"), "partitions", "records",
                      "first_record")


def judged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered stream record and every collector line, judged; raw text only of the rejected ones."""
    configure(spark)
    records = spread(read_table(spark, data_dir, "sensor_stream").select(*RECORD_KEY, "arrival_ts", "data"))
    lines = spread(read_table(spark, data_dir, "agent_log_lines").select("file_name", "line_no", "line"))
    return judge_stream_records(records).unionByName(judge_agent_lines(lines)).withColumn(
        "raw", F.when(F.col("reason").isNotNull(), F.col("raw")))


def _without_copies(rows: DataFrame) -> DataFrame:
    """Drop the copies of stream records that were delivered more than once."""
    return rows.where("source = 'stream'").dropDuplicates(["source", "record_ref"]).unionByName(rows.where("source = 'agent'"))


def quarantine_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the rejected records of both sources and return the readings recovered."""
    base = scratch_path(spark, "recovery")
    accepted, quarantine = accepted_table(base + "/accepted"), quarantine_table(base + "/quarantine")
    readings = ["source", "record_ref", "ts", "latitude", "longitude", *MEASUREMENTS]
    judged = judged_records(spark, data_dir).select(*readings, "raw", "reason", "arrival_ts").persist()
    # Most records are accepted; without texts, their copies are found by hashing instead of sorting.
    good = _without_copies(judged.where("reason IS NULL").select(*readings))
    accepted.append(with_date_parts(good).withColumn("reason", F.lit(None).cast("string")), 0)
    quarantine.append(_without_copies(judged.where("reason IS NOT NULL").select("source", "record_ref", "raw", "reason", "arrival_ts")), 0)
    judged.unpersist()
    recover(quarantine, accepted)
    return accepted.read(spark).where("reason IS NOT NULL").drop("batch_id", *DATE_PARTS)


def log_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every collector line once and return how far each log file has been read."""
    configure(spark)
    base = scratch_path(spark, "log-intake")
    with _bounded_run(spark):
        query = run_log_intake(table_stream(spark, data_dir, "agent_log_lines"), base + "/intake", base + "/checkpoint", UNTIL_READ)
    _finish(query)
    return log_progress(spark, base + "/intake")


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record of the stream (distinct) and the collector log, with its reason,
    as stored in a quarantine table of its own."""
    configure(spark)
    records = spread(read_table(spark, data_dir, "sensor_stream").select(*RECORD_KEY, "arrival_ts", "data"))
    # Judge before removing copies: only the few rejected rows, raw text
    # included, then move through the de-duplication shuffle.
    stream = judge_stream_records(records).filter(F.col("reason").isNotNull()).dropDuplicates(["record_ref"])
    lines = spread(read_table(spark, data_dir, "agent_log_lines").select("file_name", "line_no", "line"))
    agent = judge_agent_lines(lines).filter(F.col("reason").isNotNull())
    path = scratch_path(spark, "quarantine")
    write_quarantine(stream.unionByName(agent), path)
    return spark.read.parquet(path).select("source", "record_ref", "raw", "reason", "arrival_ts")
