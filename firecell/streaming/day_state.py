"""Running per-cell, per-day summaries that late readings update in place.

A stateful streaming aggregation keyed by (region, year, month, day) keeps
mergeable sketches for the medians and a sum and count for the mean score, so
each batch only touches the days its readings belong to.  In ``update`` mode
the changed rows of each batch are appended to a change log keyed by batch
number; the current summary is the latest row of each key.  State lives in
the checkpoint, so a restart resumes where it stopped.  The state holds one
entry per cell and day and the key of every record, so that no late reading
is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.operators.intake import judge_stream_records
from firecell.operators.readings import with_date_parts, with_ffwi, with_region
from firecell.operators.summary import summarize
from firecell.schemas import DATE_PARTS, SUMMARY_COLUMNS
from firecell.session import configure
from firecell.sinks.parquet import by_day
from firecell.streaming.common import dedup_records, start

KEY = ("region",) + DATE_PARTS


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*SUMMARY_COLUMNS).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        (by_day(out).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*DATE_PARTS, "batch_id").parquet(path))
    return write


def run_day_summary_stream(records: DataFrame, changes_path: str, checkpoint: str,
                           trigger: dict | None = None,
                           bounds: dict | None = None) -> StreamingQuery:
    """Start the running day summary over a normalised record stream."""
    configure(records.sparkSession)
    judged = judge_stream_records(dedup_records(records), bounds)
    accepted = judged.filter(F.col("reason").isNull())
    summary = summarize(with_date_parts(with_region(with_ffwi(accepted))))
    writer = summary.writeStream.outputMode("update").foreachBatch(_append_changes(changes_path))
    return start(writer, checkpoint, trigger)


def current_day_summary(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest row of every (region, year, month, day) in the change log."""
    log = spark.read.parquet(changes_path)
    latest = log.groupBy(*KEY).agg(F.max_by(F.struct(*SUMMARY_COLUMNS[1:5]), F.col("batch_id")).alias("_v"))
    return latest.select("region", "_v.*", *[F.col(c).cast("int").alias(c) for c in DATE_PARTS]) \
        .select(*SUMMARY_COLUMNS)
