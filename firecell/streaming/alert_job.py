"""Live fire-risk alerts that late readings can raise, change or withdraw.

An alert is a grid cell and hour whose mean score reaches a level.  Each batch
stores the count, sum and peak of its scores per cell and hour of the readings'
own time.  The means of just these hours are then compared without and with
the batch, reading only their days' folders, and what changed is appended to a
log.  The current alerts are the last word of the log on each cell and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.functions.ffwi import is_finite
from firecell.operators.intake import judge_stream_records
from firecell.operators.readings import with_date_parts, with_ffwi, with_region
from firecell.schemas import DATE_PARTS, RECORD_KEY
from firecell.session import configure
from firecell.sinks.batches import BatchTable
from firecell.sources.tables import spread
from firecell.streaming.common import start
from firecell.streaming.ledger import DeliveryLedger

HOURS = ("region string, hour_start timestamp, readings bigint, score_sum double, peak double, "
         "batch_id bigint, year int, month int, day int")
CHANGES = ("region string, hour_start timestamp, readings bigint, AverageFFWI double, PeakFFWI double, "
           "change string, batch_id bigint, year int, month int, day int")
ALERT_LEVEL = 50.0
MICROS_PER_HOUR = 3_600_000_000
CELL_HOUR = ("region", "hour_start", *DATE_PARTS)


def utc_hour_start(ts: str) -> Column:
    """The first instant of the UTC hour an instant lies in."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hourly_scores(judged: DataFrame) -> DataFrame:
    """Count, sum and peak of the scores per grid cell and hour; readings
    without finite coordinates or a score are left out."""
    located = judged.where(F.col("reason").isNull() & is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    scored = with_date_parts(with_region(with_ffwi(located))).where("ffwi IS NOT NULL")
    return scored.withColumn("hour_start", utc_hour_start("ts")).groupBy(*CELL_HOUR).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("ffwi").alias("score_sum"), F.max("ffwi").alias("peak"))


class AlertBatchWriter:
    """``foreachBatch`` function: fold one micro-batch into the alerts."""

    def __init__(self, path: str, ledger: DeliveryLedger | None = None, level: float = ALERT_LEVEL, progress: str | None = None):
        self.hours = BatchTable(path.rstrip("/") + "/hours", HOURS, DATE_PARTS, progress)
        self.changes = BatchTable(path.rstrip("/") + "/changes", CHANGES, DATE_PARTS, progress)
        self.ledger = ledger
        self.level = level

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = configure(batch.sparkSession)
        judged = judge_stream_records(spread(batch), keep=RECORD_KEY).drop("raw", "source", "record_ref").persist()
        try:
            fresh = self.ledger.fresh(judged, batch_id) if self.ledger else judged
            self.hours.append(hourly_scores(fresh), batch_id)
            days = [tuple(r) for r in judged.where("reason IS NULL").select("ts").transform(with_date_parts)
                    .select(*DATE_PARTS).distinct().collect()]
        finally:
            judged.unpersist()
        if days:
            self.changes.append(self._changed(self.hours.read(spark, days), batch_id), batch_id)

    def _changed(self, hours: DataFrame, batch_id: int) -> DataFrame:
        """The alerts of a batch's own cells and hours that differ from before it."""
        earlier = F.col("batch_id") < batch_id
        totals = hours.where(F.col("batch_id") <= batch_id).groupBy(*CELL_HOUR).agg(
            F.max("batch_id").alias("latest"), F.sum("readings").alias("readings"), F.max("peak").alias("PeakFFWI"),
            (F.sum("score_sum") / F.sum("readings")).alias("AverageFFWI"),
            F.try_divide(F.sum(F.when(earlier, F.col("score_sum"))), F.sum(F.when(earlier, F.col("readings")))).alias("before"))
        was, now = F.coalesce(F.col("before") >= self.level, F.lit(False)), F.col("AverageFFWI") >= self.level
        change = F.when(~was & now, "new").when(was & ~now, "withdrawn").when(was & now, "changed")
        return totals.where(F.col("latest") == batch_id).withColumn("change", change).where("change IS NOT NULL")


def run_alert_stream(records: DataFrame, path: str, checkpoint: str, level: float = ALERT_LEVEL,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start keeping alerts at ``path`` from a normalised record stream."""
    configure(records.sparkSession)
    beside = checkpoint.rstrip("/")
    ledger = DeliveryLedger(beside + "-ledger", beside + "-progress")
    return start(records.writeStream.foreachBatch(AlertBatchWriter(path, ledger, level, beside + "-progress")), checkpoint, trigger)


def alert_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every alert raised, changed or withdrawn, with the batch that did it."""
    return BatchTable(path.rstrip("/") + "/changes", CHANGES, DATE_PARTS).read(spark)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The grid cells and hours whose mean score reaches the level now."""
    values = F.struct("readings", "AverageFFWI", "PeakFFWI", "change")
    last = alert_changes(spark, path).groupBy("region", "hour_start").agg(F.max_by(values, "batch_id").alias("last"))
    return last.where("last.change <> 'withdrawn'").select("region", "hour_start", "last.readings", "last.AverageFFWI", "last.PeakFFWI")
