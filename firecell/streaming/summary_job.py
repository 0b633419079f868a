"""The main job: per micro-batch regional summaries appended to a day-partitioned table.

Each micro-batch is read and judged once and kept in memory in narrow form.
It then feeds the summary table (accepted readings, scored, keyed and dated),
the quarantine table (rejected records with their reason), a table of counts
and, for later rollups, a table of mergeable sketches.  Every table takes a
batch exactly once, however often the batch is run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.operators.intake import judge_agent_lines, judge_stream_records
from firecell.operators.readings import with_date_parts, with_ffwi, with_region
from firecell.operators.rollup import SKETCH_COLUMNS, sketch_readings
from firecell.operators.summary import summarize
from firecell.schemas import DATE_PARTS, QUARANTINE_SCHEMA, RECORD_KEY
from firecell.session import configure
from firecell.sinks.batches import BatchTable
from firecell.sources.tables import spread
from firecell.streaming.common import start
from firecell.streaming.ledger import DeliveryLedger

COUNTS_SCHEMA = "batch_id bigint, records_in bigint, accepted bigint, rejected bigint, rows_out bigint"
BATCH_SUMMARY_SCHEMA = ("batch_id bigint, region string, MedianWindSpeed double, MedianTemperature double, "
                        "MedianHumidity double, AverageFFWI double, year int, month int, day int")
SKETCH_SCHEMA = f"batch_id bigint, region string, {SKETCH_COLUMNS}, year int, month int, day int"


def summary_table(path: str, progress: str | None = None) -> BatchTable:
    """The table of per-batch summaries at ``path``."""
    return BatchTable(path, BATCH_SUMMARY_SCHEMA, DATE_PARTS, progress)


def sketch_table(path: str, progress: str | None = None) -> BatchTable:
    """The table of per-batch sketches at ``path``."""
    return BatchTable(path, SKETCH_SCHEMA, DATE_PARTS, progress)


class SummaryBatchWriter:
    """``foreachBatch`` function: judge, summarise and write one micro-batch.

    ``progress`` is the folder where the tables note their finished batches;
    it belongs to one stream, like its checkpoint.
    """

    def __init__(self, output_path: str, quarantine_path: str | None = None,
                 counts_path: str | None = None, source: str = "stream", bounds: dict | None = None,
                 ledger: DeliveryLedger | None = None, progress: str | None = None, sketches_path: str | None = None):
        self.summaries = summary_table(output_path, progress)
        self.quarantine = quarantine_path and BatchTable(quarantine_path, QUARANTINE_SCHEMA, ["source"], progress)
        self.sketches = sketches_path and sketch_table(sketches_path, progress)
        self.counts_path = counts_path
        self.source = source
        self.bounds = bounds
        self.ledger = ledger

    def judge(self, batch: DataFrame) -> DataFrame:
        if self.source == "agent":
            return judge_agent_lines(batch, self.bounds)
        judged = judge_stream_records(batch, self.bounds, keep=RECORD_KEY)
        # Only rejected records are stored with their text.
        return judged.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw")))

    def __call__(self, batch: DataFrame, batch_id: int) -> list[tuple]:
        """Write one batch; returns the days its summaries belong to."""
        spark = configure(batch.sparkSession)
        judged = self.judge(spread(batch)).persist()
        fresh = None
        try:
            records_in = judged.count()
            if not records_in:
                return []
            fresh = self.ledger.fresh(judged, batch_id).persist() if self.ledger else judged
            got = fresh.agg(F.count_if(F.col("reason").isNull()).alias("accepted"), F.count("reason").alias("rejected")).first()
            readings = with_date_parts(with_region(with_ffwi(fresh.where("reason IS NULL"))))
            days = [tuple(r) for r in readings.select(*DATE_PARTS).distinct().collect()]
            if days:
                self.summaries.append(summarize(readings), batch_id)
            if days and self.sketches:
                self.sketches.append(sketch_readings(readings), batch_id)
            if got.rejected and self.quarantine:
                self.quarantine.append(fresh.where("reason IS NOT NULL"), batch_id)
            if self.counts_path:
                rows_out = self.summaries.read(spark, days).where(F.col("batch_id") == batch_id).count()
                counts = spark.createDataFrame([(int(batch_id), records_in, got.accepted, got.rejected, rows_out)], COUNTS_SCHEMA)
                (counts.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(self.counts_path))
            return days
        finally:
            judged.unpersist()
            if fresh is not None:
                fresh.unpersist()


def run_summary_stream(records: DataFrame, output_path: str, checkpoint: str,
                       quarantine_path: str | None = None, counts_path: str | None = None,
                       trigger: dict | None = None, bounds: dict | None = None,
                       sketches_path: str | None = None) -> StreamingQuery:
    """Start the summary job on a normalised record stream (see ``read_stream``).

    Redelivered records are dropped across batches and restarts: a ledger of
    all records is kept beside the checkpoint.  ``sketches_path`` stores what
    ``roll_up`` needs to summarise days, months and all time.
    """
    configure(records.sparkSession)
    beside = checkpoint.rstrip("/")
    writer = SummaryBatchWriter(output_path, quarantine_path, counts_path, "stream", bounds,
                                DeliveryLedger(beside + "-ledger", beside + "-progress"), beside + "-progress", sketches_path)
    return start(records.writeStream.foreachBatch(writer), checkpoint, trigger)


def run_agent_summary_stream(lines: DataFrame, output_path: str, checkpoint: str,
                             quarantine_path: str | None = None, counts_path: str | None = None,
                             trigger: dict | None = None, bounds: dict | None = None) -> StreamingQuery:
    """Start the summary job on collector log lines ``(file_name, line_no, line)``.

    Every line is its own record; the file source reads each file once,
    across restarts, so no ledger is needed.
    """
    configure(lines.sparkSession)
    writer = SummaryBatchWriter(output_path, quarantine_path, counts_path, "agent", bounds,
                                progress=checkpoint.rstrip("/") + "-progress")
    return start(lines.writeStream.foreachBatch(writer), checkpoint, trigger)


def read_summary_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The job's table, ``batch_id`` first."""
    return summary_table(output_path).read(spark)
