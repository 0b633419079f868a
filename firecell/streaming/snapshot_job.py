"""From the sensor stream to the dashboard in one job.

Each micro-batch is summarised into the job's table.  The day folders it wrote
are then registered in the catalog, exported as CSV and, once the export has
succeeded, the serving snapshot is refreshed with the whole table.  Any error
stops the query, and the snapshot keeps its last complete contents.

A refresh writes the whole summary table, so the trigger interval should be
what the dashboard needs rather than the shortest possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firecell.session import configure
from firecell.sinks.catalog import define_summary_table, register_days
from firecell.sinks.parquet import export_result
from firecell.sinks.snapshot import refresh_snapshot
from firecell.streaming.arrival_job import select_days
from firecell.streaming.common import start
from firecell.streaming.ledger import DeliveryLedger
from firecell.streaming.summary_job import SummaryBatchWriter


def run_snapshot_stream(records: DataFrame, output: str, checkpoint: str, table: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start summarising and serving a normalised record stream.

    Under ``output`` come the folders ``summary``, ``quarantine``, ``counts``,
    ``query-results`` and ``snapshot`` (see ``read_snapshot``); ``table`` is
    the summary table's name in the catalog.
    """
    spark = configure(records.sparkSession)
    output, beside = output.rstrip("/"), checkpoint.rstrip("/")
    summarise = SummaryBatchWriter(output + "/summary", output + "/quarantine", output + "/counts",
                                   ledger=DeliveryLedger(beside + "-ledger", beside + "-progress"), progress=beside + "-progress")
    define_summary_table(spark, table, output + "/summary", per_batch=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = summarise(batch, batch_id)
        if days:
            register_days(session, table, days)
            export_result(select_days(session.table(table), days), output, f"batch-{batch_id}")
            refresh_snapshot(session.table(table), output + "/snapshot")

    return start(records.writeStream.foreachBatch(handle), checkpoint, trigger)
