"""Refresh on arrival: when summary files land, serve the days they belong to.

For every distinct notification, every object record is read (not only the
first).  The days named by keys with status 200 are selected from the
summary table after its new partition folders are registered; the rows are
exported as CSV under ``query-results/`` and, only once the export has
succeeded, published as the serving snapshot.  Any failure is raised, so the
caller sees it and the snapshot keeps its previous contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.operators.arrivals import distinct_messages, parse_arrivals, with_path_partition
from firecell.schemas import DATE_PARTS, SUMMARY_COLUMNS, SUMMARY_SCHEMA
from firecell.session import configure
from firecell.sinks.catalog import recover_partitions, register_days
from firecell.sinks.parquet import export_result
from firecell.sinks.snapshot import read_snapshot, refresh_snapshot
from firecell.streaming.common import start

DAYS = "year int, month int, day int"


def arrived_days(events: DataFrame) -> DataFrame:
    """Distinct (year, month, day) named by arrived summary-file keys."""
    parts = with_path_partition(parse_arrivals(distinct_messages(events)))
    return parts.filter(F.col("status") == 200).select(*DATE_PARTS).distinct()


def select_days(table: DataFrame, days: list[tuple[int, int, int]]) -> DataFrame:
    """Rows of ``table`` whose day is in ``days``, each once.  The days are
    literals, so a partitioned table is scanned in their folders only."""
    months: dict[tuple[int, int], list[int]] = {}
    for year, month, day in days:
        months.setdefault((year, month), []).append(day)
    wanted = F.lit(False)
    for (year, month), numbers in months.items():
        wanted = wanted | ((F.col("year") == year) & (F.col("month") == month) & F.col("day").isin(numbers))
    return table.where(wanted)


def refresh_on_arrival(spark: SparkSession, events: DataFrame, table: str, out_folder: str,
                       snapshot_path: str, label: str, register: str = "arrived",
                       arrived_path: str | None = None) -> DataFrame | None:
    """Handle one set of arrival notifications against catalog table ``table``.

    ``register`` is 'arrived' to register just the partition folders of the
    arrived days (the day list of one set of notifications is small), or
    'all' to recover every partition folder of the table.  With
    ``arrived_path``, which keeps the days of every set handled so far, the
    snapshot holds them all; the export holds the new ones.  Returns the
    snapshot's rows, or None when no notification names a day.  Raises on any
    failure, in which case the snapshot is not touched.
    """
    configure(spark)
    days = arrived_days(events)
    day_list = [tuple(r) for r in days.collect()]
    if not day_list:
        return None
    if register == "all":
        recover_partitions(spark, table)
    else:
        register_days(spark, table, day_list)
    rows = spark.table(table).select(*SUMMARY_COLUMNS)
    path = export_result(select_days(rows, day_list), out_folder, label)
    if arrived_path:
        spark.createDataFrame(day_list, DAYS).write.mode("overwrite").parquet(f"{arrived_path}/set={label}")
        served = [tuple(r) for r in spark.read.parquet(arrived_path).select(*DATE_PARTS).distinct().collect()]
        refresh_snapshot(select_days(rows, served), snapshot_path)
    else:
        exported = spark.read.schema(SUMMARY_SCHEMA).option("header", "true").csv(path)
        refresh_snapshot(exported, snapshot_path)
    return read_snapshot(spark, snapshot_path)


def run_refresh_stream(spark: SparkSession, events: DataFrame, table: str, out_folder: str,
                       snapshot_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``refresh_on_arrival`` for each micro-batch of a notification stream;
    the snapshot holds the days of all batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_on_arrival(spark, batch, table, out_folder, snapshot_path, f"batch-{batch_id}",
                           arrived_path=checkpoint.rstrip("/") + "-days")

    return start(events.writeStream.foreachBatch(handle), checkpoint, trigger)
