"""A ledger of all stream records seen, by arrival day.

A redelivered copy carries the arrival time of its original.  A batch is
therefore checked against the ledger's folders of its own arrival days only,
however old they are and however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.functions.timestamps import utc_date
from firecell.schemas import RECORD_KEY
from firecell.session import configure
from firecell.sinks.batches import BatchTable
from firecell.streaming.common import HAS_KEY, start

# ``known`` marks deliveries of a record that an earlier batch brought.
LEDGER = ("shard_id string, sequence_number string, deliveries bigint, known boolean, batch_id bigint, arrival_day string")


class DeliveryLedger:
    """Tells new records from redelivered ones and counts how often each came."""

    def __init__(self, path: str, progress: str | None = None):
        self.table = BatchTable(path, LEDGER, ["arrival_day"], progress)

    def enter(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's deliveries; returns the keys among them that were known."""
        spark = records.sparkSession
        day = F.coalesce(utc_date("arrival_ts").cast("string"), F.lit("none")).alias("arrival_day")
        keys = records.where(HAS_KEY).groupBy(day, *RECORD_KEY).agg(F.count(F.lit(1)).alias("deliveries"))
        days = [tuple(r) for r in records.where(HAS_KEY).select(day).distinct().collect()]
        there = self.table.read(spark, days)
        earlier = there.where(f"NOT known AND batch_id < {int(batch_id)}").select("arrival_day", *RECORD_KEY, F.lit(True).alias("known"))
        marked = keys.join(earlier, ["arrival_day", *RECORD_KEY], "left").fillna(False, "known")
        self.table.append(marked, batch_id)
        return self.table.read(spark, days).where(f"known AND batch_id = {int(batch_id)}").select(*RECORD_KEY)

    def fresh(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch brought, each once; all are entered.

        Records of a source without keys are all distinct.
        """
        known = self.enter(records, batch_id)
        new = records.where(HAS_KEY).dropDuplicates(list(RECORD_KEY)).join(known, list(RECORD_KEY), "left_anti")
        return new.select(*records.columns).unionByName(records.where(f"NOT ({HAS_KEY})"))

    def report(self, spark: SparkSession) -> DataFrame:
        """Records, deliveries and redelivered records per arrival date and shard."""
        group = ["arrival_day", "shard_id"]
        entries = self.table.read(spark)
        totals = entries.groupBy(*group).agg(F.count_if(~F.col("known")).alias("records"), F.sum("deliveries").alias("deliveries"))
        # Only the few repeated records are told apart by key.
        again = (entries.where("known OR deliveries > 1").select(*group, "sequence_number").distinct()
                 .groupBy(*group).agg(F.count(F.lit(1)).alias("redelivered")))
        return totals.join(again, group, "left").select(
            F.expr("try_cast(arrival_day AS date)").alias("arrival_date"), "shard_id", "records", "deliveries",
            F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"))


def run_delivery_ledger(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping a ledger of a normalised record stream."""
    configure(records.sparkSession)
    ledger = DeliveryLedger(path, checkpoint.rstrip("/") + "-progress")
    keys = records.select(*RECORD_KEY, "arrival_ts")
    return start(keys.writeStream.foreachBatch(lambda batch, batch_id: ledger.enter(batch, batch_id)), checkpoint, trigger)
