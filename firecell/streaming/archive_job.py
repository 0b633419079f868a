"""Raw archive: every delivered record, unmodified, in folders by reading day.

Nothing is filtered; malformed and implausible records are archived too.  A
record is dated by its reading time when its text is a JSON object with a
valid ``timestamp`` member, whatever its other members; otherwise it lands in
the null partition.  A batch that is run again neither loses nor repeats
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.functions.json_text import as_string, is_object_text, with_member_kinds, with_members
from firecell.functions.timestamps import date_part_columns, reading_instant
from firecell.schemas import DATE_PARTS
from firecell.session import configure
from firecell.sinks.batches import BatchTable
from firecell.streaming.common import start
from firecell.streaming.ledger import DeliveryLedger

ARCHIVE_COLUMNS = ("shard_id", "sequence_number", "partition_key", "arrival_ts", "raw", "year", "month", "day")
ARCHIVE_SCHEMA = ("shard_id string, sequence_number string, partition_key string, arrival_ts timestamp, raw string, "
                  "batch_id bigint, year int, month int, day int")


def archive_rows(records: DataFrame) -> DataFrame:
    """Archive layout of records: the raw text as delivered plus its reading day."""
    parsed = with_members(records, F.col("data"), ("timestamp",), "_a_")
    parsed = with_member_kinds(parsed, "_a_", ("timestamp",))
    text = as_string(F.col("_a_timestamp"), F.col("_k_timestamp"))
    ts = F.when(is_object_text(F.col("data"), F.col("_a__corrupt")), reading_instant(text))
    return parsed.select("shard_id", "sequence_number", "partition_key", "arrival_ts",
                         F.col("data").alias("raw"), *date_part_columns(ts))


def run_raw_archive(records: DataFrame, archive_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start archiving a normalised record stream, one copy per record key."""
    configure(records.sparkSession)
    beside = checkpoint.rstrip("/")
    ledger = DeliveryLedger(beside + "-ledger", beside + "-progress")
    table = BatchTable(archive_path, ARCHIVE_SCHEMA, DATE_PARTS, beside + "-progress")

    def archive(batch: DataFrame, batch_id: int) -> None:
        table.append(archive_rows(ledger.fresh(batch, batch_id)), batch_id)

    return start(records.writeStream.foreachBatch(archive), checkpoint, trigger)
