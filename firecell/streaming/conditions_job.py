"""Live conditions: each sensor's latest plausible reading with its score.

A sensor is known by its exact coordinates.  Every micro-batch is reduced to one
reading per sensor and folded into a snapshot, which stays readable meanwhile.
Keeping the later of two readings gives the same result in any order and however
often, so neither late nor repeated batches need to be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.functions.ffwi import is_finite
from firecell.operators.intake import judge_stream_records
from firecell.operators.readings import with_ffwi, with_region
from firecell.schemas import MEASUREMENTS, RECORD_KEY
from firecell.session import configure
from firecell.sinks.snapshot import read_snapshot, refresh_snapshot
from firecell.sources.tables import spread
from firecell.streaming.common import start

SENSOR = ("latitude", "longitude")
# What decides between two readings of a sensor, most important first.
RECENCY = ("ts", "arrival_ts", "shard_id", "sequence_number")


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per sensor: its latest reading.  Aggregated before the shuffle."""
    latest = F.max_by(F.struct(*RECENCY, *MEASUREMENTS), F.struct(*RECENCY)).alias("latest")
    return readings.groupBy(*SENSOR).agg(latest).select(*SENSOR, "latest.*")


def fold_conditions(batch: DataFrame, path: str) -> None:
    """Bring the conditions at ``path`` up to date with a batch of stream records."""
    spark = configure(batch.sparkSession)
    judged = judge_stream_records(spread(batch), keep=RECORD_KEY)
    located = judged.where("reason IS NULL").where(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
    readings = latest_readings(located)
    try:
        shown = read_snapshot(spark, path).select(readings.columns)
        readings = latest_readings(readings.unionByName(shown))
    except FileNotFoundError:
        pass  # the first batch
    refresh_snapshot(with_region(with_ffwi(readings)), path)


def run_conditions_stream(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping current conditions at ``path`` from a normalised record stream."""
    configure(records.sparkSession)
    return start(records.writeStream.foreachBatch(lambda batch, _: fold_conditions(batch, path)), checkpoint, trigger)


def current_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Each sensor's latest reading; silent sensors stay listed."""
    return read_snapshot(spark, path).select(*SENSOR, "region", "ts", "arrival_ts", *MEASUREMENTS, "ffwi")
