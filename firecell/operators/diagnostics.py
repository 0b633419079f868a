"""Operational reports over the stream: load spread, duplicates, lateness, quality.

All of them are aggregations with a map-side combine, so a hot partition key
or a flooding sensor is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from firecell.functions.region import region_key
from firecell.functions.timestamps import utc_date
from firecell.operators.readings import distinct_records, parse_readings
from firecell.schemas import DATE_PARTS, RECORD_KEY

MICROS_PER_HOUR = 3_600_000_000.0


def with_total(df: DataFrame, value_col: str, total_col: str) -> DataFrame:
    """Attach the column total of ``value_col`` to every row.

    The total is a one-row aggregate joined on a constant key, so the build
    side of the join is one row by construction.
    """
    total = df.agg(F.sum(value_col).alias(total_col)).withColumn("_one", F.lit(1))
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(total), "_one").drop("_one"))


def records_per_partition_key(records: DataFrame) -> DataFrame:
    """Rows, share of all rows and distinct shards per partition key (copies count)."""
    per_key = records.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("shard_id").alias("shards"))
    with_all = with_total(per_key, "records", "_all")
    return with_all.select("partition_key", "records",
                           (F.col("records") / F.col("_all")).cast("double").alias("share"), "shards")


def redelivered(records: DataFrame) -> DataFrame:
    """Record keys delivered more than once, with their row counts."""
    return (records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit("redelivered").alias("kind"), *RECORD_KEY, "copies"))


def resent(records: DataFrame) -> DataFrame:
    """Texts held by two or more distinct records, named by the earliest holder.

    Candidates are found by a 64-bit hash of the text: only the hash and the
    record key are shuffled to count distinct holders per hash, and the wide
    text moves through the exact grouping only for rows whose hash is shared.
    """
    hashed = records.select(*RECORD_KEY, "arrival_ts", "data").withColumn("_h", F.xxhash64("data"))
    holders = hashed.select("_h", *RECORD_KEY).distinct()
    shared = holders.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    candidates = distinct_records(hashed.join(shared.select("_h"), "_h", "left_semi"))
    first = F.min(F.struct("arrival_ts", "shard_id", "sequence_number"))
    grouped = candidates.groupBy("data").agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
    return (grouped.filter(F.col("copies") >= 2)
            .select(F.lit("resent").alias("kind"), F.col("_first.shard_id").alias("shard_id"),
                    F.col("_first.sequence_number").alias("sequence_number"), "copies"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    return redelivered(records).unionByName(resent(records))


def reject_counts_by_day(judged: DataFrame) -> DataFrame:
    """Distinct judged records per UTC arrival date and reason ('accepted' for none)."""
    return (judged.groupBy(utc_date("arrival_ts").alias("arrival_date"),
                           F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("records")))


def sensor_day_activity(readings: DataFrame) -> DataFrame:
    """Per sensor (exact coordinates) and UTC day: count, first and last reading time."""
    located = readings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    out = located.groupBy("latitude", "longitude", *DATE_PARTS).agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return out.select("latitude", "longitude", *DATE_PARTS,
                      region_key("latitude", "longitude").alias("region"),
                      "readings", "first_ts", "last_ts")


def sensor_bias(readings: DataFrame) -> DataFrame:
    """How far each sensor reads from the others in its grid cell, on average.

    A reading is compared with the mean of all readings that other sensors
    (exact coordinates) sent for the same cell and UTC hour.  Readings are
    added up per sensor and hour first, so a flooding sensor is one row an
    hour when the cells' totals are joined back.  ``compared`` counts the readings
    that had such company; without any, the biases are null.
    """
    def finite(c):
        return F.abs(F.col(c)) < F.lit(float("inf"))

    names = {"temperature": "temperature_bias", "humidity": "humidity_bias", "windSpeed": "wind_bias"}
    hours = (readings.where(finite("latitude") & finite("longitude"))
             .groupBy("latitude", "longitude", F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in names))
             .withColumn("region", region_key("latitude", "longitude")))
    cells = hours.groupBy("region", "hour").agg(
        F.sum("n").alias("cell_n"), *(F.sum(c).alias(f"cell_{c}") for c in names))
    others = F.col("cell_n") - F.col("n")
    # Null where the sensor was alone.
    apart = {c: F.col(c) - F.col("n") * F.try_divide(F.col(f"cell_{c}") - F.col(c), others) for c in names}
    compared = F.sum(F.when(others > 0, F.col("n")).otherwise(0))
    return (hours.join(cells, ["region", "hour"]).groupBy("latitude", "longitude", "region")
            .agg(F.sum("n").alias("readings"), compared.alias("compared"),
                 *(F.try_divide(F.sum(apart[c]), compared).alias(name) for c, name in names.items())))


def late_arrival_partitions(readings: DataFrame) -> DataFrame:
    """Reading days that received readings after the day ended (UTC arrival date later)."""
    late = readings.filter(utc_date("arrival_ts") > utc_date("ts"))
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(MICROS_PER_HOUR)
    return late.groupBy(*DATE_PARTS).agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.max(delay).cast("double").alias("max_delay_hours"),
        F.max("arrival_ts").alias("last_arrival"))


def sensor_gaps(readings: DataFrame) -> DataFrame:
    """Runs of UTC days with no accepted reading, per sensor, between its first
    and last reading day.

    A window orders each sensor's distinct reading days, so a task holds at
    most one sensor's calendar, however many readings the sensor sent.
    """
    located = readings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    days = located.select("latitude", "longitude", utc_date("ts").alias("day_seen")).distinct()
    following = F.lead("day_seen").over(Window.partitionBy("latitude", "longitude").orderBy("day_seen"))
    gaps = days.withColumn("_next", following).filter(F.datediff("_next", "day_seen") > 1)
    return gaps.select("latitude", "longitude", region_key("latitude", "longitude").alias("region"),
                       F.date_add("day_seen", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
                       (F.datediff("_next", "day_seen") - 1).cast("bigint").alias("missing_days"))


def latest_records(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` distinct records that arrived last, with their parsed fields.

    Ordered by arrival time, then shard and sequence number, latest and
    larger first.  The top-k runs on the narrow key columns; only the chosen
    keys (at most ``n``) are joined back for their text.
    """
    keys = records.select(*RECORD_KEY, "arrival_ts").distinct()
    order = [F.col("arrival_ts").desc(), F.col("shard_id").desc(), F.col("sequence_number").desc()]
    top = keys.orderBy(*order).limit(n)
    chosen = distinct_records(records.join(F.broadcast(top.select(*RECORD_KEY)), list(RECORD_KEY), "left_semi"))
    parsed = parse_readings(chosen.select(*RECORD_KEY, "arrival_ts", "data"), keep_text=False)
    return parsed.orderBy(*order)


def with_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count the rows of ``df`` while a later action runs, with no extra pass.

    Returns the observed frame and an ``Observation`` whose ``get`` holds
    ``{"rows": n}`` once an action on the observed frame has finished.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a distributed
    top-n: each task keeps its own ``n`` best rows).  Print with ``show``."""
    if order_by is None:
        return df.limit(n)
    cols = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    return df.orderBy(*cols).limit(n)


def batch_profile(batch: DataFrame) -> DataFrame:
    """Non-empty partitions, record count and first record of one micro-batch."""
    tagged = batch.select(F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_row"), "data")
    return tagged.agg(
        F.countDistinct("_part").alias("partitions"),
        F.count(F.lit(1)).alias("records"),
        F.min_by(F.col("data"), F.col("_row")).alias("first_record"))
