"""Summaries of days, months and all time merged from stored per-batch sketches.

Batch medians cannot be merged into a true median.  Each batch therefore also
stores, per grid cell and day, a quantile sketch of every measurement with the
number of readings and the sum of scores.  A sketch stays below a fixed size
however many readings it covers, and sketches merge into one over all their
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.operators.summary import MEDIAN_COLUMNS
from firecell.schemas import DATE_PARTS

# Accuracy of a sketch: a rank error of about 0.2 % after merging, at up to some 20 kB.
SKETCH_SIZE = 1600
SKETCH_COLUMNS = "readings bigint, scored bigint, score_sum double, windSpeed binary, temperature binary, humidity binary"
_MEASURES = [name for _, name in MEDIAN_COLUMNS]
_TOTALS = ("readings", "scored", "score_sum")


def sketch_readings(readings: DataFrame) -> DataFrame:
    """One row of mergeable totals per grid cell and day of scored readings."""
    return readings.groupBy("region", *DATE_PARTS).agg(
        F.count(F.lit(1)).alias("readings"), F.count("ffwi").alias("scored"), F.sum("ffwi").alias("score_sum"),
        *(F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in _MEASURES))


def _merged() -> list:
    return [*(F.sum(c).alias(c) for c in _TOTALS), *(F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in _MEASURES)]


def roll_up(sketches: DataFrame) -> DataFrame:
    """Summaries per grid cell of each day, each month and all time.

    ``period`` is 'day', 'month' or 'all'; date parts that a span does not
    have are null.  A null region is a group of its own.  Medians are lower
    medians of the span's readings within the sketches' rank error.
    """
    days = sketches.groupBy("region", *DATE_PARTS).agg(*_merged()).withColumn("period", F.lit("day"))
    months = (days.groupBy("region", "year", "month").agg(*_merged())
              .withColumn("day", F.lit(None).cast("int")).withColumn("period", F.lit("month")))
    ever = months.groupBy("region").agg(*_merged()).withColumn("period", F.lit("all"))
    ever = ever.withColumns({c: F.lit(None).cast("int") for c in DATE_PARTS})
    medians = [F.kll_sketch_get_quantile_double(c, F.lit(0.5)).alias(name) for name, c in MEDIAN_COLUMNS]
    return days.unionByName(months).unionByName(ever).select(
        "region", "period", *DATE_PARTS, "readings", *medians, F.try_divide("score_sum", "scored").alias("AverageFFWI"))
