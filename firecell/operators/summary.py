"""Regional summaries: lower medians of the measurements and the mean score.

``summarize`` uses ``percentile_approx``, a bounded-memory sketch that Spark
merges map-side, so a grid cell holding a third of all readings costs one
sketch per task rather than one task holding the cell.  With the default
accuracy of 10 000 the returned value is an element of the group whose rank is
within n/10 000 of the lower median, the ceil(n/2)-th smallest.

``exact_lower_medians`` finds the exact ceil(n/2)-th smallest without putting
a whole group into one task: values are counted per (group, value), range
partitioned across tasks, and only the one slice of each group that holds the
target rank is sorted.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firecell.schemas import DATE_PARTS

MEDIAN_COLUMNS = (("MedianWindSpeed", "windSpeed"),
                  ("MedianTemperature", "temperature"),
                  ("MedianHumidity", "humidity"))
DEFAULT_ACCURACY = 10000


def median_columns(accuracy: int = DEFAULT_ACCURACY):
    """Approximate lower medians of wind, temperature and humidity."""
    return [F.percentile_approx(F.col(src), 0.5, accuracy).alias(name) for name, src in MEDIAN_COLUMNS]


def mean_ffwi():
    """Mean of the per-reading scores (nulls skipped, zeros and 100s counted)."""
    return F.avg("ffwi").alias("AverageFFWI")


def summarize(df: DataFrame, by_day: bool = True, extra_keys=(), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per grid cell (and UTC day when ``by_day``) of scored readings.

    A null region is a group of its own.  Output columns follow the summary
    table: region, the three medians, AverageFFWI, then year, month, day.
    """
    keys = list(extra_keys) + ["region"] + (list(DATE_PARTS) if by_day else [])
    out = df.groupBy(*keys).agg(*median_columns(accuracy), mean_ffwi())
    cols = list(extra_keys) + ["region", "MedianWindSpeed", "MedianTemperature", "MedianHumidity",
                               "AverageFFWI"] + (list(DATE_PARTS) if by_day else [])
    return out.select(*cols)


def value_counts(df: DataFrame, keys, value_cols) -> DataFrame:
    """Rows per (group, measure, value) for each of ``value_cols``; nulls skipped.

    The counting aggregates map-side, so repeated values of a hot group
    collapse in every task before the shuffle.
    """
    keys = list(keys)
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                      for c in value_cols])
    long = (df.select(*keys, F.explode(pairs).alias("_m"))
              .select(*keys, "_m.measure", "_m.value").filter(F.col("value").isNotNull()))
    return long.groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("c"))


def ranged_counts(spark: SparkSession, counts: DataFrame, keys, slices: int | None = None) -> DataFrame:
    """Value counts range-partitioned by (group, measure, value) into ``slices``
    slices and checkpointed, which pins each count to its slice number."""
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (counts.repartitionByRange(slices, *keys, "measure", "value")
            .withColumn("slice", F.spark_partition_id())
            .checkpoint())


def lower_medians_from_counts(ranged: DataFrame, keys, measures) -> DataFrame:
    """Exact ceil(n/2)-th smallest value per (group, measure) from ranged counts.

    Totals per slice (at most groups + slices rows) locate the one slice of
    each group that holds the target rank; only that slice's values are
    ordered.  Returns (keys..., measure, value, n).
    """
    keys = list(keys)
    gk = keys + ["measure"]
    ranged = ranged.filter(F.col("measure").isin(*measures))
    per_slice = ranged.groupBy(*gk, "slice").agg(F.sum("c").alias("slice_n"))
    by_slice = Window.partitionBy(*gk).orderBy("slice")
    whole = Window.partitionBy(*gk)
    per_slice = (per_slice
                 .withColumn("before", F.sum("slice_n").over(by_slice) - F.col("slice_n"))
                 .withColumn("n", F.sum("slice_n").over(whole))
                 .withColumn("k", F.ceil(F.col("n") / F.lit(2)))
                 .filter((F.col("before") < F.col("k")) & (F.col("before") + F.col("slice_n") >= F.col("k"))))
    found = per_slice.select(*(F.col(c).alias(f"_{c}") for c in gk + ["slice"]), "before", "n", "k")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in gk + ["slice"]]
    # There is a row per group on this side too, so it must not be broadcast.
    target = ranged.join(found.hint("merge"), reduce(and_, same))
    running = Window.partitionBy(*gk, "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (target
            .withColumn("rank_to", F.col("before") + F.sum("c").over(running))
            .filter((F.col("rank_to") >= F.col("k")) & (F.col("rank_to") - F.col("c") < F.col("k")))
            .select(*keys, "measure", "value", "n"))


def of_measure(measure: str, column: str):
    """The value of ``column`` in a group's only row for ``measure``."""
    return F.max(F.when(F.col("measure") == measure, F.col(column)))


def exact_lower_medians(spark: SparkSession, df: DataFrame, keys, value_cols,
                        slices: int | None = None) -> DataFrame:
    """Exact ceil(n/2)-th smallest of each value column per group of ``keys``.

    Returns one row per group with ``n`` (rows in the group with a value in
    the first column) and one column per value column holding its lower
    median.  Null keys form their own groups.  No task holds a whole group:
    see ``value_counts``, ``ranged_counts`` and ``lower_medians_from_counts``.
    """
    keys, value_cols = list(keys), list(value_cols)
    ranged = ranged_counts(spark, value_counts(df, keys, value_cols), keys, slices)
    picked = lower_medians_from_counts(ranged, keys, value_cols)
    wide = picked.groupBy(*keys).agg(of_measure(value_cols[0], "n").alias("n"), *(of_measure(c, "value").alias(c) for c in value_cols))
    return wide.filter(F.col("n").isNotNull())
