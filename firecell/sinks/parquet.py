"""Parquet and CSV writers for whole tables and days (see ``batches`` for micro-batches)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.schemas import DATE_PARTS, SUMMARY_COLUMNS


def _dynamic_overwrite(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).format(fmt).save(path))


def by_day(df: DataFrame) -> DataFrame:
    """Rows arranged by day, so that a day folder gets few files; adaptive
    execution splits a day too large for one task."""
    return df.hint("rebalance", *DATE_PARTS)


def write_summary(df: DataFrame, path: str) -> None:
    """Append summary rows under ``year=/month=/day=`` folders."""
    by_day(df.select(*SUMMARY_COLUMNS)).write.mode("append").partitionBy(*DATE_PARTS).parquet(path)


def replace_days(df: DataFrame, path: str) -> None:
    """Overwrite only the day partitions present in ``df``; other days stay.
    Rows of a per-batch table keep their ``batch_id``."""
    more = [c for c in ("batch_id",) if c in df.columns]
    _dynamic_overwrite(by_day(df.select(*more, *SUMMARY_COLUMNS)), path, DATE_PARTS)


def remove_repeated_rows(spark, path: str, staging: str) -> list[tuple[int, int, int]]:
    """Rewrite only the day partitions of the summary table at ``path`` that
    hold repeated rows, keeping one copy of each row.  Returns those days.

    The distinct rows of the affected days are first written to ``staging``
    (a new folder), then copied over their day partitions with a dynamic
    overwrite, so the table is never read and overwritten by the same job.
    Days without repeated rows are not touched.  In a per-batch table, equal
    rows of different batches are not repeats.
    """
    table = spark.read.parquet(path)
    columns = [*SUMMARY_COLUMNS, *(c for c in ("batch_id",) if c in table.columns)]
    table = table.select(*columns)
    repeated = (table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(*DATE_PARTS).distinct())
    days = [tuple(r) for r in repeated.collect()]
    if not days:
        return []
    affected = table.join(repeated, list(DATE_PARTS), "left_semi").distinct()
    affected.write.mode("overwrite").parquet(staging)
    replace_days(spark.read.parquet(staging), path)
    return days


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store rejected records apart from accepted data, by source."""
    df.select("source", "record_ref", "raw", "reason", "arrival_ts").write.mode("append").partitionBy("source").parquet(path)


def export_result(df: DataFrame, folder: str, label: str) -> str:
    """Write ``df`` as CSV files with a header under ``<folder>/query-results/<label>``.

    Each task writes its own file, every file starting with the header line.
    Nulls are empty fields and doubles are written in full, so reading the
    files back gives the same values.  Returns the export path.
    """
    path = os.path.join(folder, "query-results", label)
    (df.write.mode("overwrite").option("header", "true")
       .option("nullValue", "").option("emptyValue", '""').csv(path))
    return path

