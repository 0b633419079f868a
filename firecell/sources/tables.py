"""Batch reads of the feed's stored tables (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filters later in the plan reach the Parquet scan.
    """
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread the rows of an input with very few splits over all cores.

    A table written as a few large row groups scans in a few tasks, while the
    JSON parse that follows could use every core.  The shuffle is only worth
    it where most cores would stand idle, so an input with splits for a
    quarter of them is read as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 4 * df.rdd.getNumPartitions() > cores else df.repartition(cores)
