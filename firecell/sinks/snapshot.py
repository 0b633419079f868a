"""The serving snapshot a dashboard reads: whole and readable at any time.

A refresh writes a new version beside the current one and then names it as
current in one step.  A refresh that fails leaves the current version as it
is, and readers of a version are not disturbed by the next few refreshes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firecell.files import read_text, replace_text

# Versions kept; the oldest one's place is taken by a new version.
VERSIONS = 5


def _current(spark: SparkSession, path: str) -> int | None:
    number = read_text(spark, f"{path}/_current")
    return int(number) if number else None


def _folder(path: str, number: int) -> str:
    return f"{path}/version-{number % VERSIONS}"


def refresh_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df``, which may be derived from it."""
    spark = df.sparkSession
    number = _current(spark, path)
    number = 0 if number is None else number + 1
    df.write.mode("overwrite").parquet(_folder(path, number))
    replace_text(spark, f"{path}/_current", str(number))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last completed refresh."""
    number = _current(spark, path)
    if number is None:
        raise FileNotFoundError(f"no snapshot has been completed at {path}")
    return spark.read.parquet(_folder(path, number))
