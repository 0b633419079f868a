"""The summary table in the session catalog: definition, partition recovery, day query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.schemas import SUMMARY_SCHEMA
from firecell.sinks.batches import FILE_BYTES, BatchTable


def define_summary_table(spark: SparkSession, name: str, path: str, per_batch: bool = False) -> None:
    """Declare the date-partitioned summary table over existing Parquet folders.

    ``per_batch`` is for the table the summary job writes, whose rows also
    carry the ``batch_id`` of their micro-batch.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SUMMARY_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({'batch_id bigint, ' * per_batch}{cols}) USING parquet "
              f"PARTITIONED BY (year, month, day) LOCATION '{path}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register day folders written since the table was defined.

    Synchronous: the catalog lists them when this returns.  Running it again
    changes nothing.
    """
    spark.catalog.recoverPartitions(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a catalog table's files live in."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def register_days(spark: SparkSession, name: str, days) -> int:
    """Register the partition folders of ``days`` ((year, month, day) tuples)
    under the table's location; returns how many.

    Only folders of the named days are listed, so the cost follows the
    arrivals, not the table's age.  Months and days may be written with a
    leading zero.  Days without a folder (impossible dates, or files not yet
    visible) are skipped, and registering a day twice changes nothing.  Files
    added to days registered earlier are seen, too.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_location(spark, name))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for year, month, day in days:
        for folder in {f"year={year}/month={m}/day={d}" for m in (month, f"{month:02d}") for d in (day, f"{day:02d}")}:
            path = jvm.org.apache.hadoop.fs.Path(root, folder)
            if fs.exists(path):
                found[f"year={year}, month={month}, day={day}"] = path.toString()
    if found:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS "
                  + " ".join(f"PARTITION ({values}) LOCATION '{where}'" for values, where in found.items()))
    spark.catalog.refreshTable(name)
    return len(found)


def compact_table(spark: SparkSession, name: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite a partitioned catalog table's partitions of many small files into
    few; returns how many.  No row changes, and no job may write meanwhile."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.table(name).schema.fields)
    levels = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    rewritten = BatchTable(table_location(spark, name), schema, levels).compact(spark, file_bytes)
    spark.catalog.refreshTable(name)
    return rewritten


def query_day(df: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """Every row of one day, all columns.  On a partitioned table the equality
    filters prune to the one day folder; an impossible date selects nothing."""
    return df.filter((F.col("year") == F.lit(int(year))) & (F.col("month") == F.lit(int(month)))
                     & (F.col("day") == F.lit(int(day))))
