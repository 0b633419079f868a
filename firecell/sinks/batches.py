"""Partitioned Parquet tables that micro-batches append to, each batch exactly once.

A streaming query may hand over its last batch again after a failure.  A table
notes which batch it started and which it finished: a finished batch is not
written again, and what a stopped one left behind is replaced.

Rewriting partitions is safe to interrupt.  The new rows are first stored whole
in a folder of their own and noted as pending; whoever uses the table next
completes the exchange.  Only one job may write to a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firecell.files import exists, read_text, remove_folder, replace_text

# A partition is rewritten when it holds more than twice the files its bytes need.
FILE_BYTES = 128 << 20
# Batches after which a table's small files are merged.
COMPACT_EVERY = 50
# The folder name of a null partition value.
NULL = "__HIVE_DEFAULT_PARTITION__"


class BatchTable:
    """A table at ``path`` with the columns of ``schema`` (SQL types), ``batch_id`` and ``partition`` among them.

    ``progress`` is a folder for the batch numbers.  It belongs to one stream
    and is kept with that stream's checkpoint, so that a stream begun anew
    does not take its first batches for known ones.
    """

    def __init__(self, path: str, schema: str, partition: Iterable[str], progress: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = list(partition)
        self.columns = [c.split()[0] for c in schema.split(",")]
        self.progress = f"{progress or self.path + '-progress'}/{self.path.rpartition('/')[2]}"
        self.pending = f"{self.path}-rewrite/pending"

    def read(self, spark: SparkSession, values: Iterable[tuple] | None = None) -> DataFrame:
        """All rows, or those of the partitions with these values, listing no others."""
        self.finish_rewrite(spark)
        folders = [self.path]
        if values is not None:
            folders = ["/".join((self.path, *(f"{c}={NULL if v is None else v}" for c, v in zip(self.partition, value)))) for value in values]
        return self._rows(spark, [f for f in folders if exists(spark, f)])

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).select(*self.columns)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Store the rows of one micro-batch.  False when the batch was stored before."""
        spark = rows.sparkSession
        self.finish_rewrite(spark)
        started, finished = map(int, (read_text(spark, self.progress) or "-1 -1").split())
        if batch_id <= finished:
            return False
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.compact(spark)
        new = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).select(*self.columns)
        there = None
        if batch_id == started:
            there = self.read(spark, [tuple(r) for r in new.select(*self.partition).distinct().collect()])
        if there is None or there.where(F.col("batch_id") == batch_id).isEmpty():
            replace_text(spark, self.progress, f"{batch_id} {finished}")
            self._save(new, self.path, "append")
        else:
            self.rewrite(there.where(F.col("batch_id") != batch_id).unionByName(new))
        replace_text(spark, self.progress, f"{batch_id} {batch_id}")
        return True

    def add(self, rows: DataFrame) -> None:
        """Store rows that belong to no batch of their own."""
        self._save(rows.select(*self.columns), self.path, "append")

    def _save(self, rows: DataFrame, path: str, mode: str, extent: str = "dynamic") -> None:
        # Few files a partition; adaptive execution splits one too large for a task.
        (rows.hint("rebalance", *self.partition).write.mode(mode).option("partitionOverwriteMode", extent)
         .partitionBy(*self.partition).parquet(path))

    def rewrite(self, rows: DataFrame, whole: bool = False) -> None:
        """Exchange the partitions that ``rows`` holds, or the ``whole`` table, for these rows."""
        spark = rows.sparkSession
        staged = f"{self.path}-rewrite/{uuid.uuid4().hex}"
        self._save(rows, staged, "error")
        replace_text(spark, self.pending, f"{'static' if whole else 'dynamic'} {staged}")
        self.finish_rewrite(spark)
        remove_folder(spark, staged)

    def finish_rewrite(self, spark: SparkSession) -> None:
        """Complete an exchange that was stored but not carried out."""
        pending = read_text(spark, self.pending)
        if pending:
            extent, staged = pending.split(" ", 1)
            self._save(spark.read.schema(self.schema).parquet(staged).select(*self.columns), self.path, "overwrite", extent)
            replace_text(spark, self.pending, "")

    def compact(self, spark: SparkSession, file_bytes: int = FILE_BYTES) -> int:
        """Rewrite partitions of many small files into few; returns how many.

        Every row stays as it is, in its own partition.
        """
        self.finish_rewrite(spark)
        if not exists(spark, self.path):
            return 0
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path)
                 .groupBy(_folder(F.col("path")).alias("folder")).agg(F.count("path").alias("files"), F.sum("length").alias("bytes")))
        crowded = [r.folder for r in files.where(F.col("files") > 2 * F.ceil(F.col("bytes") / file_bytes)).collect()]
        if crowded:
            self.rewrite(self._rows(spark, crowded))
        return len(crowded)


def _folder(path):
    return F.regexp_replace(path, "/[^/]*$", "")
