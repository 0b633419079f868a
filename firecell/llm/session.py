"""Session settings and durable intermediate tables for the corpus jobs."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import firecell.llm
from firecell.session import configure, shared_dir

# Bytes of rows handed to a Python worker at once, so that very long texts
# travel in smaller batches.
ARROW_BATCH_BYTES = 32 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, bound the Arrow batches by size, and send
    this package's functions to the executors with the tasks, so that only the
    submitting machine needs it installed."""
    configure(spark)
    cloudpickle.register_pickle_by_value(firecell.llm)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    The files survive the loss of any executor, and later steps neither repeat
    the work nor carry its plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
