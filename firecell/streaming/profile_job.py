"""Per micro-batch diagnostics: non-empty partitions, record count, first record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firecell.operators.diagnostics import batch_profile
from firecell.streaming.common import start


def _append_profile(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        profile = batch_profile(batch).filter(F.col("records") > 0)
        out = profile.select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "*")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(path))
    return write


def run_batch_profile_stream(records: DataFrame, output_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Record one profile row per non-empty micro-batch of the raw stream."""
    return start(records.writeStream.foreachBatch(_append_profile(output_path)), checkpoint, trigger)
