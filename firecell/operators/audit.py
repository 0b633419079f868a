"""Check stored summaries against the readings they should come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firecell.operators.summary import MEDIAN_COLUMNS
from firecell.schemas import DATE_PARTS

GROUP = ("region", *DATE_PARTS)


def audit_summaries(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per grid cell and day found among accepted readings or stored summaries.

    ``status`` is 'missing' (readings without a summary), 'unfounded' (a
    summary without readings), 'impossible' (a stored median is not a number
    or lies outside the day's readings, of which it should be one) or 'ok'.
    Null regions match one another.  Both sides are aggregated before they
    meet, so a cell with most of the readings is one row in the join.
    """
    found = readings.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("readings"), *(
        extreme(measure).alias(f"{word}_{measure}") for _, measure in MEDIAN_COLUMNS for word, extreme in (("least", F.min), ("most", F.max))))
    kept = stored.groupBy(*(F.col(c).alias(f"stored_{c}") for c in GROUP)).agg(F.count(F.lit(1)).alias("stored_rows"), *(
        extreme(name).alias(f"{word}_{name}") for name, _ in MEDIAN_COLUMNS for word, extreme in (("least", F.min), ("most", F.max))))
    same = F.lit(True)
    for c in GROUP:
        same = same & F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    # Not-a-number counts as larger than every number.
    outside = F.lit(False)
    for name, measure in MEDIAN_COLUMNS:
        outside = outside | (F.col(f"least_{name}") < F.col(f"least_{measure}")) | (F.col(f"most_{name}") > F.col(f"most_{measure}"))
    status = (F.when(F.col("stored_rows").isNull(), "missing").when(F.col("readings").isNull(), "unfounded")
              .when(outside, "impossible").otherwise("ok"))
    return found.join(kept, same, "full").select(
        *(F.coalesce(c, f"stored_{c}").alias(c) for c in GROUP), F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"), status.alias("status"))
