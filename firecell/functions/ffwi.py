"""The project's fire-weather score as a native Column expression and SQL function.

With temperature T (F), relative humidity H (%) and wind W (mph), and
d = 100 - H::

    F    = max(1 - 2*d / (d + T), 0)     when H < 100, else the score is 0
    ffwi = ((1 + W) / 0.3002) * sqrt(F)  clamped to [0, 100]

This reproduces the feed's own formula.  It is *not* the published Fosberg
index, which falls as humidity rises; this score rises with humidity until it
drops to 0 at saturation, so it is not a fire-danger rating.

Guards, in order: a null or non-finite H or W gives null; H >= 100 gives 0.0
without reading T; a null or non-finite T gives null; d + T = 0 gives null.
The arithmetic is evaluated in the order above, in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Divisor of the wind term in the score formula.
WIND_DIVISOR = 0.3002
SCORE_MAX = 100.0

_INF = float("inf")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite; null for null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def ffwi(temperature, humidity, wind_speed) -> Column:
    """Score one reading; columns or column names of doubles."""
    t = _as_col(temperature).cast("double")
    h = _as_col(humidity).cast("double")
    w = _as_col(wind_speed).cast("double")
    dryness = F.lit(100.0) - h
    denominator = dryness + t
    factor = F.greatest(F.lit(1.0) - F.try_divide(F.lit(2.0) * dryness, denominator), F.lit(0.0))
    raw = ((F.lit(1.0) + w) / F.lit(WIND_DIVISOR)) * F.sqrt(factor)
    clamped = F.greatest(F.lit(0.0), F.least(raw, F.lit(SCORE_MAX)))
    return (F.when(h.isNull() | w.isNull(), F.lit(None).cast("double"))
            .when(~is_finite(h) | ~is_finite(w), F.lit(None).cast("double"))
            .when(h >= F.lit(100.0), F.lit(0.0))
            .when(t.isNull() | ~is_finite(t), F.lit(None).cast("double"))
            .when(denominator == F.lit(0.0), F.lit(None).cast("double"))
            .otherwise(clamped))


def published_ffwi(temperature, humidity, wind_speed) -> Column:
    """The published (Fosberg) fire-weather index, clamped to [0, 100].

    It rises as the equilibrium moisture of dead fuel falls.  That moisture has
    one formula each for dry, medium and humid air.
    """
    t, h, w = (_as_col(c).cast("double") for c in (temperature, humidity, wind_speed))
    moisture = (F.when(h < 10, 0.03229 + 0.281073 * h - 0.000578 * h * t)
                .when(h <= 50, 2.22749 + 0.160107 * h - 0.01478 * t)
                .otherwise(21.0606 + 0.005565 * h * h - 0.00035 * h * t - 0.483199 * h))
    x = moisture / 30
    damping = 1 - 2 * x + 1.5 * x * x - 0.5 * x * x * x
    index = damping * F.sqrt(1 + w * w) / WIND_DIVISOR
    return F.greatest(F.lit(0.0), F.least(index, F.lit(SCORE_MAX)))


# The same score as a SQL function body, for ``ffwi(temperature, humidity, windSpeed)``.
FFWI_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION ffwi(temperature DOUBLE, humidity DOUBLE, windSpeed DOUBLE)
RETURNS DOUBLE
RETURN CASE
  WHEN humidity IS NULL OR windSpeed IS NULL THEN CAST(NULL AS DOUBLE)
  WHEN isnan(humidity) OR abs(humidity) = double('infinity')
    OR isnan(windSpeed) OR abs(windSpeed) = double('infinity') THEN CAST(NULL AS DOUBLE)
  WHEN humidity >= 100D THEN 0D
  WHEN temperature IS NULL OR isnan(temperature) OR abs(temperature) = double('infinity')
    THEN CAST(NULL AS DOUBLE)
  WHEN (100D - humidity) + temperature = 0D THEN CAST(NULL AS DOUBLE)
  ELSE greatest(0D, least(
         ((1D + windSpeed) / 0.3002D)
         * sqrt(greatest(1D - try_divide(2D * (100D - humidity), (100D - humidity) + temperature), 0D)),
         100D))
END
"""


def register_ffwi(spark: SparkSession) -> None:
    """Register ``ffwi(temperature, humidity, windSpeed)`` as a session SQL function.

    It is a SQL function, not a Python UDF, so Catalyst inlines it and the
    score is computed inside generated code with no Python worker.
    """
    spark.sql(FFWI_SQL_FUNCTION)
