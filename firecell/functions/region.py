"""Grid-cell key: both coordinates rounded to one decimal, joined by ``_``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firecell.functions.ffwi import is_finite


def _coordinate_text(c: Column, precision: int) -> Column:
    # Spark rounds a double through its shortest decimal text, halves away
    # from zero (45.55 -> 45.6).  Writing the rounded value as a decimal
    # gives plain text with no exponent and turns -0.0 into 0.0.
    rounded = F.round(c, precision)
    plain = rounded.try_cast(f"decimal(38,{precision})").cast("string")
    return F.when(is_finite(c), F.coalesce(plain, rounded.cast("string"))).otherwise(rounded.cast("string"))


def region_key(latitude="latitude", longitude="longitude", precision: int = 1) -> Column:
    """``45.61, -77.58`` -> ``'45.6_-77.6'``; null when either coordinate is null."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    return F.concat(_coordinate_text(lat, precision), F.lit("_"), _coordinate_text(lon, precision))
