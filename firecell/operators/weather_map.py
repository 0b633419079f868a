"""A daily map of scores on the grid of cells, estimated from the sensors around each cell."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecell.functions.region import region_key
from firecell.schemas import DATE_PARTS

EARTH_KM = 6371.0
# Cells lie a tenth of a degree apart; they are counted in tenths from 0.
TENTHS = 10
HALF_TURN = 180 * TENTHS


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance (haversine), also across the 180th meridian."""
    def half_chord(a, b):
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    part = half_chord(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_chord(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _rows_near(latitude: Column, reach: float) -> Column:
    """Cell latitudes no farther than ``reach`` degrees, and at most one more on each side."""
    return F.sequence(F.greatest(F.floor((latitude - reach) * TENTHS), F.lit(-HALF_TURN // 2)).cast("int"),
                      F.least(F.ceil((latitude + reach) * TENTHS), F.lit(HALF_TURN // 2)).cast("int"))


def _columns_near(latitude: Column, longitude: Column, reach: float) -> Column:
    """Cell longitudes that a circle of ``reach`` degrees around a point can touch."""
    widest = F.degrees(F.asin(F.least(math.sin(math.radians(reach)) / F.cos(F.radians(latitude)), F.lit(1.0))))
    near = F.sequence(F.floor((longitude - widest) * TENTHS).cast("int"), F.ceil((longitude + widest) * TENTHS).cast("int"))

    def on_grid(k: Column) -> Column:
        k = F.pmod(k + HALF_TURN, F.lit(2 * HALF_TURN)) - HALF_TURN
        return F.when(k == -HALF_TURN, F.array(k, -k)).otherwise(F.array(k))  # the 180th meridian has two names

    around_pole = F.abs(latitude) + reach >= 90
    return (F.when(around_pole, F.sequence(F.lit(-HALF_TURN), F.lit(HALF_TURN)))
            .otherwise(F.array_distinct(F.flatten(F.transform(near, on_grid)))))


def map_scores(scored: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Per grid cell and day with a sensor within ``radius_km`` of the cell's centre:
    the number of such ``sensors``, whether one of them lies in the cell
    (``measured``), and ``MapFFWI``, the mean of their daily mean scores weighted
    by the inverse square of their distance (1 km at least).

    Reads latitude, longitude, the date parts and ``ffwi``; rows without a score
    or with coordinates off the globe are left out.  Readings are first reduced
    to one value per sensor and day, and each of these goes only to the cells
    around it, so the work follows the sensors and no pair of distant points meets.
    """
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("ffwi").isNotNull()
    values = scored.where(on_globe).groupBy("latitude", "longitude", *DATE_PARTS).agg(F.avg("ffwi").alias("value"))
    latitude, longitude, reach = F.col("latitude"), F.col("longitude"), math.degrees(radius_km / EARTH_KM)
    near = (values.withColumn("row", F.explode(_rows_near(latitude, reach)))
            .withColumn("column", F.explode(_columns_near(latitude, longitude, reach)))
            .withColumn("km", distance_km(latitude, longitude, F.col("row") / TENTHS, F.col("column") / TENTHS))
            .where(F.col("km") <= radius_km))
    inside = (F.round(F.round(latitude, 1) * TENTHS) == F.col("row")) & (F.round(F.round(longitude, 1) * TENTHS) == F.col("column"))
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    cells = near.groupBy("row", "column", *DATE_PARTS).agg(
        F.count(F.lit(1)).alias("sensors"), F.bool_or(inside).alias("measured"),
        (F.sum(F.col("value") * weight) / F.sum(weight)).alias("MapFFWI"))
    return cells.select(region_key(F.col("row") / TENTHS, F.col("column") / TENTHS).alias("region"), *DATE_PARTS,
                        "sensors", "measured", "MapFFWI")
