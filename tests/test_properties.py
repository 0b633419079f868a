"""Properties over many generated inputs, checked in one Spark job each."""

import math
import random

from pyspark.sql import functions as F

from firecell.functions.ffwi import ffwi, register_ffwi
from firecell.functions.region import region_key
from tests import brute

SPECIAL = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 100.0, 99.999999, 100.000001,
           -80.0, 80.0, 50.0, -1.0, 1e300, -1e300]


def _value(rng, lo, hi):
    if rng.random() < 0.2:
        return rng.choice(SPECIAL)
    return round(rng.uniform(lo, hi), rng.choice([0, 1, 2, 6]))


def test_score_is_null_or_bounded_and_matches_model(spark):
    rng = random.Random(7)
    rows = [(_value(rng, -120, 120), _value(rng, -10, 110), _value(rng, -10, 60)) for _ in range(3000)]
    # Humidity minus 100 equal to minus temperature: the zero-denominator case.
    rows += [(-20.0, 80.0, 5.0), (-50.0, 50.0, 0.0), (10.0, 110.0, 3.0)]
    register_ffwi(spark)
    df = spark.createDataFrame(rows, "t double, h double, w double")
    got = df.select("t", "h", "w", ffwi("t", "h", "w").alias("c"), F.expr("ffwi(t, h, w)").alias("s")).collect()
    for r in got:
        want = brute.ffwi(r.t, r.h, r.w)
        for value in (r.c, r.s):
            assert value is None or 0.0 <= value <= 100.0
            assert (value is None and want is None) or (value is not None and want is not None
                                                         and math.isclose(value, want, rel_tol=1e-12, abs_tol=1e-12)), r


def test_grid_key_matches_model_and_equal_coordinates_share_it(spark):
    rng = random.Random(11)
    coords = [(round(rng.uniform(-90, 90), rng.choice([1, 2, 3, 10])),
               round(rng.uniform(-180, 180), rng.choice([1, 2, 3, 10]))) for _ in range(3000)]
    # Exact .x5 ties and values near zero.
    coords += [(45.55, -77.55), (47.75, -76.95), (-0.05, 0.05), (0.04, -0.04), (45.25, -75.45)]
    df = spark.createDataFrame(coords, "lat double, lon double")
    for r in df.select("lat", "lon", region_key("lat", "lon").alias("k")).collect():
        assert r.k == brute.region(r.lat, r.lon), r
