"""The daily score map against distances to every cell of the globe."""

import numpy as np
import pytest

from firecell.operators.weather_map import map_scores
from tests import brute

# Made-up readings: neighbours, both sides of the 180th meridian, a pole, and rows to leave out.
READINGS = [(45.62, -77.58, 1, 10.0), (45.62, -77.58, 1, 30.0), (45.7, -77.5, 1, 40.0), (45.7, -77.5, 2, 5.0),
            (-16.8, 179.97, 1, 50.0), (-16.75, -180.0, 1, 60.0), (89.9, 12.0, 1, 7.0), (0.0, -0.04, 2, 9.0),
            (45.6, -77.6, 1, None), (91.0, 0.0, 1, 3.0), (float("nan"), 0.0, 1, 3.0), (None, 0.0, 1, 3.0)]


def test_map_equals_a_search_of_all_cells(spark):
    df = spark.createDataFrame([(a, b, 2024, 8, d, s) for a, b, d, s in READINGS],
                               "latitude double, longitude double, year int, month int, day int, ffwi double")
    values = {}
    for lat, lon, day, score in READINGS[:8]:
        values.setdefault((lat, lon, day), []).append(score)
    lats, lons = np.arange(-900, 901) / 10, np.arange(-1800, 1801) / 10
    found = {}
    for (lat, lon, day), scores in values.items():
        a, b = np.radians(lats)[:, None], np.radians(lons)[None, :]
        p, q = np.radians([lat, lon])
        chord = np.sin((a - p) / 2) ** 2 + np.cos(a) * np.cos(p) * np.sin((b - q) / 2) ** 2
        km = 2 * 6371 * np.arcsin(np.sqrt(chord))
        for i, j in zip(*np.nonzero(km <= 25)):
            name = brute.region(float(lats[i]), float(lons[j]))
            found.setdefault((name, day), []).append((np.mean(scores), max(km[i, j], 1) ** -2, name == brute.region(lat, lon)))
    got = map_scores(df).collect()
    assert len(got) == len(found) > 3601 and {(r.region, r.day) for r in got} == found.keys()
    for r in got:
        near = found[r.region, r.day]
        assert (r.sensors, r.measured) == (len(near), any(inside for *_, inside in near))
        assert r.MapFFWI == pytest.approx(sum(v * w for v, w, _ in near) / sum(w for _, w, _ in near))
