"""Hand-derived cases for the score, grid key, reading times and record rules."""

import math

import pytest
from pyspark.sql import functions as F

from firecell.functions.ffwi import ffwi, register_ffwi
from firecell.functions.region import region_key
from firecell.functions.timestamps import date_part_columns, reading_instant
from firecell.operators.readings import judge_readings, parse_readings
from tests import brute

NAN = float("nan")

# (temperature, humidity, windSpeed, expected score)
FFWI_CASES = [
    (60.0, 30.0, 25.0, 0.0),
    (70.0, 30.0, 25.0, 0.0),
    (65.0, 40.0, 25.0, 17.321785),
    (75.0, 55.0, 9.0, 16.655563),
    (50.0, 70.0, 0.0, 1.665556),
    (80.0, 99.0, 50.0, 100.0),
    (75.0, 55.0, -5.0, 0.0),
    (60.0, 100.0, 25.0, 0.0),
    (-20.0, 80.0, 5.0, None),
    (-30.0, 80.0, 0.0, 7.448594),
    (None, 100.0, 5.0, 0.0),
    (None, 50.0, 5.0, None),
    (60.0, None, 5.0, None),
    (60.0, 50.0, None, None),
    (NAN, 50.0, 5.0, None),
    (60.0, NAN, 5.0, None),
    (60.0, 50.0, float("inf"), None),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 5e-7


def test_ffwi_column_matches_cases(spark):
    df = spark.createDataFrame([c[:3] for c in FFWI_CASES], "t double, h double, w double")
    got = [r[0] for r in df.select(ffwi("t", "h", "w")).collect()]
    for case, value in zip(FFWI_CASES, got):
        assert _close(value, case[3]), (case, value)
        assert _close(value, brute.ffwi(*case[:3]))


def test_ffwi_sql_function_agrees_with_column(spark):
    register_ffwi(spark)
    df = spark.createDataFrame([c[:3] for c in FFWI_CASES], "t double, h double, w double")
    rows = df.select(F.expr("ffwi(t, h, w)").alias("s"), ffwi("t", "h", "w").alias("c")).collect()
    for r in rows:
        assert (r.s is None and r.c is None) or r.s == r.c


def test_ffwi_plan_has_no_python(spark):
    df = spark.range(10).select(ffwi(F.col("id") * 1.0, F.lit(40.0), F.lit(25.0)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("lat,lon,expected", [
    (45.549, -77.549, "45.5_-77.5"),
    (45.55, -77.55, "45.6_-77.6"),
    (45.65, -78.25, "45.7_-78.3"),
    (45.96, -78.96, "46.0_-79.0"),
    (0.04, -0.04, "0.0_0.0"),
    (45.61, None, None),
    (1e20, -0.0, "100000000000000000000.0_0.0"),
])
def test_region_key(spark, lat, lon, expected):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(region_key("lat", "lon")).first()[0] == expected
    assert brute.region(lat, lon) == expected


@pytest.mark.parametrize("text,valid", [
    ("2024-06-01T08:00:00", True),
    ("2024-06-01 08:00:00.123456", True),
    ("2024-06-01T08:00:00Z", True),
    (" 2024-06-01T08:00:00-04:00\n", True),
    ("2024-06-01T08:00:00.1234567", False),
    ("2024-6-1T08:00:00", False),
    ("2024-02-30T08:00:00", False),
    ("2024-06-01T24:00:00", False),
    ("junk", False),
    ("", False),
    (None, False),
])
def test_reading_time_validity(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(reading_instant("s")).first()[0]
    assert (got is not None) == valid
    assert (brute.instant(text) is not None) == valid


def test_offsets_convert_to_utc_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-06-30T23:59:59-04:00",), ("2024-06-01T08:00:00",)], "s string")
        out = df.select(F.unix_micros(reading_instant("s")).alias("us"),
                        *date_part_columns(reading_instant("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (out[0].year, out[0].month, out[0].day) == (2024, 7, 1)
    assert out[1].us == 1717228800000000


# Made-up reading texts covering each parse and rejection rule.
RECORDS = [
    ('{"timestamp": "2024-01-05T01:02:03.000123", "latitude": 45.61, "longitude": -77.58, '
     '"temperature": 65.0, "humidity": 40.0, "windSpeed": 25.0}', None),
    ("{bad", "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("null", "malformed"),
    ('[{"temperature": 1}]', "malformed"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": "60", "humidity": 1, "windSpeed": 1}', "malformed"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": true, "humidity": 1, "windSpeed": 1}', "malformed"),
    ('{"timestamp": 5, "temperature": 1, "humidity": 1, "windSpeed": 1}', "malformed"),
    ("{'timestamp': '2024-01-05T01:02:03', 'temperature': 1, 'humidity': 1, 'windSpeed': 1}", "malformed"),
    ('{"timestamp": "2024-01-05T01:02:03", "humidity": 1, "windSpeed": 1}', "missing_measurement"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": null, "humidity": 1, "windSpeed": 1}',
     "missing_measurement"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": 1, "humidity": 1, "WindSpeed": 1}',
     "missing_measurement"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": 80.01, "humidity": 1, "windSpeed": 1}', "out_of_range"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": 1, "humidity": -0.01, "windSpeed": 1}', "out_of_range"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": 1, "humidity": 1, "windSpeed": 50.01}', "out_of_range"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": NaN, "humidity": 1, "windSpeed": 1}', "out_of_range"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": 1, "humidity": Infinity, "windSpeed": 1}',
     "out_of_range"),
    ('{"timestamp": "junk", "temperature": 1, "humidity": 1, "windSpeed": 1}', "bad_timestamp"),
    ('{"temperature": 1, "humidity": 1, "windSpeed": 1}', "bad_timestamp"),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": -80, "humidity": 100, "windSpeed": 50}', None),
    ('{"timestamp": "2024-01-05T01:02:03", "temperature": 80, "humidity": 0, "windSpeed": 0, '
     '"latitude": null, "battery": 3.9, "notes": {"a": [1]}}', None),
    ('\n {"windSpeed": 1, "humidity": 2, "temperature": 60, "timestamp": "2024-01-05 01:02:03Z"}\r\n', None),
]


def test_record_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(RECORDS)], "id int, data string")
    got = {r.id: r for r in judge_readings(df).collect()}
    for i, (text, expected) in enumerate(RECORDS):
        assert got[i].reason == expected, (text, got[i].reason)
        fields, malformed = brute.parse(text)
        assert brute.reason(fields, malformed) == expected
        assert got[i].malformed == malformed
        if not malformed:
            for f in brute.FIELDS:
                a, b = getattr(got[i], f), fields[f]
                assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (f, a, b)


def test_parse_integer_is_double(spark):
    df = spark.createDataFrame([('{"temperature": 60}',)], "data string")
    assert parse_readings(df).first().temperature == 60.0


def test_exactly_one_json_object(spark):
    # Deliberately broken texts, made up for this test.
    from firecell.functions.json_text import is_object_text, with_members
    cases = {'{"a": 1}': True, ' {"a": {"b": 1, "b": 2}} ': True, '{"a": 1}{"a": 2}': False, '{"a": 1} junk}': False,
             '{"a": +Infinity}': False, '{"a": "} +Infinity {"}': True, '{"a": 1},{"a": 2}': False, '{"a": -Infinity}': True}
    rows = with_members(spark.createDataFrame([(t,) for t in cases], "t string"), F.col("t"), ("a",), "_m_")
    assert {r.t: r.ok for r in rows.select("t", is_object_text(F.col("t"), F.col("_m__corrupt")).alias("ok")).collect()} == cases
