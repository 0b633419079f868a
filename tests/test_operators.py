"""Operators used by the jobs, on rows the tests build."""

import json
import math
import os
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from firecell.functions.region import region_key
from firecell.operators.diagnostics import preview, sensor_bias, with_counts
from firecell.operators.envelopes import envelope_line, to_envelopes, unwrap_envelopes
from firecell.operators.readings import filter_valid, parse_readings
from firecell.operators.summary import exact_lower_medians, summarize
from firecell.operators.transform import decode_records, encode_records, flatten_records, transform_records
from firecell.schemas import AGENT_LINE_SCHEMA
from firecell.sources.stream import read_agent_log_files, stream_agent_log_files, take_new_log_lines


def test_agent_log_files_keep_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up collector lines: a valid envelope, a blank line, a cut-off last line.
    reading = json.dumps({"timestamp": "2024-06-01T00:00:00", "latitude": 45.6, "longitude": -77.6,
                          "temperature": 60, "humidity": 30, "windSpeed": 5})
    text = json.dumps({"Data": reading, "PartitionKey": "7"}) + "\r\n\n" + '{"Data": "{\\"timest'
    with open(os.path.join(folder, "gw1-2024-06-01.log"), "w") as fh:
        fh.write(text)
    rows = unwrap_envelopes(read_agent_log_files(spark, folder)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert [r.envelope_ok for r in rows] == [True, False, False]
    assert rows[0].data == reading and rows[0].partition_key == "7"
    streamed = stream_agent_log_files(spark, folder)
    assert streamed.isStreaming and streamed.columns == ["file_name", "line_no", "line"]


def test_growing_logs_are_taken_once(spark, scratch):
    folder, taken = os.path.join(scratch, "logs"), os.path.join(scratch, "taken")
    os.makedirs(folder)

    def stream_on():
        lines = spark.readStream.schema(AGENT_LINE_SCHEMA).parquet(taken)
        lines.writeStream.option("checkpointLocation", scratch + "/progress").trigger(availableNow=True).start(
            scratch + "/out", format="parquet").awaitTermination()
        rows = spark.read.parquet(scratch + "/out").collect()
        return sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)

    seen = []
    # Made-up log texts; the last line of the first is cut off, then completed.
    for more, expected in [(("one\n\ntw", "x\r\n"), [("a.log", 1, "one"), ("a.log", 2, ""), ("b.log", 1, "x\r")]),
                           (("o\nthree\n", ""), [("a.log", 3, "two"), ("a.log", 4, "three")]), (("", ""), []),
                           (("", "y\n"), [("b.log", 2, "y")])]:
        for name, text in zip(("a.log", "b.log"), more):
            with open(os.path.join(folder, name), "a", newline="") as log:
                log.write(text)
        seen = sorted(seen + expected)
        take_new_log_lines(spark, folder, taken)
        assert stream_on() == seen


def test_long_logs_are_numbered_across_blocks(spark, scratch):
    for name, n in (("a.log", 3000), ("b.log", 10)):
        with open(os.path.join(scratch, name), "w") as log:
            log.writelines(f"{name} {i}\n" for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_agent_log_files(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3010 and all(r.line == f"{os.path.basename(r.file_name)} {r.line_no}" for r in rows)


def test_envelopes_round_trip(spark):
    readings = spark.createDataFrame(
        [("2024-06-01T00:00:00", 45.61, -77.58, 65.0, 40.0, 25.0), ("2024-06-01 01:00:00Z", None, 1.0, 1.0, 2.0, 3.0)],
        "timestamp string, latitude double, longitude double, temperature double, humidity double, windSpeed double")
    lines = envelope_line(to_envelopes(readings))
    back = parse_readings(unwrap_envelopes(lines), text_col="data").select(
        "timestamp", "latitude", "longitude", "temperature", "humidity", "windSpeed").collect()
    assert sorted(back, key=repr) == sorted(readings.collect(), key=repr)


def test_filter_valid_bounds(spark):
    df = spark.createDataFrame([(80.0, 100.0, 50.0), (80.01, 1.0, 1.0), (float("nan"), 1.0, 1.0), (None, 1.0, 1.0)],
                               "temperature double, humidity double, windSpeed double")
    assert filter_valid(df).count() == 1
    assert filter_valid(df, {"temperature": (-100, 100), "humidity": (0, 100), "windSpeed": (0, 50)}).count() == 2


def test_summary_medians_and_means(spark):
    rows = [("a", 1.0, 10.0, 1.0, 0.0), ("a", 2.0, 20.0, 2.0, 100.0), ("a", 3.0, 30.0, 3.0, None),
            ("a", 4.0, 40.0, 4.0, None), (None, 5.0, 50.0, 5.0, None)]
    df = spark.createDataFrame(rows, "region string, windSpeed double, temperature double, humidity double, "
                                     "ffwi double").withColumn("year", F.lit(2024)).withColumn(
        "month", F.lit(1)).withColumn("day", F.lit(1))
    out = {r.region: r for r in summarize(df).collect()}
    assert out["a"].MedianWindSpeed == 2.0 and out["a"].MedianTemperature == 20.0
    assert out["a"].AverageFFWI == 50.0
    assert out[None].AverageFFWI is None
    exact = {r.region: r for r in exact_lower_medians(spark, df, ["region"], ["windSpeed", "temperature"], 3)
             .collect()}
    assert (exact["a"].n, exact["a"].windSpeed, exact["a"].temperature) == (4, 2.0, 20.0)
    assert (exact[None].n, exact[None].windSpeed) == (1, 5.0)


def test_exact_medians_of_a_large_group_spread_over_slices(spark):
    df = spark.range(0, 10001).select(F.lit("hot").alias("g"), ((F.col("id") * 7919) % 10001).cast("double").alias("v"))
    row = exact_lower_medians(spark, df, ["g"], ["v"], 16).first()
    assert (row.n, row.v) == (10001, 5000.0)


def test_exact_medians_broadcast_no_groups(spark):
    df = spark.range(3000).select((F.col("id") % 1000).alias("g"), F.col("id").cast("double").alias("v"))
    medians = exact_lower_medians(spark, df, ["g"], ["v"], 4)
    assert {(r.g, r.n, r.v) for r in medians.collect()} == {(g, 3, 1000.0 + g) for g in range(1000)}
    assert "Broadcast" not in medians._jdf.queryExecution().executedPlan().toString()


def test_counts_and_preview(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    observed, obs = with_counts(df, "rows_in_test")
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 100
    assert [r.id for r in preview(df, 3, F.col("id").desc()).collect()] == [99, 98, 97]


def test_encode_records_keeps_one_output_per_input(spark):
    import base64
    good = base64.b64encode(b'{"temperature": 65, "humidity": 40, "windSpeed": 25, "x": "y"}').decode()
    # Made-up transform records: one scorable payload and one that is not base64.
    batches = spark.createDataFrame([("inv-1", [("r1", good), ("r2", "%%%")])],
                                    "invocation_id string, records array<struct<recordId:string,data:string>>")
    out = encode_records(transform_records(decode_records(flatten_records(batches)))).first()
    assert [r.recordId for r in out.records] == ["r1", "r2"]
    assert [r.result for r in out.records] == ["Ok", "ProcessingFailed"]
    assert out.records[1].data == "%%%"
    decoded = json.loads(base64.b64decode(out.records[0].data))
    assert decoded["x"] == "y" and abs(decoded["ffwi"] - 17.321785) < 1e-6


def test_sensor_bias_against_every_pair_of_readings(spark):
    rng = random.Random(5)
    sensors = [(45.61, -77.58), (45.62, -77.58), (45.6, -77.6), (10.01, 20.01), (None, 1.0), (float("nan"), 1.0)]
    made = [(*rng.choice(sensors), datetime(2024, 6, 1, rng.randrange(6), rng.randrange(60)),
             rng.uniform(0, 80), rng.uniform(0, 100), rng.uniform(0, 50)) for _ in range(80)]
    readings = spark.createDataFrame(made + made[:5], "latitude double, longitude double, ts timestamp, "
                                                      "temperature double, humidity double, windSpeed double")
    rows = [tuple(r) for r in readings.select("latitude", "longitude", F.date_trunc("hour", "ts"),
                                              region_key("latitude", "longitude"), "temperature", "humidity", "windSpeed").collect()]
    rows = [r for r in rows if all(x is not None and math.isfinite(x) for x in r[:2])]
    cells, expected = defaultdict(list), defaultdict(lambda: [0, []])
    for r in rows:
        cells[r[3], r[2]].append(r)
    for r in rows:
        others = [o for o in cells[r[3], r[2]] if o[:2] != r[:2]]
        expected[r[:2]][0] += 1
        if others:
            expected[r[:2]][1].append([r[i] - sum(o[i] for o in others) / len(others) for i in (4, 5, 6)])
    got = sensor_bias(readings).collect()
    assert len(got) == len(expected) and any(r.compared for r in got)
    for r in got:
        readings, apart = expected[r.latitude, r.longitude]
        assert (r.readings, r.compared) == (readings, len(apart))
        means = [sum(x) / len(apart) for x in zip(*apart)] if apart else [None] * 3
        assert [r.temperature_bias, r.humidity_bias, r.wind_bias] == (pytest.approx(means, abs=1e-6) if apart else means)
