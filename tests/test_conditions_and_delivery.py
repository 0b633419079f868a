"""Live conditions, record delivery and the published index against plain versions."""

import base64
import json
import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from firecell.functions.ffwi import published_ffwi
from firecell.operators.delivery import deliver, delivered_table, failed_table
from firecell.operators.transform import decode_records, flatten_records, transform_records
from firecell.plans import summaries
from firecell.sources.stream import table_stream
from firecell.streaming.conditions_job import current_conditions, run_conditions_stream
from tests import brute

UNTIL_READ = {"availableNow": True}


def _accepted(folder):
    """The distinct accepted stream records with their fields and reading time."""
    records = {(r["shard_id"], r["sequence_number"]): r
               for r in pq.read_table(os.path.join(folder, "sensor_stream.parquet")).to_pylist()}
    for record in records.values():
        fields, malformed = brute.parse(record["data"])
        if brute.reason(fields, malformed) is None:
            yield record, fields, brute.instant(fields["timestamp"])


@pytest.mark.parametrize("order", [[("arrival_ts", "ascending")], [("arrival_ts", "descending")]])
def test_conditions_in_any_order_and_after_a_restart(spark, small_dir, scratch, order):
    folder, path, checkpoint = (os.path.join(scratch, name) for name in ("in", "conditions", "checkpoint"))
    os.makedirs(os.path.join(folder, "sensor_stream.parquet"))
    table = pq.read_table(os.path.join(small_dir, "sensor_stream.parquet")).sort_by(order)
    step = -(-table.num_rows // 2)
    for part in range(2):
        pq.write_table(table.slice(part * step, step), os.path.join(folder, "sensor_stream.parquet", f"{part}.parquet"))
        query = run_conditions_stream(table_stream(spark, folder, "sensor_stream"), path, checkpoint, UNTIL_READ)
        query.awaitTermination()
        assert query.exception() is None
    want = {}
    for record, f, ts in _accepted(small_dir):
        sensor = f["latitude"], f["longitude"]
        if all(c is not None and math.isfinite(c) for c in sensor):
            rank = ts, record["arrival_ts"], record["shard_id"], record["sequence_number"]
            row = tuple(f[c] for c in ("temperature", "humidity", "windSpeed"))
            want[sensor] = max(want.get(sensor, (rank, row)), (rank, row))
    got = current_conditions(spark, path).collect()
    assert {(r.latitude, r.longitude): (r.temperature, r.humidity, r.windSpeed) for r in got} == {k: v[1] for k, v in want.items()}
    assert len(got) == len(want) > 5
    assert all(r.ffwi == pytest.approx(brute.ffwi(r.temperature, r.humidity, r.windSpeed)) for r in got)


def test_published_index_examples_and_means(spark, small_dir):
    examples = {(65.0, 40.0, 25.0): 48.199029, (75.0, 55.0, 9.0): 14.670774, (60.0, 5.0, 10.0): 30.743608}
    rows = spark.createDataFrame(list(examples), "t double, h double, w double").select("*", published_ffwi("t", "h", "w").alias("x"))
    assert {tuple(r)[:3]: r.x for r in rows.collect()} == pytest.approx(examples, abs=1e-6)
    cells = defaultdict(list)
    for _, f, ts in _accepted(small_dir):
        score = brute.ffwi(f["temperature"], f["humidity"], f["windSpeed"])
        if score is not None:
            day = ts.astimezone(timezone.utc) if ts.tzinfo else ts
            cells[brute.region(f["latitude"], f["longitude"]), day.year, day.month, day.day].append(score)
    got = {tuple(r)[:4]: (r.readings, r.AverageFFWI) for r in summaries.published_index_comparison(spark, small_dir).collect()}
    assert got.keys() == cells.keys()
    assert all(got[k] == pytest.approx((len(v), sum(v) / len(v))) for k, v in cells.items())


def test_retried_records_are_delivered_once(spark, scratch):
    # Made-up invocations: "a" fails and then succeeds twice, "b" only fails, "c" has no valid time.
    def payload(**members):
        return base64.b64encode(json.dumps(members).encode()).decode()

    good = {"temperature": 70, "humidity": 30, "windSpeed": 5}
    late, early = payload(timestamp="2024-03-02T00:30:00+01:00", n=2, **good), payload(timestamp="2024-03-01T10:00:00", n=1, **good)
    calls = [("i1", 1, [("a", "%%"), ("b", "no json"), (None, early)]),
             ("i3", 3, [("a", late), ("c", payload(timestamp="soon", **good))]),
             ("i2", 2, [("a", early), ("b", "")])]
    rows = [(name, datetime(2024, 3, 5, hour), records) for name, hour, records in calls]
    schema = "invocation_id string, received_at timestamp, records array<struct<recordId string, data string>>"
    delivered, failed = delivered_table(os.path.join(scratch, "delivered")), failed_table(os.path.join(scratch, "failed"))

    def run(rows):
        batches = flatten_records(spark.createDataFrame(rows, schema), ("invocation_id", "received_at"))
        deliver(transform_records(decode_records(batches)), delivered, failed)
        return ({r.recordId: r for r in table.read(spark).collect()} for table in (delivered, failed))

    done, aside = run(rows[:1])
    assert not done and aside.keys() == {"a", "b"}
    for _ in range(2):
        done, aside = run(rows)
        assert delivered.read(spark).count() == 2 and failed.read(spark).count() == 1
    a, b, c = done["a"], aside["b"], done["c"]
    assert (a.invocation_id, a.attempts, a.year, a.month, a.day) == ("i2", 3, 2024, 3, 1)
    assert json.loads(a.payload)["n"] == 1 and json.loads(a.payload)["ffwi"] == pytest.approx(a.ffwi)
    assert (b.invocation_id, b.payload, b.attempts, b.ffwi, b.year) == ("i1", "no json", 2, None, None)
    assert (c.year, c.attempts, c.result) == (None, 1, "Ok")
