"""Tables that jobs keep up to date, against plain versions: ledger, alerts, rollups, audit, recovery, log intake."""

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firecell.operators import recovery
from firecell.operators.recovery import accepted_table, quarantine_table, recover
from firecell.operators.rollup import roll_up
from firecell.plans import jobs, summaries, tables
from firecell.sinks.batches import BatchTable
from firecell.sinks.catalog import compact_table, define_summary_table, recover_partitions
from firecell.sinks.snapshot import read_snapshot
from firecell.sources.stream import table_stream
from firecell.streaming.alert_job import alert_changes, current_alerts, run_alert_stream
from firecell.streaming.ledger import DeliveryLedger, run_delivery_ledger
from firecell.streaming.log_job import log_progress, run_log_intake
from firecell.streaming.snapshot_job import run_snapshot_stream
from firecell.streaming.summary_job import SummaryBatchWriter, read_summary_output, run_summary_stream, sketch_table, summary_table
from tests import brute

UNTIL_READ = {"availableNow": True}
ROWS = "k string, v double, batch_id bigint, day int"


def _stored(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _bag(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(params=["arrival_ts", "sequence_number"])
def split_dir(request, small_dir, scratch):
    """The stream as three files, in two orders, so that late readings and copies cross batches."""
    folder = os.path.join(scratch, "in", "sensor_stream.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(small_dir, "sensor_stream.parquet")).sort_by(request.param)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return os.path.dirname(folder)


def _records(spark, folder):
    return table_stream(spark, folder, "sensor_stream", max_files_per_trigger=1)


def _accepted(folder):
    """Accepted distinct readings: region, instant, fields and score."""
    out = {}
    for r in _stored(folder, "sensor_stream"):
        fields, malformed = brute.parse(r["data"])
        if brute.reason(fields, malformed) is None:
            score = brute.ffwi(fields["temperature"], fields["humidity"], fields["windSpeed"])
            out[r["shard_id"], r["sequence_number"]] = (brute.region(fields["latitude"], fields["longitude"]),
                                                        brute.instant(fields["timestamp"]), fields, score)
    return list(out.values())


def test_a_batch_is_stored_once_even_if_it_stopped_midway(spark, scratch):
    table = BatchTable(os.path.join(scratch, "t"), ROWS, ["day"])
    rows = spark.createDataFrame([("a", 1.0, None, 1), ("a", 1.0, None, 1), ("b", None, None, None)], ROWS)
    assert table.append(rows, 0) and table.append(rows, 1) and not table.append(rows, 1)
    assert table.read(spark).count() == 6 and table.read(spark, [(1,), (7,)]).count() == 4
    # A batch that stored one of its files and stopped: the note says begun, not finished.
    rows.limit(1).withColumn("batch_id", F.lit(2).cast("bigint")).write.mode("append").partitionBy("day").parquet(table.path)
    with open(table.progress, "w") as note:
        note.write("2 1")
    os.remove(os.path.join(os.path.dirname(table.progress), f".{os.path.basename(table.progress)}.crc"))
    assert table.append(rows, 2)
    assert Counter(r.batch_id for r in table.read(spark).collect()) == {0: 3, 1: 3, 2: 3}


def test_compaction_changes_no_row_and_survives_a_stop(spark, scratch, monkeypatch):
    table = BatchTable(os.path.join(scratch, "t"), ROWS, ["day"])
    for batch in range(6):
        table.append(spark.createDataFrame([("a", 0.1, None, 1), ("a", 0.1, None, 1), (None, None, None, batch)], ROWS), batch)
    before = _bag(table.read(spark).collect())
    save = table._save

    def stops(rows, path, mode, extent="dynamic"):
        if mode == "overwrite":
            raise OSError("made up: the job is stopped before the exchange")
        save(rows, path, mode, extent)

    monkeypatch.setattr(table, "_save", stops)
    with pytest.raises(OSError):
        table.compact(spark)
    monkeypatch.undo()
    files = os.path.join(table.path, "day=1")
    assert len([f for f in os.listdir(files) if f.endswith(".parquet")]) == 6
    # The next use completes the exchange.
    assert _bag(table.read(spark).collect()) == before
    assert len([f for f in os.listdir(files) if f.endswith(".parquet")]) == 1
    assert table.compact(spark) == 0 and _bag(table.read(spark).collect()) == before


def test_summary_table_is_compacted_under_its_name(spark, small_dir, scratch):
    want = _bag(r.values() for r in _stored(small_dir, "weather_summary"))
    assert _bag(tables.summary_compaction(spark, small_dir).select(*_stored(small_dir, "weather_summary")[0]).collect()) == want
    # The main job's own table: a replayed batch changes nothing after compaction.
    out, records = os.path.join(scratch, "out"), spark.read.parquet(os.path.join(small_dir, "sensor_stream.parquet"))
    writer = SummaryBatchWriter(out)
    for batch in range(4):
        writer(records.where(F.crc32(F.col("sequence_number").cast("binary")) % 4 == batch), batch)
    before, name = _bag(read_summary_output(spark, out).collect()), "compacted_" + os.path.basename(scratch).replace("-", "_")
    define_summary_table(spark, name, out, per_batch=True)
    recover_partitions(spark, name)
    assert compact_table(spark, name) > 0 and _bag(spark.table(name).select(*summary_table(out).columns).collect()) == before
    writer(records.where(F.crc32(F.col("sequence_number").cast("binary")) % 4 == 1), 1)
    assert _bag(read_summary_output(spark, out).collect()) == before


def test_ledger_counts_every_delivery(spark, small_dir, split_dir, scratch):
    path = os.path.join(scratch, "ledger")
    for _ in range(2):
        run_delivery_ledger(_records(spark, split_dir), path, os.path.join(scratch, "ck"), UNTIL_READ).awaitTermination()
    copies = Counter((r["arrival_ts"].date(), r["shard_id"], r["sequence_number"]) for r in _stored(small_dir, "sensor_stream"))
    want = defaultdict(lambda: [0, 0, 0])
    for (day, shard, _), n in copies.items():
        for i, value in enumerate((1, n, n > 1)):
            want[day, shard][i] += value
    assert _bag(DeliveryLedger(path).report(spark).collect()) == _bag((*k, *v) for k, v in want.items())


def test_alerts_follow_late_readings(spark, small_dir, split_dir, scratch):
    level, path = 20.0, os.path.join(scratch, "alerts")
    for _ in range(2):
        run_alert_stream(_records(spark, split_dir), path, os.path.join(scratch, "ck"), level, UNTIL_READ).awaitTermination()
    hours = defaultdict(list)
    for region, ts, fields, score in _accepted(small_dir):
        if score is not None and all(fields[c] is not None and math.isfinite(fields[c]) for c in ("latitude", "longitude")):
            hours[region, ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(score)
    want = {k: (len(v), sum(v) / len(v), max(v)) for k, v in hours.items() if sum(v) / len(v) >= level}
    got = {(r.region, r.hour_start): tuple(r)[2:] for r in current_alerts(spark, path).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    # Replaying the log of changes batch by batch gives the same alerts.
    alerts = set()
    for r in alert_changes(spark, path).orderBy("batch_id").collect():
        key = (r.region, r.hour_start)
        assert (key in alerts) == (r.change != "new")
        (alerts.discard if r.change == "withdrawn" else alerts.add)(key)
    assert alerts == want.keys()


def test_rollup_of_batches_equals_the_readings(spark, small_dir, split_dir, scratch):
    path = os.path.join(scratch, "sketches")
    run_summary_stream(_records(spark, split_dir), os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                       trigger=UNTIL_READ, sketches_path=path).awaitTermination()
    spans = defaultdict(list)
    for region, ts, fields, score in _accepted(small_dir):
        for key in (("day", ts.year, ts.month, ts.day), ("month", ts.year, ts.month, None), ("all", None, None, None)):
            spans[region, *key].append((fields, score))
    got = roll_up(sketch_table(path).read(spark)).collect()
    assert {tuple(r)[:5] for r in got} == spans.keys() and len(got) == len(spans)
    for r in got:
        rows = spans[tuple(r)[:5]]
        assert r.readings == len(rows)
        for name, column in (("MedianWindSpeed", "windSpeed"), ("MedianTemperature", "temperature"), ("MedianHumidity", "humidity")):
            values, target, slack = sorted(f[column] for f, _ in rows), math.ceil(len(rows) / 2), len(rows) / 100 + 1
            assert any(abs(i - target) <= slack for i, v in enumerate(values, 1) if v == r[name])
        scores = [s for _, s in rows if s is not None]
        assert r.AverageFFWI == (pytest.approx(sum(scores) / len(scores)) if scores else None)


def test_sketches_keep_their_error_over_many_batches(spark):
    from firecell.operators.rollup import sketch_readings
    readings = spark.range(400_000).selectExpr("'x' AS region", "2024 AS year", "6 AS month", "cast(id % 20 AS int) + 1 AS day", "1D AS ffwi",
                                               "cast(id AS double) AS windSpeed", "cast(id AS double) AS temperature", "cast(id AS double) AS humidity")
    row = roll_up(sketch_readings(readings)).where("period = 'all'").first()
    assert row.readings == 400_000 and abs(row.MedianWindSpeed - 200_000) <= 4_001
    assert sketch_readings(readings).agg(F.max(F.length("windSpeed"))).first()[0] < 50_000


def test_served_snapshot_holds_the_whole_table(spark, small_dir, split_dir, scratch):
    out, name = os.path.join(scratch, "served"), "served_" + os.path.basename(scratch).replace("-", "_")
    for _ in range(2):
        run_snapshot_stream(_records(spark, split_dir), out, os.path.join(scratch, "ck"), name, UNTIL_READ).awaitTermination()
    snapshot = read_snapshot(spark, out + "/snapshot")
    columns = summary_table(out).columns
    assert _bag(snapshot.select(*columns).collect()) == _bag(spark.table(name).select(*columns).collect()) == _bag(
        read_summary_output(spark, out + "/summary").collect())
    assert len(os.listdir(out + "/query-results")) == snapshot.select("batch_id").distinct().count() > 1
    days = {(region, ts.year, ts.month, ts.day) for region, ts, _, _ in _accepted(small_dir)}
    assert {tuple(r) for r in snapshot.select("region", "year", "month", "day").collect()} == days


def test_audit_finds_each_kind_of_fault(spark, small_dir):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in summaries.summary_table_audit(spark, small_dir).collect()}
    readings, stored = defaultdict(list), defaultdict(list)
    for region, ts, fields, _ in _accepted(small_dir):
        readings[region, ts.year, ts.month, ts.day].append(fields)
    for r in _stored(small_dir, "weather_summary"):
        stored[r["region"], r["year"], r["month"], r["day"]].append(r)
    assert got.keys() == readings.keys() | stored.keys()
    for key, (n, rows, status) in got.items():
        assert (n, rows) == (len(readings[key]), len(stored[key]))
        pairs = (("MedianWindSpeed", "windSpeed"), ("MedianTemperature", "temperature"), ("MedianHumidity", "humidity"))
        wrong = n and any(not min(f[c] for f in readings[key]) <= s[m] <= max(f[c] for f in readings[key]) for s in stored[key] for m, c in pairs)
        assert status == ("missing" if not rows else "unfounded" if not n else "impossible" if wrong else "ok")


def test_audit_of_made_up_rows(spark):
    from firecell.operators.audit import audit_summaries
    keys = "region string, year int, month int, day int"
    readings = spark.createDataFrame([(None, 2024, 6, 1, 1.0, 2.0, 3.0), ("a", 2024, 6, 1, 1.0, 2.0, 3.0), ("b", 2024, 6, 1, 1.0, 2.0, 3.0)],
                                     f"{keys}, windSpeed double, temperature double, humidity double")
    stored = spark.createDataFrame([(None, 2024, 6, 1, 1.0, 2.0, 3.0), ("a", 2024, 6, 1, 1.0, math.nan, 3.0), ("c", 2024, 6, 1, 1.0, 2.0, 3.0)],
                                   f"{keys}, MedianWindSpeed double, MedianTemperature double, MedianHumidity double")
    assert {r.region: r.status for r in audit_summaries(readings, stored).collect()} == {None: "ok", "a": "impossible", "b": "missing", "c": "unfounded"}


GOOD = {"timestamp": "2024-06-01T00:00:00", "latitude": 45.0, "longitude": -77.0, "temperature": 60.0, "humidity": 40.0, "windSpeed": 5.0}


def _changed(**members):
    return {k: v for k, v in (GOOD | members).items() if v != "gone"}


def test_recovery_repairs_what_loses_nothing(spark, scratch):
    # Made-up faulty records: (source, raw text, whether a repair makes it acceptable).
    text = json.dumps(GOOD)
    cases = [("agent", json.dumps({"Data": GOOD, "PartitionKey": "1"}), True), ("agent", json.dumps({"Data": [GOOD]}), False),
             ("agent", json.dumps({"Data": f"[{text}]"}), True), ("agent", json.dumps({"Data": GOOD}) + "x}", False),
             ("stream", f" [ {text} ]\n", True), ("stream", f"[{text},{text}]", False), ("stream", f"[{text}],[1]", False), ("stream", f"[{text}", False),
             ("stream", json.dumps(_changed(windSpeed="gone", WindSpeed=5)), True),
             ("stream", json.dumps(_changed(windSpeed="gone", WindSpeed=5, WINDSPEED=5)), False),
             ("stream", json.dumps(_changed(windSpeed=None, WindSpeed=5)), False),
             ("stream", json.dumps(_changed(temperature=" 61.5\n", humidity="4e1")), True),
             ("stream", json.dumps(_changed(temperature="61.5F")), False), ("stream", json.dumps(_changed(temperature="NaN")), False),
             ("stream", json.dumps(_changed(timestamp="gone", Timestamp="2024-06-02T00:00:00Z")), True),
             ("stream", json.dumps(_changed(temperature="99")), False), ("stream", "", False), ("stream", "null", False)]
    rows = [(str(i), raw, "malformed", None, 0, source) for i, (source, raw, _) in enumerate(cases)]
    accepted, quarantine = accepted_table(os.path.join(scratch, "a")), quarantine_table(os.path.join(scratch, "q"))
    quarantine.append(spark.createDataFrame(rows, quarantine.schema), 0)
    want = {str(i) for i, case in enumerate(cases) if case[2]}
    for _ in range(2):
        recover(quarantine, accepted)
        assert sorted(r.record_ref for r in accepted.read(spark).collect()) == sorted(want)
        assert {r.record_ref for r in quarantine.read(spark).collect()} == {r[0] for r in rows} - want
    assert {r.temperature for r in accepted.read(spark).collect()} == {60.0, 61.5}


def test_repairs_are_dealt_to_every_core(spark, scratch, monkeypatch):
    tasks, repair = [], recovery.repaired_readings
    monkeypatch.setattr(recovery, "repaired_readings", lambda rows: tasks.append(rows.rdd.glom().filter(len).count()) or repair(rows))
    accepted, quarantine = accepted_table(os.path.join(scratch, "a")), quarantine_table(os.path.join(scratch, "q"))
    # Made-up faulty records, stored as one file.
    rows = [(str(i), f"[{json.dumps(GOOD)}]", "malformed", None, 0, "stream") for i in range(400)]
    quarantine.append(spark.createDataFrame(rows, quarantine.schema), 0)
    recover(quarantine, accepted)
    assert tasks[0] >= spark.sparkContext.defaultParallelism
    assert accepted.read(spark).count() == 400 and quarantine.read(spark).isEmpty()


def test_recovered_readings_were_rejected_before(spark, small_dir):
    rejected = {(r.source, r.record_ref): r.reason for r in jobs.reject_quarantine(spark, small_dir).collect()}
    got = jobs.quarantine_recovery_job(spark, small_dir).collect()
    assert got and all(rejected[r.source, r.record_ref] == r.reason for r in got)
    assert len({(r.source, r.record_ref) for r in got}) == len(got)


def test_log_lines_are_taken_once(spark, small_dir, scratch):
    folder = os.path.join(scratch, "in", "agent_log_lines.parquet")
    os.makedirs(folder)
    lines = pq.read_table(os.path.join(small_dir, "agent_log_lines.parquet")).sort_by("line_no")
    path = os.path.join(scratch, "intake")
    for run in range(3):
        pq.write_table(lines.slice(run * lines.num_rows // 3, (run + 1) * lines.num_rows // 3 - run * lines.num_rows // 3), f"{folder}/{run}.parquet")
        run_log_intake(table_stream(spark, os.path.dirname(folder), "agent_log_lines"), path, os.path.join(scratch, "ck"), UNTIL_READ).awaitTermination()
    want = {}
    for r in lines.to_pylist():
        ok, data = brute.unwrap(r["line"])[0], brute.unwrap(r["line"])[-1]
        fields, malformed = brute.parse(data) if ok else (None, True)
        good = ok and brute.reason(fields, malformed) is None
        old = want.get(r["file_name"], (0, 0, 0, 0, None))
        ts = brute.instant(fields["timestamp"]).replace(tzinfo=None) if good else None
        want[r["file_name"]] = (old[0] + 1, max(old[1], r["line_no"]), old[2] + ok, old[3] + good, max(filter(None, (old[4], ts)), default=None))
    assert {r.file_name: tuple(r)[1:] for r in log_progress(spark, path).collect()} == want
    assert accepted_table(path + "/readings").read(spark).count() == sum(v[3] for v in want.values())
    assert quarantine_table(path + "/quarantine").read(spark).count() == lines.num_rows - sum(v[3] for v in want.values())


def test_text_behind_an_object_is_malformed(spark):
    from firecell.operators.readings import parse_readings
    text = json.dumps(GOOD)
    cases = {text: False, f"{text},0] }}": True, f'{text},"x":1}}': True, f"{text} {text}": True, text.replace("}", ', "site": {"a": {}}}'): False}
    got = parse_readings(spark.createDataFrame([(t,) for t in cases], "data string")).collect()
    assert {r.data: r.malformed for r in got} == cases


def test_rebuild_leaves_other_days_out(spark, small_dir, scratch):
    path = os.path.join(scratch, "days")
    tables.by_day(summaries.region_day_summary(spark, small_dir)).write.partitionBy("year", "month", "day").parquet(path)
    assert _bag(summaries.late_day_rebuild(spark, small_dir, path).collect()) == _bag(summaries.late_day_rebuild(spark, small_dir).collect())
