"""Streaming jobs: batch boundaries, restarts, replays, empty batches."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firecell.plans import summaries
from firecell.sinks.snapshot import read_snapshot
from firecell.sources.stream import table_stream
from firecell.streaming.archive_job import run_raw_archive
from firecell.streaming.day_state import current_day_summary, run_day_summary_stream
from firecell.streaming.summary_job import (SummaryBatchWriter, read_summary_output, run_agent_summary_stream,
                                            run_summary_stream)
from tests import brute

UNTIL_READ = {"availableNow": True}


def _split(src_dir, name, dest_dir, parts, order_col):
    """Write table ``name`` as ``parts`` files in a folder, ordered by ``order_col``
    (a column, or a list of columns with their directions)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def split_stream(small_dir, scratch):
    folder, files = _split(small_dir, "sensor_stream", os.path.join(scratch, "in"), 3, "arrival_ts")
    return os.path.join(scratch, "in"), files


def _distinct_verdicts(small_dir):
    out = {}
    for r in pq.read_table(os.path.join(small_dir, "sensor_stream.parquet")).to_pylist():
        fields, malformed = brute.parse(r["data"])
        out[(r["shard_id"], r["sequence_number"])] = brute.reason(fields, malformed)
    return out


def test_summary_stream_batches_and_counts(spark, small_dir, scratch, split_stream):
    in_dir, files = split_stream
    records = table_stream(spark, in_dir, "sensor_stream", max_files_per_trigger=1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = run_summary_stream(records, out, ck, quarantine_path=os.path.join(scratch, "q"),
                           counts_path=os.path.join(scratch, "counts"), trigger=UNTIL_READ)
    _run(q)
    rows = read_summary_output(spark, out)
    assert rows.select("batch_id").distinct().count() == 3
    keys = {tuple(r) for r in rows.select("region", "year", "month", "day").distinct().collect()}
    batch_keys = {tuple(r) for r in summaries.region_day_summary(spark, small_dir)
                  .select("region", "year", "month", "day").collect()}
    assert keys == batch_keys
    verdicts = _distinct_verdicts(small_dir)
    counts = spark.read.parquet(os.path.join(scratch, "counts")).collect()
    assert sum(c.accepted for c in counts) == sum(1 for v in verdicts.values() if v is None)
    assert sum(c.rejected for c in counts) == sum(1 for v in verdicts.values() if v is not None)
    assert sum(c.rows_out for c in counts) == rows.count()
    assert sum(c.records_in for c in counts) == pq.read_metadata(os.path.join(small_dir, "sensor_stream.parquet")).num_rows
    for c in counts:
        assert c.accepted + c.rejected <= c.records_in
    quarantined = spark.read.parquet(os.path.join(scratch, "q")).filter(F.col("source") == "stream")
    assert quarantined.count() == sum(1 for v in verdicts.values() if v is not None)


def test_summary_stream_resumes_without_loss_or_repeat(spark, small_dir, scratch, split_stream):
    in_dir, files = split_stream
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    for f in files[1:]:
        shutil.move(f, os.path.join(held, os.path.basename(f)))
    out, ck, counts = (os.path.join(scratch, n) for n in ("out", "ck", "counts"))
    records = table_stream(spark, in_dir, "sensor_stream", max_files_per_trigger=1)
    _run(run_summary_stream(records, out, ck, counts_path=counts, trigger=UNTIL_READ))
    first = spark.read.parquet(counts).count()
    for f in files[1:]:
        shutil.move(os.path.join(held, os.path.basename(f)), f)
    records = table_stream(spark, in_dir, "sensor_stream", max_files_per_trigger=1)
    _run(run_summary_stream(records, out, ck, counts_path=counts, trigger=UNTIL_READ))
    rows = spark.read.parquet(counts).collect()
    assert first == 1 and len(rows) == 3
    verdicts = _distinct_verdicts(small_dir)
    assert sum(r.accepted + r.rejected for r in rows) == len(verdicts)


def test_replayed_batch_leaves_table_unchanged(spark, small_dir, scratch):
    batch = spark.read.parquet(os.path.join(small_dir, "sensor_stream.parquet"))
    out = os.path.join(scratch, "out")
    writer = SummaryBatchWriter(out, counts_path=os.path.join(scratch, "counts"))
    writer(batch, 7)
    before = sorted((tuple(r) for r in read_summary_output(spark, out).collect()), key=repr)
    writer(batch, 7)
    after = sorted((tuple(r) for r in read_summary_output(spark, out).collect()), key=repr)
    assert before == after
    assert spark.read.parquet(os.path.join(scratch, "counts")).count() == 1


def test_empty_batch_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "sequence_number string, shard_id string, partition_key string, "
                                      "arrival_ts timestamp, data string")
    out = os.path.join(scratch, "out")
    SummaryBatchWriter(out)(empty, 0)
    assert not os.path.exists(out)


def test_whole_table_in_one_batch_equals_daily_summary(spark, small_dir, scratch):
    # The stream removes redelivered copies before a batch reaches the writer.
    batch = spark.read.parquet(os.path.join(small_dir, "sensor_stream.parquet")).dropDuplicates(
        ["shard_id", "sequence_number"])
    out = os.path.join(scratch, "out")
    SummaryBatchWriter(out)(batch, 0)
    got = {(r.region, r.year, r.month, r.day): r for r in read_summary_output(spark, out).collect()}
    want = {(r.region, r.year, r.month, r.day): r for r in summaries.region_day_summary(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.MedianWindSpeed, g.MedianTemperature, g.MedianHumidity) == (
            w.MedianWindSpeed, w.MedianTemperature, w.MedianHumidity)
        assert (g.AverageFFWI is None) == (w.AverageFFWI is None)
        assert g.AverageFFWI is None or abs(g.AverageFFWI - w.AverageFFWI) < 1e-9


def test_day_summary_stream_converges_across_restarts(spark, small_dir, scratch, split_stream):
    in_dir, files = split_stream
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    shutil.move(files[2], os.path.join(held, "last.parquet"))
    changes, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")
    records = table_stream(spark, in_dir, "sensor_stream", max_files_per_trigger=1)
    _run(run_day_summary_stream(records, changes, ck, trigger=UNTIL_READ))
    shutil.move(os.path.join(held, "last.parquet"), files[2])
    records = table_stream(spark, in_dir, "sensor_stream", max_files_per_trigger=1)
    _run(run_day_summary_stream(records, changes, ck, trigger=UNTIL_READ))
    got = {(r.region, r.year, r.month, r.day): r for r in current_day_summary(spark, changes).collect()}
    want = {(r.region, r.year, r.month, r.day): r for r in summaries.region_day_summary(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert abs((got[k].AverageFFWI or 0) - (w.AverageFFWI or 0)) < 1e-9
        assert got[k].MedianTemperature == w.MedianTemperature
        assert got[k].MedianHumidity == w.MedianHumidity
        assert got[k].MedianWindSpeed == w.MedianWindSpeed


def test_raw_archive_keeps_each_record_once(spark, small_dir, scratch, split_stream):
    in_dir, files = split_stream
    archive, ck = os.path.join(scratch, "archive"), os.path.join(scratch, "ck")
    records = table_stream(spark, in_dir, "sensor_stream", max_files_per_trigger=1)
    _run(run_raw_archive(records, archive, ck, trigger=UNTIL_READ))
    _run(run_raw_archive(table_stream(spark, in_dir, "sensor_stream"), archive, ck, trigger=UNTIL_READ))
    rows = spark.read.parquet(archive).collect()
    source = pq.read_table(os.path.join(small_dir, "sensor_stream.parquet")).to_pylist()
    distinct = {(r["shard_id"], r["sequence_number"]): r for r in source}
    assert len(rows) == len(distinct)
    for r in rows:
        s = distinct[(r.shard_id, r.sequence_number)]
        assert r.raw == s["data"]
        obj = brute.load_object(s["data"])
        ts = brute.instant(obj.get("timestamp") if obj and isinstance(obj.get("timestamp"), str) else None)
        assert (r.year, r.month, r.day) == ((ts.year, ts.month, ts.day) if ts else (None, None, None))


def test_agent_stream_counts_every_line(spark, small_dir, scratch):
    _split(small_dir, "agent_log_lines", os.path.join(scratch, "in"), 2, "line_no")
    lines = table_stream(spark, os.path.join(scratch, "in"), "agent_log_lines", max_files_per_trigger=1)
    out, q = os.path.join(scratch, "out"), os.path.join(scratch, "q")
    _run(run_agent_summary_stream(lines, out, os.path.join(scratch, "ck"), quarantine_path=q,
                                  counts_path=os.path.join(scratch, "counts"), trigger=UNTIL_READ))
    counts = spark.read.parquet(os.path.join(scratch, "counts")).collect()
    total = pq.read_metadata(os.path.join(small_dir, "agent_log_lines.parquet")).num_rows
    assert sum(c.accepted + c.rejected for c in counts) == total
    assert spark.read.parquet(q).count() == sum(c.rejected for c in counts)


def test_refresh_stream_serves_arrived_days(spark, data_root, scratch):
    from firecell.plans import tables
    from firecell.streaming.arrival_job import arrived_days, run_refresh_stream
    data_dir = os.path.join(data_root, "sf0.01")
    name = tables.publish_summary_table(spark, data_dir)
    _split(data_dir, "arrival_events", os.path.join(scratch, "in"), 2, "received_at")
    events = table_stream(spark, os.path.join(scratch, "in"), "arrival_events", max_files_per_trigger=1)
    snapshot = os.path.join(scratch, "snapshot")
    _run(run_refresh_stream(spark, events, name, scratch, snapshot, os.path.join(scratch, "ck"), UNTIL_READ))
    exports = [d for d in os.listdir(os.path.join(scratch, "query-results")) if d.startswith("batch-")]
    assert len(exports) == 2
    # The snapshot holds the days of both batches.
    days = {tuple(r) for r in arrived_days(spark.read.parquet(os.path.join(data_dir, "arrival_events.parquet"))).collect()}
    summary = spark.read.parquet(os.path.join(data_dir, "weather_summary.parquet")).collect()
    want = sorted((tuple(r) for r in summary if (r.year, r.month, r.day) in days), key=repr)
    got = sorted((tuple(r) for r in read_snapshot(spark, snapshot).collect()), key=repr)
    assert got == want and got


@pytest.mark.parametrize("order", [[("shard_id", "ascending")], [("arrival_ts", "descending")]])
def test_every_record_counts_once_in_any_order(spark, small_dir, scratch, order):
    _split(small_dir, "sensor_stream", os.path.join(scratch, "in"), 3, order)
    verdicts = _distinct_verdicts(small_dir)

    def records():
        return table_stream(spark, os.path.join(scratch, "in"), "sensor_stream", max_files_per_trigger=1)

    for run in range(2):
        _run(run_summary_stream(records(), os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                                counts_path=os.path.join(scratch, "counts"), trigger=UNTIL_READ))
    counts = spark.read.parquet(os.path.join(scratch, "counts")).collect()
    assert sum(c.accepted + c.rejected for c in counts) == len(verdicts)
    _run(run_raw_archive(records(), os.path.join(scratch, "archive"), os.path.join(scratch, "ck2"), trigger=UNTIL_READ))
    assert spark.read.parquet(os.path.join(scratch, "archive")).count() == len(verdicts)


def test_records_without_keys_are_all_distinct(spark, scratch):
    from firecell.streaming.ledger import DeliveryLedger
    rows = spark.createDataFrame([(None, None, None, None, "{}")] * 5, "shard_id string, sequence_number string, "
                                 "partition_key string, arrival_ts timestamp, data string")
    assert DeliveryLedger(os.path.join(scratch, "seen")).fresh(rows, 0).count() == 5


def test_job_table_is_served_through_the_catalog(spark, small_dir, scratch):
    from firecell.sinks.catalog import define_summary_table, register_days
    from firecell.sinks.parquet import remove_repeated_rows
    out = os.path.join(scratch, "out")
    _run(run_summary_stream(table_stream(spark, small_dir, "sensor_stream"), out, os.path.join(scratch, "ck"),
                            trigger=UNTIL_READ))
    written = read_summary_output(spark, out)
    name = "job_table_" + os.path.basename(scratch).replace("-", "_")
    define_summary_table(spark, name, out, per_batch=True)
    days = [tuple(r) for r in written.select("year", "month", "day").distinct().collect()]
    assert register_days(spark, name, days) == len(days)
    assert spark.table(name).count() == written.count() > 0
    assert remove_repeated_rows(spark, out, os.path.join(scratch, "staging")) == []


def test_command_reads_a_file_source(spark, small_dir, scratch):
    from firecell.__main__ import main
    _split(small_dir, "sensor_stream", os.path.join(scratch, "in"), 2, "arrival_ts")
    out = os.path.join(scratch, "out")
    main([out, "--format", "parquet", "--path", os.path.join(scratch, "in", "sensor_stream.parquet"), "--once",
          "--schema", "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data string",
          "--checkpoint", os.path.join(scratch, "ck")])
    assert read_summary_output(spark, out).select("batch_id").distinct().count() >= 1
