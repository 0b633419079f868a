"""Queries over the odd-row tables compared with a row-at-a-time brute force."""

import base64
import json
import math
import os
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from firecell.plans import readings as R
from firecell.plans import reports, summaries, tables, transform
from tests import brute


def _rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def stream(odd_dir):
    """Distinct stream records with the brute-force parse and verdict."""
    out = {}
    for r in _rows(odd_dir, "sensor_stream"):
        key = (r["shard_id"], r["sequence_number"])
        if key in out:
            continue
        fields, malformed = brute.parse(r["data"])
        out[key] = dict(r, fields=fields, malformed=malformed, reason=brute.reason(fields, malformed),
                        ts=brute.instant(fields["timestamp"]))
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_parse_readings(spark, odd_dir, stream):
    got = R.parse_readings_query(spark, odd_dir).collect()
    assert len(got) == len(stream)
    for g in got:
        want = stream[(g.shard_id, g.sequence_number)]
        assert g.malformed == want["malformed"], want["data"]
        for f in brute.FIELDS:
            assert _same(getattr(g, f), want["fields"][f]), (f, want["data"])


def test_reject_reasons(spark, odd_dir, stream):
    got = {(r.shard_id, r.sequence_number): r.reason for r in R.reject_reasons(spark, odd_dir).collect()}
    assert got == {k: v["reason"] for k, v in stream.items()}


def test_valid_readings_scores_regions_dates(spark, odd_dir, stream):
    accepted = {k: v for k, v in stream.items() if v["reason"] is None}
    valid = {(r.shard_id, r.sequence_number): r for r in R.valid_readings(spark, odd_dir).collect()}
    assert set(valid) == set(accepted)
    for k, r in valid.items():
        assert r.ts.replace(tzinfo=timezone.utc) == accepted[k]["ts"]
    scores = {(r.shard_id, r.sequence_number): r.ffwi for r in R.ffwi_score(spark, odd_dir).collect()}
    regions = {(r.shard_id, r.sequence_number): r.region for r in R.region_key(spark, odd_dir).collect()}
    dates = {(r.shard_id, r.sequence_number): (r.year, r.month, r.day) for r in R.date_parts(spark, odd_dir).collect()}
    for k, v in accepted.items():
        f = v["fields"]
        want = brute.ffwi(f["temperature"], f["humidity"], f["windSpeed"])
        assert (scores[k] is None and want is None) or abs(scores[k] - want) < 1e-9
        assert scores[k] is None or 0.0 <= scores[k] <= 100.0
        assert regions[k] == brute.region(f["latitude"], f["longitude"])
        assert dates[k] == (v["ts"].year, v["ts"].month, v["ts"].day)


def test_ffwi_sql_function(spark, odd_dir, stream):
    got = {(r.shard_id, r.sequence_number): r.ffwi for r in R.ffwi_sql_function(spark, odd_dir).collect()}
    well_formed = {k: v for k, v in stream.items() if not v["malformed"]}
    assert set(got) == set(well_formed)
    for k, v in well_formed.items():
        f = v["fields"]
        want = brute.ffwi(f["temperature"], f["humidity"], f["windSpeed"])
        assert (got[k] is None and want is None) or abs(got[k] - want) < 1e-9


def _groups(stream, by_day=True):
    groups = defaultdict(list)
    for v in stream.values():
        if v["reason"] is not None:
            continue
        f = v["fields"]
        key = (brute.region(f["latitude"], f["longitude"]),)
        if by_day:
            key += (v["ts"].year, v["ts"].month, v["ts"].day)
        groups[key].append((f["windSpeed"], f["temperature"], f["humidity"],
                            brute.ffwi(f["temperature"], f["humidity"], f["windSpeed"])))
    return groups


def _check_summary(rows, groups, key_of):
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[key_of(r)]
        assert brute.median_ok([v[0] for v in vals], r.MedianWindSpeed)
        assert brute.median_ok([v[1] for v in vals], r.MedianTemperature)
        assert brute.median_ok([v[2] for v in vals], r.MedianHumidity)
        scores = [v[3] for v in vals if v[3] is not None]
        if scores:
            assert abs(r.AverageFFWI - sum(scores) / len(scores)) < 1e-9
        else:
            assert r.AverageFFWI is None


def test_region_day_summary(spark, odd_dir, stream):
    rows = summaries.region_day_summary(spark, odd_dir).collect()
    _check_summary(rows, _groups(stream), lambda r: (r.region, r.year, r.month, r.day))


def test_region_summary_all_time(spark, odd_dir, stream):
    rows = summaries.region_summary_all_time(spark, odd_dir).collect()
    _check_summary(rows, _groups(stream, by_day=False), lambda r: (r.region,))


def test_exact_region_day_medians(spark, odd_dir, stream):
    groups = _groups(stream)
    rows = summaries.exact_region_day_medians(spark, odd_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.region, r.year, r.month, r.day)]
        assert r.n == len(vals)
        assert r.MedianWindSpeed == brute.lower_median([v[0] for v in vals])
        assert r.MedianTemperature == brute.lower_median([v[1] for v in vals])
        assert r.MedianHumidity == brute.lower_median([v[2] for v in vals])
        scores = [v[3] for v in vals if v[3] is not None]
        if scores:
            assert abs(r.AverageFFWI - sum(scores) / len(scores)) < 1e-9
        else:
            assert r.AverageFFWI is None


def test_unwrap_agent_lines(spark, odd_dir):
    lines = _rows(odd_dir, "agent_log_lines")
    got = {(r.file_name, r.line_no): r for r in R.unwrap_agent_lines(spark, odd_dir).collect()}
    assert len(got) == len({(r["file_name"], r["line_no"]) for r in lines})
    for r in lines:
        ok, key, data = brute.unwrap(r["line"])
        g = got[(r["file_name"], r["line_no"])]
        assert (g.envelope_ok, g.partition_key, g.data) == (ok, key, data), r["line"][:200]


def test_all_sources_pool_both_feeds(spark, odd_dir, stream):
    groups = _groups(stream)
    for r in _rows(odd_dir, "agent_log_lines"):
        ok, _, data = brute.unwrap(r["line"])
        if not ok:
            continue
        fields, malformed = brute.parse(data)
        if brute.reason(fields, malformed) is not None:
            continue
        ts = brute.instant(fields["timestamp"])
        key = (brute.region(fields["latitude"], fields["longitude"]), ts.year, ts.month, ts.day)
        groups[key].append((fields["windSpeed"], fields["temperature"], fields["humidity"],
                            brute.ffwi(fields["temperature"], fields["humidity"], fields["windSpeed"])))
    rows = summaries.all_sources_day_summary(spark, odd_dir).collect()
    _check_summary(rows, groups, lambda r: (r.region, r.year, r.month, r.day))


@pytest.fixture(scope="module")
def transform_records(odd_dir):
    out = []
    for b in _rows(odd_dir, "transform_batches"):
        for i, rec in enumerate(b["records"]):
            status, obj = brute.decode(rec["data"])
            out.append(dict(invocation_id=b["invocation_id"], position=i, recordId=rec["recordId"],
                            data=rec["data"], status=status, obj=obj))
    return out


def test_decode_transform_records(spark, odd_dir, transform_records):
    got = {(r.invocation_id, r.position): r for r in transform.decode_transform_records(spark, odd_dir).collect()}
    assert len(got) == len(transform_records)
    for t in transform_records:
        g = got[(t["invocation_id"], t["position"])]
        assert g.status == t["status"], t["data"][:100]
        assert g.recordId == t["recordId"]
        if t["status"] == "ok":
            obj = t["obj"]
            assert g.has_ffwi == ("ffwi" in obj)
            ts = obj.get("timestamp")
            assert g.timestamp == (ts if isinstance(ts, str) else None)
            for f in brute.FIELDS[1:]:
                x = obj.get(f)
                assert _same(getattr(g, f), float(x) if brute.is_number(x) else None)


def _score_of(obj):
    vals = []
    for m in ("temperature", "humidity", "windSpeed"):
        x = obj.get(m)
        if x is not None and not brute.is_number(x):
            return None, True
        vals.append(float(x) if x is not None else None)
    return brute.ffwi(*vals), False


@pytest.mark.parametrize("validate", [False, True])
def test_transform_jobs(spark, odd_dir, transform_records, validate):
    fn = transform.transform_with_validation if validate else transform.transform_enrichment_job
    got = {}
    for r in fn(spark, odd_dir).collect():
        got[(r.invocation_id, r.recordId)] = r
    for t in transform_records:
        g = got[(t["invocation_id"], t["recordId"])]
        obj = t["obj"]
        if t["status"] != "ok":
            want = "ProcessingFailed"
        else:
            score, wrong = _score_of(obj)
            want = "Ok" if score is not None else "ProcessingFailed"
            if validate and not wrong:
                for m, (lo, hi) in brute.BOUNDS.items():
                    x = obj.get(m)
                    if x is None or math.isnan(float(x)) or not (lo <= float(x) <= hi):
                        want = "Dropped"
                        break
        assert g.result == want, (t["data"][:80], g.result)
        if want == "Ok":
            assert "\n" not in g.data and "\r" not in g.data
            out = json.loads(base64.b64decode(g.data).decode("utf-8"))
            assert set(out) == set(obj) | {"ffwi"}
            assert abs(out["ffwi"] - _score_of(obj)[0]) < 1e-9
            for k, v in obj.items():
                if k != "ffwi":
                    assert _same(out[k], v) or (isinstance(v, float) and out[k] == v), k
        else:
            assert g.data == t["data"]


def test_enrich_payload_json(spark, odd_dir, stream):
    got = {(r.shard_id, r.sequence_number): r.payload for r in R.enrich_payload_json(spark, odd_dir).collect()}
    objects = {k: brute.load_object(v["data"]) for k, v in stream.items()}
    objects = {k: o for k, o in objects.items() if o is not None}
    assert set(got) == set(objects)
    for k, obj in objects.items():
        out = json.loads(got[k])
        assert set(out) == set(obj) | {"ffwi"}
        # Here a member that is not a number reads as null rather than failing the score.
        vals = [float(obj[m]) if brute.is_number(obj.get(m)) else None
                for m in ("temperature", "humidity", "windSpeed")]
        score = brute.ffwi(*vals)
        assert (out["ffwi"] is None and score is None) or abs(out["ffwi"] - score) < 1e-9
        for m, v in obj.items():
            if m == "ffwi":
                continue
            w = out[m]
            if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                assert str(w) in ("NaN", "Infinity", "-Infinity", "nan", "inf", "-inf") or _same(w, v)
            else:
                assert w == v, (m, w, v)


def test_arrivals(spark, odd_dir):
    events = {}
    for e in _rows(odd_dir, "arrival_events"):
        events.setdefault(e["message_id"], e)
    want = {}
    for mid, e in events.items():
        body = brute.load_object(e["body"])
        recs = body.get("Records") if body else None
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs):
            key = ((rec.get("s3") or {}).get("object") or {}).get("key")
            want[(mid, i)] = (key, brute.percent_decode(key))
    got = {(r.message_id, r.record_index): r for r in tables.arrival_partitions(spark, odd_dir).collect()}
    parsed = {(r.message_id, r.record_index): r for r in tables.parse_arrival_events(spark, odd_dir).collect()}
    assert set(got) == set(want) == set(parsed)
    for k, (raw, decoded) in want.items():
        assert parsed[k].raw_key == raw
        assert parsed[k].object_key == decoded, raw
        y, m, d, status = brute.path_partition(decoded)
        g = got[k]
        assert (g.year, g.month, g.day, g.status) == (y, m, d, status), decoded


def test_duplicate_deliveries(spark, odd_dir):
    rows = _rows(odd_dir, "sensor_stream")
    copies = Counter((r["shard_id"], r["sequence_number"]) for r in rows)
    distinct = {}
    for r in rows:
        distinct.setdefault((r["shard_id"], r["sequence_number"]), r)
    by_text = defaultdict(list)
    for k, r in distinct.items():
        by_text[r["data"]].append((r["arrival_ts"], k[0], k[1]))
    want = {("redelivered",) + k: n for k, n in copies.items() if n > 1}
    for text, holders in by_text.items():
        if len(holders) > 1:
            first = min(holders)
            want[("resent", first[1], first[2])] = len(holders)
    got = {(r.kind, r.shard_id, r.sequence_number): r.copies
           for r in reports.duplicate_deliveries(spark, odd_dir).collect()}
    assert got == want


def test_records_per_partition_key(spark, odd_dir):
    rows = _rows(odd_dir, "sensor_stream")
    got = reports.records_per_partition_key(spark, odd_dir).collect()
    counts = Counter(r["partition_key"] for r in rows)
    shards = defaultdict(set)
    for r in rows:
        shards[r["partition_key"]].add(r["shard_id"])
    assert {r.partition_key: (r.records, r.shards) for r in got} == {
        k: (n, len(shards[k])) for k, n in counts.items()}
    assert abs(sum(r.share for r in got) - 1.0) < 1e-9


def test_reject_counts_by_day(spark, odd_dir, stream):
    want = Counter((v["arrival_ts"].astimezone(timezone.utc).date(), v["reason"] or "accepted")
                   for v in stream.values())
    got = {(r.arrival_date, r.reason): r.records for r in reports.reject_counts_by_day(spark, odd_dir).collect()}
    assert got == dict(want)


def test_sensor_day_activity(spark, odd_dir, stream):
    want = defaultdict(list)
    for v in stream.values():
        f = v["fields"]
        if v["reason"] is None and f["latitude"] is not None and f["longitude"] is not None:
            want[(f["latitude"], f["longitude"], v["ts"].year, v["ts"].month, v["ts"].day)].append(v["ts"])
    got = reports.sensor_day_activity(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        ts = want[(r.latitude, r.longitude, r.year, r.month, r.day)]
        assert r.readings == len(ts)
        assert r.first_ts.replace(tzinfo=timezone.utc) == min(ts)
        assert r.last_ts.replace(tzinfo=timezone.utc) == max(ts)
        assert r.region == brute.region(r.latitude, r.longitude)


def test_late_arrival_partitions_and_rebuild(spark, odd_dir, stream):
    late = defaultdict(list)
    for v in stream.values():
        if v["reason"] is None:
            arrival = v["arrival_ts"].astimezone(timezone.utc)
            if arrival.date() > v["ts"].date():
                late[(v["ts"].year, v["ts"].month, v["ts"].day)].append((arrival, v["ts"]))
    got = {(r.year, r.month, r.day): r for r in reports.late_arrival_partitions(spark, odd_dir).collect()}
    assert set(got) == set(late)
    for k, items in late.items():
        assert got[k].late_readings == len(items)
        delay = max((a - t).total_seconds() / 3600 for a, t in items)
        assert abs(got[k].max_delay_hours - delay) < 1e-6
        assert got[k].last_arrival.replace(tzinfo=timezone.utc) == max(a for a, _ in items)
    rebuilt = summaries.late_day_rebuild(spark, odd_dir).collect()
    groups = {k: v for k, v in _groups(stream).items() if k[1:] in late}
    _check_summary(rebuilt, groups, lambda r: (r.region, r.year, r.month, r.day))


def test_preview_latest_records(spark, odd_dir, stream):
    order = sorted(stream.items(), key=lambda kv: (kv[1]["arrival_ts"], kv[0][0], kv[0][1]), reverse=True)[:20]
    got = reports.preview_latest_records(spark, odd_dir).collect()
    assert [(r.shard_id, r.sequence_number) for r in got] == [k for k, _ in order]
    for r, (_, v) in zip(got, order):
        assert r.malformed == v["malformed"]


def test_publish_envelopes_round_trip(spark, odd_dir, stream):
    got = R.publish_envelopes(spark, odd_dir).collect()
    accepted = {k: v for k, v in stream.items() if v["reason"] is None}
    assert {(r.shard_id, r.sequence_number) for r in got} == set(accepted)
    keys_by_data = {}
    for r in got:
        assert 1 <= int(r.PartitionKey) <= 100
        assert keys_by_data.setdefault(r.Data, r.PartitionKey) == r.PartitionKey
        line = json.dumps({"Data": r.Data, "PartitionKey": r.PartitionKey})
        ok, _, data = brute.unwrap(line)
        fields, malformed = brute.parse(data)
        assert ok and not malformed
        assert fields == accepted[(r.shard_id, r.sequence_number)]["fields"]
        assert set(json.loads(r.Data)) == set(brute.FIELDS)


def test_transform_result_counts(spark, odd_dir, transform_records):
    got = reports.transform_result_counts(spark, odd_dir).collect()
    sizes = Counter(t["invocation_id"] for t in transform_records)
    assert {r.invocation_id: r.records for r in got} == dict(sizes) | {
        r.invocation_id: 0 for r in got if r.invocation_id not in sizes}
    for r in got:
        assert r.ok + r.failed == r.records


def test_region_hourly_profile(spark, odd_dir, stream):
    groups = defaultdict(list)
    for v in stream.values():
        if v["reason"] is None:
            f = v["fields"]
            groups[(brute.region(f["latitude"], f["longitude"]), v["ts"].hour)].append(
                brute.ffwi(f["temperature"], f["humidity"], f["windSpeed"]))
    rows = summaries.region_hourly_profile(spark, odd_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        scores = groups[(r.region, r.hour)]
        present = sorted(s for s in scores if s is not None)
        assert r.readings == len(scores) and r.scored == len(present)
        if present:
            assert abs(r.AverageFFWI - sum(present) / len(present)) < 1e-9
            n = len(present)
            assert r.LowerQuartileFFWI == present[max(0, -(-n // 4) - 1)]
            assert r.UpperQuartileFFWI == present[max(0, -(-3 * n // 4) - 1)]
        else:
            assert r.AverageFFWI is None


def test_sensor_gap_report(spark, odd_dir, stream):
    from datetime import timedelta
    days = defaultdict(set)
    for v in stream.values():
        f = v["fields"]
        if v["reason"] is None and f["latitude"] is not None and f["longitude"] is not None:
            days[(f["latitude"], f["longitude"])].add(v["ts"].date())
    want = set()
    for (lat, lon), seen in days.items():
        ordered = sorted(seen)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a).days > 1:
                want.add((lat, lon, a + timedelta(days=1), b - timedelta(days=1), (b - a).days - 1))
    got = {(r.latitude, r.longitude, r.gap_start, r.gap_end, r.missing_days)
           for r in reports.sensor_gap_report(spark, odd_dir).collect()}
    assert got == want
