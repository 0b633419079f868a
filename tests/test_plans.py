"""Physical plans: no Python evaluation, pruned scans, map-side aggregation."""

import os

from firecell.operators.summary import summarize
from firecell.plans import readings, reports, summaries


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summary_plan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    df = summarize(summaries.scored_readings(spark, data_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("partition_key" not in s for s in schemas)
    text = _plan(df)
    # Record de-duplication is hash-based, and the medians are merged map-side
    # (a partial and a final aggregate around the shuffle on the cell and day).
    assert "SortAggregate" not in text
    assert text.count("ObjectHashAggregate") >= 2


def test_record_queries_run_without_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for df in (readings.reject_reasons(spark, data_dir), readings.enrich_payload_json(spark, data_dir),
               reports.duplicate_deliveries(spark, data_dir)):
        assert "EvalPython" not in _plan(df)


def test_partition_key_report_reads_two_columns(spark, data_root):
    df = reports.records_per_partition_key(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("data:" not in s and "arrival_ts" not in s for s in schemas)
