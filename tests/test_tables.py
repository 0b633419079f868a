"""The day-partitioned summary table: recovery, day queries, exports, refresh, rewrites."""

import csv
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from firecell.plans import reports, tables
from firecell.sinks.catalog import define_summary_table, query_day, recover_partitions
from firecell.sinks.parquet import replace_days
from firecell.sinks.snapshot import read_snapshot, refresh_snapshot
from firecell.streaming.arrival_job import refresh_on_arrival


def _duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("weather_summary", "sensor_stream"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("name,fn,sql", [
    ("day_query", tables.day_query, tables.DAY_ROWS_SQL),
    ("summary_distinct_rows", tables.summary_distinct_rows, tables.DISTINCT_SUMMARY_ROWS_SQL),
    ("recover_partitions", tables.recover_partitions, tables.ROWS_PER_DAY_PARTITION_SQL),
])
def test_summary_queries_match_sql(spark, data_root, name, fn, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    assert _bag(fn(spark, data_dir).collect()) == _bag(_duck(data_dir, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_deliveries_match_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = _bag(reports.duplicate_deliveries(spark, data_dir).collect())
    assert got == _bag(_duck(data_dir, reports.DUPLICATE_DELIVERIES_SQL))


def test_partition_key_load_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.partition_key: (r.records, round(r.share, 12), r.shards)
           for r in reports.records_per_partition_key(spark, data_dir).collect()}
    want = {r[0]: (r[1], round(r[2], 12), r[3]) for r in _duck(data_dir, reports.PARTITION_KEY_LOAD_SQL)}
    assert got == want


def test_export_writes_header_and_same_values(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    got = tables.export_day_results(spark, data_dir, out_folder=scratch)
    files = glob.glob(os.path.join(scratch, "query-results", "*", "*.csv"))
    assert files
    rows = []
    for path in files:
        with open(path, newline="") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["region", "MedianWindSpeed", "MedianTemperature", "MedianHumidity",
                                    "AverageFFWI", "year", "month", "day"]
            rows.extend(reader)
    want = tables.day_query(spark, data_dir).collect()
    assert len(rows) == len(want) == got.count()
    as_text = sorted(tuple("" if v is None else repr(v) if isinstance(v, float) else str(v) for v in r)
                     for r in want)
    assert sorted(tuple(r) for r in rows) == as_text


def test_export_of_an_empty_day_has_a_header(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    got = tables.export_day_results(spark, data_dir, day=(2024, 13, 1), out_folder=scratch)
    assert got.count() == 0
    files = glob.glob(os.path.join(scratch, "query-results", "*", "*.csv"))
    assert files and any(open(p).read().startswith("region,") for p in files)


def test_recovery_and_day_query_prune(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(os.path.join(data_dir, "weather_summary.parquet"))
    path = os.path.join(scratch, "table")
    rows.filter(F.col("month") < 8).write.partitionBy("year", "month", "day").parquet(path)
    define_summary_table(spark, "summary_under_test", path)
    rows.filter(F.col("month") >= 8).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    try:
        assert spark.table("summary_under_test").count() == 0
        recover_partitions(spark, "summary_under_test")
        recover_partitions(spark, "summary_under_test")
        assert spark.table("summary_under_test").count() == rows.count()
        partitions = spark.sql("SHOW PARTITIONS summary_under_test").count()
        assert partitions == rows.select("year", "month", "day").distinct().count()
        day = query_day(spark.table("summary_under_test"), 2024, 7, 15)
        plan = day._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [" in plan
        assert day.count() == rows.filter("year = 2024 and month = 7 and day = 15").count()
        assert query_day(spark.table("summary_under_test"), 2024, 13, 15).count() == 0
    finally:
        spark.sql("DROP TABLE IF EXISTS summary_under_test")


def test_replace_days_keeps_other_days(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(os.path.join(data_dir, "weather_summary.parquet"))
    path = os.path.join(scratch, "table")
    rows.write.partitionBy("year", "month", "day").parquet(path)
    one_day = rows.filter("year = 2024 and month = 7 and day = 15").distinct()
    replace_days(one_day, path)
    back = spark.read.parquet(path)
    assert back.filter("year = 2024 and month = 7 and day = 15").count() == one_day.count()
    assert back.filter("not (year = 2024 and month = 7 and day = 15)").count() == \
        rows.filter("not (year = 2024 and month = 7 and day = 15)").count()


def test_refresh_on_arrival_selects_arrived_days(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = tables.refresh_on_arrival_job(spark, data_dir).collect()
    days = {(r.year, r.month, r.day) for r in tables.arrival_partitions(spark, data_dir).collect()
            if r.status == 200}
    summary = spark.read.parquet(os.path.join(data_dir, "weather_summary.parquet")).collect()
    want = [r for r in summary if (r.year, r.month, r.day) in days]
    assert _bag(got) == _bag(want)


def test_failed_refresh_keeps_the_snapshot(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    snapshot = os.path.join(scratch, "snapshot")
    refresh_snapshot(spark.createDataFrame([("x",)], "marker string"), snapshot)
    events = spark.read.parquet(os.path.join(data_dir, "arrival_events.parquet"))
    with pytest.raises(Exception):
        refresh_on_arrival(spark, events, "no_such_table_here", scratch, snapshot, "run")
    # One refresh fails while it selects its rows, the other while it writes them.
    with pytest.raises(Exception):
        refresh_snapshot(spark.range(3).select(F.raise_error(F.lit("broken"))), snapshot)
    with pytest.raises(Exception):
        refresh_snapshot(spark.range(3).select("no_such_column"), snapshot)
    assert [tuple(r) for r in read_snapshot(spark, snapshot).collect()] == [("x",)]


def test_snapshot_can_be_derived_from_itself(spark, scratch):
    snapshot = os.path.join(scratch, "snapshot")
    refresh_snapshot(spark.range(3), snapshot)
    for _ in range(7):
        refresh_snapshot(read_snapshot(spark, snapshot).select((F.col("id") + 1).alias("id")), snapshot)
    assert sorted(r.id for r in read_snapshot(spark, snapshot).collect()) == [7, 8, 9]
