"""Writing jobs: restarts lose and repeat nothing, merges keep the newest delivery, outputs agree."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from sessionlens.plans import core, jobs
from sessionlens.sources.log_files import read_log_files
from tests.log_model import sessions_of


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_ingest_resumes(spark, tables, scratch):
    out = os.path.join(scratch, "inc")
    # A first run stopped after two batches, then a second run to the end, into the same folder.
    jobs.incremental_ingest(spark, tables, out, batch_rows=100, max_runs=2)
    resumed = jobs.incremental_ingest(spark, tables, out, batch_rows=100)
    whole = jobs.ingest_sessions(spark, tables, os.path.join(scratch, "whole"))
    assert _rows(resumed) == _rows(whole)


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Moscow"])
def test_incremental_ingest_ends_in_any_time_zone(spark, tables, scratch, zone):
    want = _rows(jobs.ingest_sessions(spark, tables, os.path.join(scratch, "whole")).select("path", "session_no"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _rows(jobs.incremental_ingest(spark, tables, os.path.join(scratch, "inc"), 700, max_runs=9).select("path", "session_no"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_incremental_ingest_of_many_files_takes_few_batches(spark, scratch):
    # Small log files made up for the test.
    files = spark.range(6000).selectExpr(
        "id as file_id", "concat('log-', id % 5000) as path", "'a' as server", "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, id div 7) as landed_at",
        "cast(concat('SESSION_START 01.01.2020_00:00:00\nSESSION_END ', id) as binary) as content")
    files.write.parquet(os.path.join(scratch, "in", "log_files.parquet"))
    assert jobs.incremental_ingest(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).count() == 5000
    assert len(os.listdir(os.path.join(scratch, "out", "progress"))) == 8


def test_ingest_of_no_files_gives_no_sessions(spark, tables, scratch):
    read_log_files(spark, os.path.join(tables, "log_files.parquet")).limit(0).write.parquet(os.path.join(scratch, "in", "log_files.parquet"))
    assert jobs.incremental_ingest(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect() == []


def test_backfill_drops_a_day_that_lost_its_opens(spark, scratch):
    def deliver(name, rows):
        path = os.path.join(scratch, name)
        spark.createDataFrame([(i, "landing/a.log", "srch-01", t, c.encode()) for i, t, c in rows],
                              "file_id bigint, path string, server string, landed_at string, content binary").withColumn(
            "landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(os.path.join(path, "log_files.parquet"))
        return path

    session = "SESSION_START 05.03.2020_10:00:00\nQS 05.03.2020_10:01:00 {a}\n1 D_1\n"  # made up for the test
    first = (1, "2020-03-06 00:00:00", session + "DOC_OPEN 05.03.2020_10:02:00 1 D_1\n")
    out = os.path.join(scratch, "published")
    assert jobs.backfill_daily_opens(spark, deliver("one", [first]), out).count() == 1
    assert jobs.backfill_daily_opens(spark, deliver("two", [first, (2, "2020-03-07 00:00:00", session)]), out).count() == 0


def test_upsert_keeps_newest_delivery(spark, tables, scratch):
    got = {r.path: r for r in jobs.upsert_sessions_by_path(spark, tables, os.path.join(scratch, "up")).collect()}
    files = pq.read_table(os.path.join(tables, "log_files.parquet")).to_pylist()
    deliveries = Counter(f["path"] for f in files)
    sessions = Counter(p for p, *_ in sessions_of(os.path.join(tables, "log_files.parquet")))
    newest = {}
    for f in files:
        if f["path"] not in newest or (f["landed_at"], f["file_id"]) > newest[f["path"]]:
            newest[f["path"]] = (f["landed_at"], f["file_id"])
    assert set(got) == set(deliveries)
    for path, r in got.items():
        assert (r.landed_at, r.file_id) == newest[path]
        assert r.n_deliveries == deliveries[path]
        assert r.n_sessions == sessions[path]


def test_quarantine_matches_error_report(spark, tables, scratch):
    q = jobs.quarantine_bad_entries(spark, tables, os.path.join(scratch, "q"))
    by_kind = dict(map(tuple, q.groupBy("kind").count().collect()))
    report = dict(map(tuple, core.parse_error_report(spark, tables).collect()))
    assert {k: v for k, v in report.items() if k != "total" and v} == by_kind


def test_backfill_replaces_only_its_days(spark, tables, scratch):
    out = os.path.join(scratch, "bf")
    march = jobs.backfill_daily_opens(spark, tables, out, "2020-03-01", "2020-03-31")
    april = jobs.backfill_daily_opens(spark, tables, out, "2020-04-01", "2020-04-30")
    daily = core.daily_quick_opens(spark, tables)
    assert _rows(march) == _rows(daily.filter("day BETWEEN '2020-03-01' AND '2020-03-31'"))
    assert _rows(april) == _rows(daily.filter("day BETWEEN '2020-04-01' AND '2020-04-30'"))
    table = spark.read.parquet(os.path.join(out, "daily_quick_opens")).filter("n > 0").select("day", "doc_id", "n")
    assert _rows(table) == _rows(daily.filter("day BETWEEN '2020-03-01' AND '2020-04-30'"))
