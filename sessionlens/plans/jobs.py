"""Jobs that write tables: ingest, the batch report run, quarantine, validation, publishing,
backfill, and incremental or upserting ingest.

Every job takes the folder of input tables and an output folder. Outputs are Parquet; a rerun
into the same folder overwrites, never appends twice. When no output folder is given, a new one
is made under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports, tables, wording
from ..operators.parse import ERROR_KINDS, build_sessions, event_blocks, parse_records
from ..sources.log_files import (current_deliveries, frame_records, read_log_files, spread_small_input)
from .common import fresh_output_dir, sessions, table_path
from ..scratch import finished_folders, write_version
from .store import SessionStore, session_counts


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or fresh_output_dir(spark, job)


def write_sessions(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Parse the current deliveries once and write the nested sessions table; returns its path."""
    files = spread_small_input(current_deliveries(read_log_files(spark, table_path(tables_dir, "log_files"))))
    nested = build_sessions(parse_records(frame_records(files)))
    target = os.path.join(out_dir, "sessions")
    nested.write.mode("overwrite").parquet(target)
    return target


def ingest_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nested sessions table of the current files and return one summary row per session."""
    target = write_sessions(spark, tables_dir, _out(spark, out_dir, "ingest_sessions"))
    return session_counts(spark.read.parquet(target))


def repair_unended_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sessions table with card searches that lost their end line cut before the next event.

    Searches and opens that such a card swallowed count again. Returns the counts of each session with such a card, and how many
    event blocks it regained (``n_regained``). A rerun adds a new version of the table ``sessions``, the newest of which counts.
    """
    files = spread_small_input(current_deliveries(read_log_files(spark, table_path(tables_dir, "log_files"))))
    parsed = parse_records(frame_records(files), repair_cards=True)
    parsed = parsed.withColumn("n_regained", (F.size("events") - F.size(event_blocks(F.col("lines")))).cast("bigint"))
    nested = build_sessions(parsed, keep=("path", "server", "file_id", "session_no", "n_regained"))
    repaired = write_version(nested, os.path.join(_out(spark, out_dir, "repair_unended_cards"), "sessions"))
    unended = repaired.filter(F.exists("card_searches", lambda c: ~c["terminated"]))
    return session_counts(unended, "n_regained").select("path", "session_no", "n_regained", "n_quick", "n_card", "n_opens", "n_quick_links", "n_card_links")


def query_completions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the search box's completion table: for each beginning of a query the ten most asked queries that start with it.

    A rerun adds a new version of the table, the newest of which counts.
    """
    found = wording.completions(wording.session_query_counts(sessions(spark, tables_dir)))
    return write_version(found, os.path.join(_out(spark, out_dir, "query_completions"), "completions"))


def batch_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The program's run: ingest once, write the reports, return one row per headline metric.

    Side outputs under ``out_dir``: ``daily_opens_report`` (ordered over its files), ``card_mention_counts``
    and ``parse_error_report``. All reports read the written sessions table, so parsing runs once.
    """
    out = _out(spark, out_dir, "batch_report_run")
    sessions = spark.read.parquet(write_sessions(spark, tables_dir, out))
    daily = reports.daily_quick_opens(sessions)
    daily_path = os.path.join(out, "daily_opens_report")
    # Each file holds a range of the order, and file names follow it.
    reports.daily_opens_report(daily).write.mode("overwrite").parquet(daily_path)
    counts_path = os.path.join(out, "card_mention_counts")
    reports.card_mention_counts(reports.card_mentions(sessions)).write.mode("overwrite").parquet(counts_path)
    errors_path = os.path.join(out, "parse_error_report")
    reports.parse_error_report(sessions).write.mode("overwrite").parquet(errors_path)

    n_sessions = reports.session_count(sessions).select(F.lit("sessions").alias("metric"), "n")
    errors = spark.read.parquet(errors_path).select(
        F.when(F.col("kind") == "total", "errors_total").otherwise(F.col("kind")).alias("metric"), "n")
    mentions = reports.card_mention_total(spark.read.parquet(counts_path)).select(
        F.lit("mentions_total").alias("metric"), "n")
    links = spark.read.parquet(daily_path).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(
        F.lit("quick_links").alias("metric"), "n")
    return n_sessions.unionByName(errors).unionByName(mentions).unionByName(links)


def quarantine_entries(parsed: DataFrame) -> DataFrame:
    """One row per parse error with its reason and the offending line (trimmed)."""
    key = ("path", "session_no")
    header = F.when(F.col("bad_header"), F.array(F.struct(
        F.lit(None).cast("int").alias("event_no"), F.lit("session_bad_date").alias("kind"),
        F.col("header_raw").alias("line")))).otherwise(F.array())
    quick = F.flatten(F.transform("quick_all", lambda q: F.filter(F.array(
        F.struct(q["event_no"].alias("event_no"), F.lit("quick_truncated").alias("kind"), q["line"].alias("line")),
        F.struct(q["event_no"].alias("event_no"), F.lit("quick_bad_date").alias("kind"), q["line"].alias("line")),
        F.struct(q["event_no"].alias("event_no"), F.lit("quick_missing_results").alias("kind"),
                 q["line"].alias("line"))),
        lambda e: ((e["kind"] == "quick_truncated") & ~q["kept"])
        | ((e["kind"] == "quick_bad_date") & q["kept"] & (q["ts_status"] == "invalid"))
        | ((e["kind"] == "quick_missing_results") & q["kept"] & ~q["has_results"]))))
    card = F.transform(F.filter("card_all", lambda c: c["ts_status"] == "invalid"), lambda c: F.struct(
        c["event_no"].alias("event_no"), F.lit("card_bad_date").alias("kind"), c["line"].alias("line")))
    opened = F.transform(F.filter("open_all", lambda o: (o["n_tokens"] < 3) | ((o["n_tokens"] >= 4) & o["own_ts"].isNull())),
                         lambda o: F.struct(o["event_no"].alias("event_no"),
                                            F.when(o["n_tokens"] < 3, "open_bad_format").otherwise("open_bad_date").alias("kind"),
                                            o["line"].alias("line")))
    rows = F.concat(header, quick, card, opened)
    return tables.unnest(parsed, key, rows, present="kind")


def quarantine_bad_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table (bad entries with reasons) next to the sessions table of kept rows."""
    out = _out(spark, out_dir, "quarantine_bad_entries")
    files = spread_small_input(current_deliveries(read_log_files(spark, table_path(tables_dir, "log_files"))))
    parsed = parse_records(frame_records(files))
    target = os.path.join(out, "parsed")
    # Parse once: both outputs are read from this materialized table.
    parsed.write.mode("overwrite").parquet(target)
    parsed = spark.read.parquet(target)
    build_sessions(parsed).write.mode("overwrite").parquet(os.path.join(out, "sessions"))
    quarantine = os.path.join(out, "quarantine")
    quarantine_entries(parsed).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def validate_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every delivery: size, records, undecodable bytes, final newline, current version."""
    files = read_log_files(spark, table_path(tables_dir, "log_files"))
    cur = files.groupBy("path").agg(F.max(F.struct("landed_at", "file_id")).alias("cur")).select(
        F.col("cur.file_id").alias("file_id"), F.lit(True).alias("is_current"))
    records = frame_records(spread_small_input(files), keep=("file_id",)).groupBy("file_id").agg(
        F.count("*").cast("int").alias("n_records"))
    content = F.col("content")
    checked = spread_small_input(files).select(
        "file_id", "path", F.octet_length(content).cast("bigint").alias("n_bytes"),
        # Count 0x98 bytes: drop them from the ISO-8859-1 reading and compare lengths.
        (F.length(F.decode(content, "ISO-8859-1"))
         - F.length(F.regexp_replace(F.decode(content, "ISO-8859-1"), "\u0098", ""))).cast("bigint").alias("bad_bytes"),
        (F.substring(F.hex(content), -2, 2) == "0A").alias("ends_with_newline"))
    out = (checked.join(records, "file_id", "left").join(cur, "file_id", "left")
           .select("file_id", "path", "n_bytes", F.coalesce("n_records", F.lit(0)).alias("n_records"), "bad_bytes",
                   F.coalesce("ends_with_newline", F.lit(False)).alias("ends_with_newline"),
                   F.coalesce("is_current", F.lit(False)).alias("is_current")))
    target = os.path.join(_out(spark, out_dir, "validate_log_files"), "validation")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


FLAT_TABLES = {"quick": tables.quick_searches, "card": tables.card_searches, "open": tables.doc_opens}


def publish_flat_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quick, card and open tables partitioned by day; return rows per table and day.

    Null times land in Spark's null partition. Each table is overwritten as a whole on rerun.
    """
    out = _out(spark, out_dir, "publish_flat_tables")
    sessions = spark.read.parquet(write_sessions(spark, tables_dir, out))
    counts = []
    for name, make in FLAT_TABLES.items():
        target = os.path.join(out, name)
        # Few files per day; Spark splits days that are too large for one task.
        make(sessions).withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(target)
        counts.append(spark.read.parquet(target).groupBy("day").agg(F.count("*").alias("n"))
                      .select(F.lit(name).alias("table"), "day", "n"))
    result = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return result


def backfill_daily_opens(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         first_day: str = "2020-03-01", last_day: str = "2020-03-31") -> DataFrame:
    """Recompute daily quick-search opens for [first_day, last_day] and replace only those days.

    The published table is partitioned by day; dynamic partition overwrite rewrites the days of the range and leaves
    every other day as it was. Each day of the range also gets a row with ``n`` 0 and no document, so that a day which
    has lost its last open is replaced too; readers of the table skip rows with ``n`` 0.
    """
    out = _out(spark, out_dir, "backfill_daily_opens")
    target = os.path.join(out, "daily_quick_opens")
    lo, hi = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    sessions = build_sessions(parse_records(frame_records(spread_small_input(
        current_deliveries(read_log_files(spark, table_path(tables_dir, "log_files")))))))
    daily = reports.daily_quick_opens(sessions).filter(F.col("day").between(F.lit(lo), F.lit(hi)))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"), F.lit(None).cast("string").alias("doc_id"),
                                 F.lit(0).cast("bigint").alias("n"))
    (daily.select("day", "doc_id", "n").union(days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    return (spark.read.parquet(target).filter(F.col("day").between(F.lit(lo), F.lit(hi)) & (F.col("n") > 0))
            .select("day", "doc_id", "n"))


INGEST_BATCHES, LEAST_BATCH = 8, 500


def incremental_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       batch_rows: int | None = None, max_runs: int | None = None) -> DataFrame:
    """Take not-yet-taken deliveries in landing order, a batch per run, until none is left.

    A batch has ``batch_rows`` deliveries. By default what waits is taken in up to ``INGEST_BATCHES`` batches of about equal size, of
    ``LEAST_BATCH`` deliveries or more: each batch reads the table and has fixed costs, so their number must not grow with the table.

    Progress is the (landed_at, file_id) of the last delivery taken, appended to a progress table
    after each merge. A run stopped before recording progress is simply repeated; the merge is
    idempotent, so nothing is lost or counted twice.
    """
    out = _out(spark, out_dir, "incremental_ingest")
    store = SessionStore(spark, out)
    progress = os.path.join(out, "progress")
    files = read_log_files(spark, table_path(tables_dir, "log_files"))
    runs = 0

    # The landing time is kept as text: it is a wall-clock time, which no session or process time zone may shift.
    place = F.struct(F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), F.col("file_id").cast("bigint").alias("file_id"))

    def last(of: DataFrame) -> tuple[str, int] | None:
        m = of.agg(F.max(place).alias("m")).select(F.col("m.landed_at").cast("string"), "m.file_id").first()
        return None if m[0] is None else tuple(m)

    def after(mark: tuple[str, int]) -> F.Column:
        return place > F.struct(F.lit(mark[0]).cast("timestamp_ntz").alias("landed_at"), F.lit(mark[1]).cast("bigint").alias("file_id"))

    def first_batch(todo: DataFrame) -> DataFrame:
        keys = todo.select("landed_at", "file_id")
        if batch_rows is not None:
            return keys.orderBy("landed_at", "file_id").limit(batch_rows)
        left = min(INGEST_BATCHES - runs, keys.count() // LEAST_BATCH)
        if left <= 1:
            return keys
        cut = keys.agg(F.percentile_approx("landed_at", 1 / left).cast("string")).first()[0]
        return keys.filter(F.col("landed_at") <= F.lit(cut).cast("timestamp_ntz"))

    while max_runs is None or runs < max_runs:
        marks = finished_folders(spark, progress)
        mark = last(spark.read.parquet(*[os.path.join(progress, m) for m in marks])) if marks else None
        todo = files if mark is None else files.filter(after(mark))
        edge = last(first_batch(todo))
        if edge is None:
            break
        store.merge(todo.filter(~after(edge)))
        spark.createDataFrame([edge], "landed_at string, file_id bigint").write.mode("overwrite").parquet(
            os.path.join(progress, f"{len(marks):09d}"))
        runs += 1
    return store.summary()


def upsert_sessions_by_path(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            n_batches: int = 3) -> DataFrame:
    """Merge all deliveries in several batches, newest first, then report each path's state.

    The batches are landing-time ranges cut at approximate quantiles and merged from the newest
    range back, so older deliveries keep arriving after the ones that replace them; the merge
    must still leave each path with its newest delivery.
    """
    out = _out(spark, out_dir, "upsert_sessions_by_path")
    store = SessionStore(spark, out)
    files = read_log_files(spark, table_path(tables_dir, "log_files"))
    moment = F.unix_micros(F.col("landed_at").cast("timestamp"))
    cuts = files.select(F.percentile_approx(moment, [i / n_batches for i in range(1, n_batches)]).alias("q")).first()["q"]
    edges = [None, *sorted(set(cuts or [])), None]
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (moment >= F.lit(lo))
        if hi is not None:
            cond = cond & (moment < F.lit(hi))
        store.merge(files.filter(cond))
    state = store.rows().groupBy("path").agg(
        F.first("file_id").alias("file_id"), F.first("landed_at").alias("landed_at"),
        F.count("session_no").alias("n_sessions"))
    deliveries = files.groupBy("path").agg(F.count("*").alias("n_deliveries"))
    return state.join(deliveries, "path").select("path", "file_id", "landed_at", "n_deliveries", "n_sessions")
