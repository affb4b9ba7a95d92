"""The archive of log sessions: few large files per server and month in place of many small log files.

Each run writes a new version of the archive and reads it back. The version counts once that has shown that every session is there
exactly once and unchanged; its table of contents is written then, and readers take the newest version that has one. So a run
that fails or is stopped leaves the archive as it was, and a rerun replaces it. Earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parse import parse_records
from ..scratch import finished_folders, new_version
from ..sources.log_files import read_session_logs
from .common import fresh_output_dir, table_path

RECORD_SCHEMA = "path string, session_no int, text string, server string, month date"


def archive_records(records: DataFrame) -> DataFrame:
    """Session records with the month they started in, null for a bad header."""
    month = F.trunc(F.to_date("start_ts"), "month").alias("month")
    return parse_records(records).select("path", "session_no", "text", "server", month)


def _fingerprints(records: DataFrame) -> DataFrame:
    """Per server and month the number of records and two order-free sums of their 64-bit hashes."""
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), "path", "session_no", "text").cast("decimal(20,0)"))
    return records.groupBy("server", "month").agg(F.count("*").alias("n"), digest(1).alias("first"), digest(2).alias("second"))


def check_same_records(expected: DataFrame, found: DataFrame) -> None:
    """Fail unless both tables hold the same records, each as often, under the same server and month."""
    both = _fingerprints(expected).union(_fingerprints(found))
    wrong = both.groupBy(*both.columns).count().filter("count != 2").select("server", "month").distinct().limit(5).collect()
    if wrong:
        raise ValueError(f"the archive lost, repeated or changed sessions, for example of {[tuple(map(str, row)) for row in wrong]}")


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of the newest complete archive: path, session_no, text, server, month."""
    newest = finished_folders(spark, f"{out_dir}/contents")[-1]
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out_dir}/archive/{newest}")


def compact_log_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current log files' sessions as UTF-8 text into an archive divided by server and month.

    Returns what the written archive holds per server and month: distinct ``n_paths``, ``n_sessions`` and ``n_bytes`` of text. Texts
    shuffle once, to gather them; Spark gives large months several files and puts small ones into one task.
    """
    out = out_dir or fresh_output_dir(spark, "compact_log_archive")
    version = new_version(spark, f"{out}/archive")
    records = archive_records(read_session_logs(spark, table_path(tables_dir, "log_files")))
    (records.hint("rebalance", "server", "month").sortWithinPartitions("server", "month", "path", "session_no")
     .write.partitionBy("server", "month").parquet(f"{out}/archive/{version}"))
    written = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/archive/{version}")
    check_same_records(records, written)
    contents = written.groupBy("server", "month").agg(
        F.count_distinct("path").alias("n_paths"), F.count("*").alias("n_sessions"), F.sum(F.octet_length("text")).cast("bigint").alias("n_bytes"))
    contents.write.parquet(f"{out}/contents/{version}")
    return spark.read.schema(contents.schema).parquet(f"{out}/contents/{version}")
