"""The delivered log files: fixed-schema scan, choice of each path's current delivery, record framing."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import decode_windows_1251, is_blank

LOG_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

RECORD_DELIMITER = "SESSION_START"
DEFAULT_CHARSET = "windows-1251"

# Superseded deliveries are a small share of all files; below this many ids the anti-join
# that removes them is broadcast instead of shuffling the file contents.
DEFAULT_BROADCAST_ROWS = 2_000_000


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan delivered log files with a fixed schema (no inference, no schema merge)."""
    return spark.read.schema(LOG_FILES_SCHEMA).parquet(path)


def delivery_order(landed_at: Column | str = "landed_at", file_id: Column | str = "file_id") -> Column:
    """Sort key of deliveries of one path: later landing wins, a larger file id breaks ties."""
    return F.struct(F.col(landed_at) if isinstance(landed_at, str) else landed_at,
                    F.col(file_id) if isinstance(file_id, str) else file_id)


def current_file_ids(files: DataFrame) -> DataFrame:
    """The file id of each path's newest delivery.

    Only ``path``, ``landed_at`` and ``file_id`` are read; the aggregate combines map-side, so a
    path delivered very often costs one partial row per task.
    """
    return (files.groupBy("path")
            .agg(F.max(delivery_order()).alias("cur"))
            .select(F.col("cur.file_id").alias("file_id")))


def superseded_file_ids(files: DataFrame) -> DataFrame:
    """File ids of deliveries that a newer delivery of the same path replaces."""
    return files.select("file_id").join(current_file_ids(files), "file_id", "left_anti")


def current_deliveries(files: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keep, per path, only the delivery with the latest ``landed_at`` (ties: larger ``file_id``).

    The heavy ``content`` column is never shuffled for this choice: the superseded ids are found
    from the three small key columns, and the files are anti-joined against them. That id set is
    broadcast only after counting it below ``broadcast_rows``; otherwise the join shuffles.
    """
    old = superseded_file_ids(files)
    n_old = old.count()
    if n_old == 0:
        return files
    if n_old <= broadcast_rows:
        old = F.broadcast(old)
    return files.join(old, "file_id", "left_anti")


def decode_content(content: Column, charset: str = DEFAULT_CHARSET) -> Column:
    """Bytes to text: Windows-1251 by the JVM-side translation, any other charset by ``decode``."""
    if charset.lower().replace("-", "") in ("windows1251", "cp1251"):
        return decode_windows_1251(content)
    return F.decode(content, charset)


def frame_records(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("path", "server", "file_id"),
                  delimiter: str = RECORD_DELIMITER, charset: str = DEFAULT_CHARSET) -> DataFrame:
    """Split each file's text into session records.

    The bytes are decoded from ``charset`` (by default Windows-1251, 0x98 as U+FFFD). Every
    ``delimiter`` (by default ``SESSION_START``), even in
    mid-line, ends one record and starts the next and is removed; text before the first one is a
    record too. Records holding only characters up to U+0020 are dropped, the others keep their
    text untrimmed. ``session_no`` is the 0-based position among kept records of the file.
    Framing is row-local: no shuffle, and file splits cannot cut a record.
    """
    text = decode_content(F.col(content), charset) if dict(files.dtypes)[content] == "binary" else F.col(content)
    pieces = F.filter(F.split(text, re.escape(delimiter), -1), lambda r: ~is_blank(r))
    # The outer generator keeps the optimizer from duplicating the decode into an inferred filter.
    return (files.select(*keep, F.posexplode_outer(pieces).alias("session_no", "text"))
            .filter(F.col("session_no").isNotNull()))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Parsing is CPU-bound and row-local, so a small input packed into one Parquet row group would
    otherwise run in one task. Large inputs already split into many partitions and are left as
    they are (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_session_logs(spark: SparkSession, path: str, delimiter: str = RECORD_DELIMITER,
                      charset: str = DEFAULT_CHARSET) -> DataFrame:
    """One row per session record of the current deliveries: path, server, file_id, session_no, text."""
    return frame_records(spread_small_input(current_deliveries(read_log_files(spark, path))),
                         delimiter=delimiter, charset=charset)
