"""Hourly counts of timed document opens per server from the line feed read as a stream.

Line-level, without session context: a feed line counts when, trimmed, it starts with
``DOC_OPEN``, has at least four whitespace tokens, its second token is a valid
``dd.MM.yyyy_HH:mm:ss`` time and it was received at most two hours after it was logged. Copies of
a line (equal ``feed_offset``) count once.

Each micro-batch stores the lines that count, as three narrow columns, in a folder of its own; readers
count the distinct ones. So the result depends neither on the order in which files arrive nor on how long
after each other the copies of a line do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import java_trim, whitespace_tokens
from ..functions.timestamps import parse_padded_time
from ..sources.log_feed import LOG_FEED_SCHEMA
from ..sources.streams import read_table_stream
from .versions import VersionedTable

MAX_DELAY = "2 hours"
WINDOW = "1 hour"

# The same result in SQL over the raw feed, as an independent check (DuckDB dialect). A time is
# dd.MM.yyyy_HH:mm:ss; a day past the month's end (up to 31) is clamped to it and 24:00:00 is
# midnight of the next day.
HOURLY_OPENS_SQL = r"""
WITH first_copy AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset ORDER BY received_at) AS copy_no
                 FROM log_feed) WHERE copy_no = 1),
lines AS (
  SELECT server, logged_at, received_at,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM first_copy),
tokens AS (
  SELECT *, regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') AS toks FROM lines),
fields AS (
  SELECT server, logged_at, received_at,
         TRY_CAST(substr(toks[2], 1, 2) AS INT) AS d, TRY_CAST(substr(toks[2], 4, 2) AS INT) AS mo,
         TRY_CAST(substr(toks[2], 7, 4) AS INT) AS y, TRY_CAST(substr(toks[2], 12, 2) AS INT) AS h,
         TRY_CAST(substr(toks[2], 15, 2) AS INT) AS mi, TRY_CAST(substr(toks[2], 18, 2) AS INT) AS sec
  FROM tokens
  WHERE s LIKE 'DOC_OPEN%' AND len(toks) >= 4
    AND regexp_full_match(toks[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{4}_[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND received_at <= logged_at + INTERVAL 2 HOUR),
valid AS (
  SELECT server,
         make_timestamp(y, mo, least(d, day(last_day(make_date(y, mo, 1)))), 0, 0, 0)
           + to_hours(h) + to_minutes(mi) + to_seconds(sec) AS ts
  FROM fields
  WHERE y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
    AND mi BETWEEN 0 AND 59 AND sec BETWEEN 0 AND 59
    AND (h BETWEEN 0 AND 23 OR (h = 24 AND mi = 0 AND sec = 0)))
SELECT server, date_trunc('hour', ts) AS window_start, count(*) AS n
FROM valid GROUP BY 1, 2
"""


def timed_open_lines(feed: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Feed rows that are timed document opens received in time, with their time ``ts``."""
    line = java_trim(F.col("line"))
    tokens = whitespace_tokens(line)
    return (feed.select("feed_offset", "server", "logged_at", "received_at",
                        line.alias("line"), F.size(tokens).alias("n_tokens"),
                        parse_padded_time(F.get(tokens, 1)).alias("ts"))
            .filter(F.col("line").startswith("DOC_OPEN") & (F.col("n_tokens") >= 4) & F.col("ts").isNotNull()
                    & (F.col("received_at") <= F.col("logged_at") + F.expr(f"INTERVAL {max_delay}"))))


def hourly_counts(opens: DataFrame) -> DataFrame:
    """Distinct lines per server and window."""
    return (opens.select("feed_offset", "server", "window_start").distinct()
            .groupBy("server", "window_start").agg(F.count("*").cast("bigint").alias("n")))


def run_hourly_opens(spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all available feed files and return the current hourly table."""
    opens = VersionedTable(spark, f"{root}/opens", T.StructType([
        T.StructField("feed_offset", T.LongType()), T.StructField("server", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType())]))
    stream = (timed_open_lines(read_table_stream(spark, feed_path, LOG_FEED_SCHEMA, max_files_per_trigger))
              .select("feed_offset", "server", F.window("ts", WINDOW)["start"].alias("window_start")))
    query = (stream.writeStream.foreachBatch(opens.add)
             .option("checkpointLocation", os.path.join(root, "_stream"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return hourly_counts(opens.read(opens.versions()))
