"""Jobs that analyse searches and opens of the current log files, and the feed's lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import audit, reports, serving, showings, tables, wording
from ..operators.parse import build_sessions, parse_records
from ..scratch import Scratch
from ..sources.log_files import current_deliveries, frame_records, read_log_files, read_session_logs, spread_small_input
from ..sources.log_feed import read_log_feed
from .common import parsed_records, sessions, table_path


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "doc_catalog"))


def daily_card_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_card_opens(sessions(spark, tables_dir))


def daily_opens_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_opens_by_kind(sessions(spark, tables_dir))


def orphan_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orphan_opens(sessions(spark, tables_dir))


def open_result_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.open_result_rank(sessions(spark, tables_dir))


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.search_click_through(sessions(spark, tables_dir))


def result_list_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.result_list_stats(sessions(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_activity(sessions(spark, tables_dir))


def top_quick_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_quick_queries(sessions(spark, tables_dir))


def top_opened_docs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_opened_docs_daily(sessions(spark, tables_dir))


def doc_open_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.doc_open_totals(sessions(spark, tables_dir))


def query_doc_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.query_doc_pairs(sessions(spark, tables_dir))


def search_to_open_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.search_to_open_latency(sessions(spark, tables_dir))


def approx_open_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_open_latency_quantiles(sessions(spark, tables_dir))


def approx_distinct_docs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_docs_daily(sessions(spark, tables_dir))


def approx_top_opened_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_opened_docs(sessions(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.session_summary(parsed_records(spark, tables_dir))


def sessions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sessions_per_day(sessions(spark, tables_dir))


def server_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_deliveries(read_log_files(spark, table_path(tables_dir, "log_files")))
    return A.server_quality(current.select("server"), sessions(spark, tables_dir))


def repeat_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_opens(sessions(spark, tables_dir))


def opens_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.opens_by_collection(sessions(spark, tables_dir), _catalog(spark, tables_dir))


def unknown_doc_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unknown_doc_opens(sessions(spark, tables_dir), _catalog(spark, tables_dir))


def never_opened_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.never_opened_docs(sessions(spark, tables_dir), _catalog(spark, tables_dir))


def card_field_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_field_usage(tables.card_params(sessions(spark, tables_dir)))


def card_param_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_param_top_values(tables.card_params(sessions(spark, tables_dir)))


def lookalike_doc_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lookalike_doc_requests(tables.card_params(sessions(spark, tables_dir)), _catalog(spark, tables_dir))


def card_mentions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_mentions_monthly(reports.card_mentions(sessions(spark, tables_dir)))


def card_request_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_request_hits(sessions(spark, tables_dir))


def identical_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.identical_sessions(read_session_logs(spark, table_path(tables_dir, "log_files")))


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery, current or not, with the latest session start it holds."""
    records = frame_records(read_log_files(spark, table_path(tables_dir, "log_files")),
                            keep=("file_id", "server", "landed_at", "path"))
    starts = parse_records(records).select("file_id", "server", "landed_at", "start_ts")
    per_file = starts.groupBy("file_id", "server", "landed_at").agg(F.max("start_ts").alias("max_start"))
    return A.landing_lag(per_file.filter(F.col("max_start").isNotNull()))


# The same results in SQL over the raw tables, as an independent check (DuckDB dialect).
FEED_LATE_LINES_SQL = """
WITH first_copy AS (
  SELECT feed_offset, min(received_at) AS received_at, count(*) AS copies,
         arg_min(server, received_at) AS server, arg_min(logged_at, received_at) AS logged_at
  FROM log_feed GROUP BY feed_offset)
SELECT server, CAST(logged_at AS DATE) AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE received_at > logged_at + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE copies > 1) AS n_repeated,
       max((epoch_us(received_at) - epoch_us(logged_at)) // 1000000) AS max_lag_s
FROM first_copy GROUP BY 1, 2
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT path, count(*) AS n_deliveries, count(DISTINCT content) AS n_contents,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       first(file_id ORDER BY landed_at DESC, file_id DESC) AS current_file_id
FROM log_files GROUP BY path HAVING count(*) >= 2
"""


def feed_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.feed_late_lines(read_log_feed(spark, table_path(tables_dir, "log_feed")))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_deliveries(read_log_files(spark, table_path(tables_dir, "log_files")))


def unanswered_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick searches that found nothing, and whether the catalogue has documents with their words."""
    return wording.unanswered_queries(sessions(spark, tables_dir), _catalog(spark, tables_dir))


def query_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each quick-search query the more frequent query that is one typing slip away."""
    counts = Scratch(spark, "query-counts").keep(wording.query_counts(sessions(spark, tables_dir)))
    return wording.spelling_suggestions(counts)


def query_reformulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How users reword a quick search that led to no open, and how often the new wording led to one."""
    return wording.reformulations(sessions(spark, tables_dir))


def doc_opens_over_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens of each document in result lists, compared with what its positions usually get."""
    return showings.opens_over_expected(Scratch(spark, "showings").keep(showings.showing_counts(sessions(spark, tables_dir))))


def log_line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The role that parsing gave to every log line, counted per server."""
    return audit.line_roles(parsed_records(spark, tables_dir))


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes between successive events within sessions, per server."""
    return audit.session_gaps(sessions(spark, tables_dir))


def daily_opens_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's count of quick-search opens grew or was revised as log files landed."""
    files = read_log_files(spark, table_path(tables_dir, "log_files"))
    delivered = build_sessions(parse_records(frame_records(spread_small_input(files))))
    return audit.daily_opens_completeness(delivered, audit.delivery_periods(files))


def feed_file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which log files of the live feed lack lines or their session end."""
    return audit.feed_file_completeness(read_log_feed(spark, table_path(tables_dir, "log_feed")))


def query_doc_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document answers each quick-search query, as labels for ranking."""
    return showings.query_doc_relevance(sessions(spark, tables_dir))


def repealed_doc_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents no longer in force that searches still show or users still open."""
    return showings.repealed_doc_exposure(sessions(spark, tables_dir), _catalog(spark, tables_dir))


def concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at the same time, per server and day."""
    return serving.concurrent_sessions(A.session_summary(parsed_records(spark, tables_dir), keep=("server",)))


def card_search_terminations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of card searches that the logs leave without an end, per server and day."""
    return serving.card_search_terminations(parsed_records(spark, tables_dir))


def server_result_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each server's results agree with those of other servers, to find a stale or faulty index."""
    return serving.server_result_agreement(Scratch(spark, "result-lists").keep(serving.result_lists(sessions(spark, tables_dir))))
