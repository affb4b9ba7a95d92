"""Jobs over the current log files: parsing tables, links and the batch reports.

Each function takes a Spark session and the folder holding the input tables and returns a
DataFrame; nothing is collected. Parsing is narrow (one row per file, then per session); only the
choice of current deliveries and the final aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports, tables
from ..sources.log_files import read_session_logs as _read_records
from .common import parsed_records, sessions, table_path


def read_session_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session records of the current deliveries: path, session_no, text."""
    return _read_records(spark, table_path(tables_dir, "log_files")).select("path", "session_no", "text")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.log_lines(parsed_records(spark, tables_dir))


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.log_events(parsed_records(spark, tables_dir))


def session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.session_starts(parsed_records(spark, tables_dir))


def quick_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.quick_searches(sessions(spark, tables_dir))


def card_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.card_searches(sessions(spark, tables_dir))


def card_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.card_params(sessions(spark, tables_dir))


def search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.search_results(sessions(spark, tables_dir))


def doc_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.doc_opens(sessions(spark, tables_dir))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.normalize_timestamps(parsed_records(spark, tables_dir))


def impute_open_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.impute_open_times(sessions(spark, tables_dir))


def link_quick_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.link_quick_opens(sessions(spark, tables_dir))


def link_card_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.link_card_opens(sessions(spark, tables_dir))


def card_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_mentions(sessions(spark, tables_dir)).drop("ts")


def card_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_mention_counts(reports.card_mentions(sessions(spark, tables_dir)))


def card_mention_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_mention_total(card_mention_counts(spark, tables_dir))


def daily_quick_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_quick_opens(sessions(spark, tables_dir))


def daily_opens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_opens_report(daily_quick_opens(spark, tables_dir))


def session_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_count(sessions(spark, tables_dir).select("path"))


def parse_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.parse_error_report(sessions(spark, tables_dir))
