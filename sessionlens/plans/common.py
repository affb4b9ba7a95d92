"""Shared plumbing of the jobs: where tables live, the parsed-session pipeline, output folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.parse import build_sessions, parse_records
from ..sources.log_files import read_session_logs


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session records of the current log-file deliveries with all parsed arrays."""
    return parse_records(read_session_logs(spark, table_path(tables_dir, "log_files")))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested sessions of the current deliveries (computed on demand, not stored)."""
    return build_sessions(parsed_records(spark, tables_dir))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and progress: ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir (a folder every executor can reach) or pass an output folder")
    return root


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "sessionlens", f"{job}-{uuid.uuid4().hex}")
