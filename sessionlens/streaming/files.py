"""The sessions table kept current from log-file deliveries read as a stream.

Each micro-batch of ``log_files`` rows is merged into a :class:`~sessionlens.plans.store.SessionStore`,
which keeps for every path the sessions of its newest delivery (latest ``landed_at``, then the
larger ``file_id``) whatever order deliveries arrive in, and writes only the batch's own sessions.
The merge is idempotent, so a batch that Spark re-runs after a failure changes nothing,
and the stream's checkpoint makes a restarted query take only files it has not committed.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from ..plans.store import SessionStore
from ..sources.log_files import LOG_FILES_SCHEMA
from ..sources.streams import read_table_stream


def run_file_stream(spark: SparkSession, files_path: str, root: str,
                    max_files_per_trigger: int | None = None) -> SessionStore:
    """Take every available delivery file, merge batch by batch, and return the store."""
    store = SessionStore(spark, root)
    query = (read_table_stream(spark, files_path, LOG_FILES_SCHEMA, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _batch_id: store.merge(batch))
             .option("checkpointLocation", os.path.join(root, "_stream"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store

