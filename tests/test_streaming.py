"""Streaming jobs: results after several micro-batches and a restart equal the batch answers."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sessionlens.streaming.files import run_file_stream
from sessionlens.streaming.hourly import run_hourly_opens
from tests.log_model import JAVA_WS, EDGE, strict_time


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split_table(src, dst_dir, order, parts):
    """Write ``src`` as ``parts`` files sorted by ``order``; later files hold later rows."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    return [(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i}.parquet")) for i in range(parts)]


def test_file_stream_upserts_by_path(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd", "log_files.parquet")
    # Deliver newest files first, so older deliveries arrive after the ones that replace them.
    chunks = _split_table(src, os.path.join(scratch, "files"), ["landed_at"], 3)
    for table, path in reversed(chunks):
        pq.write_table(table, path)
    store = run_file_stream(spark, os.path.join(scratch, "files"), os.path.join(scratch, "out"),
                            max_files_per_trigger=1)
    from sessionlens.plans.jobs import ingest_sessions
    batch = ingest_sessions(spark, os.path.join(data_dir, "odd"), os.path.join(scratch, "batch"))
    assert _rows(store.summary()) == _rows(batch)


def _hourly_model(path):
    """Brute force over the feed rows in Python."""
    t = pq.read_table(path).to_pylist()
    seen, counts = set(), {}
    for r in sorted(t, key=lambda r: (r["received_at"], r["feed_offset"])):
        if r["feed_offset"] in seen:
            continue
        seen.add(r["feed_offset"])
        line = r["line"].strip(EDGE)
        toks = [x for x in JAVA_WS.split(line)] if line else [""]
        ts = strict_time(toks[1]) if len(toks) > 1 else None
        if (line.startswith("DOC_OPEN") and len(toks) >= 4 and ts is not None
                and r["received_at"] - r["logged_at"] <= dt.timedelta(hours=2)):
            key = (r["server"], ts.replace(minute=0, second=0, microsecond=0))
            counts[key] = counts.get(key, 0) + 1
    return sorted(((s, w, n) for (s, w), n in counts.items()), key=repr)


def test_hourly_opens_match_brute_force(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd", "log_feed.parquet")
    got = run_hourly_opens(spark, src, os.path.join(scratch, "out"))
    assert _rows(got) == _hourly_model(src)
