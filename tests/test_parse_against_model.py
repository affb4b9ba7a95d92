"""The Spark parser agrees with the line-by-line model on every session of the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from sessionlens.operators.parse import build_sessions, parse_records
from sessionlens.sources.log_files import read_session_logs
from tests.log_model import sessions_of


def _spark_sessions(spark, path):
    rows = build_sessions(parse_records(read_session_logs(spark, path))).collect()
    return {(r.path, r.session_no): r for r in rows}


def _opens(lst):
    return [(o["event_no"], o["ts"], o["ts_imputed"], o["search_id"], o["doc_id"]) for o in lst]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sessions_match_model(spark, data_dir, sf):
    path = os.path.join(data_dir, sf, "log_files.parquet")
    got = _spark_sessions(spark, path)
    want = sessions_of(path)
    assert len(got) == len(want)
    for p, no, server, m in want:
        r = got[(p, no)]
        assert r.server == server
        assert r.start_ts == m["start_ts"]
        assert r.n_events == m["n_events"]
        assert r.errors.asDict() == m["errors"], (p, no)
        assert _opens([o.asDict() for o in r.doc_opens]) == _opens(m["opens"]), (p, no)
        q = [(x.event_no, x.ts, x.search_id, x.query, list(x.results), _opens([o.asDict() for o in x.doc_opens]))
             for x in r.quick_searches]
        assert q == [(x["event_no"], x["ts"], x["search_id"], x["query"], x["results"], _opens(x["doc_opens"]))
                     for x in m["quick"]], (p, no)
        c = [(x.event_no, x.ts, x.search_id, {k: list(v) for k, v in x.params.items()}, list(x.results),
              x.terminated, _opens([o.asDict() for o in x.doc_opens])) for x in r.card_searches]
        assert c == [(x["event_no"], x["ts"], x["search_id"], x["params"], x["results"], x["terminated"],
                      _opens(x["doc_opens"])) for x in m["cards"]], (p, no)
