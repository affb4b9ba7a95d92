"""Each flat table holds exactly the rows that the line-by-line parser model gives, nulls included."""

import os

import pytest

from sessionlens.operators import tables
from sessionlens.operators.parse import build_sessions, parse_records
from sessionlens.sources.log_files import read_session_logs
from tests.log_model import sessions_of
from tests.test_log_audits import roles_of


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_dir):
    """Parsed records and nested sessions, computed once, and the model of the same files."""
    path = os.path.join(data_dir, request.param, "log_files.parquet")
    parsed = parse_records(read_session_logs(spark, path)).persist()
    nested = build_sessions(parsed).persist()
    yield parsed, nested, sessions_of(path)
    nested.unpersist()
    parsed.unpersist()


def _same(df, want):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(want, key=repr)


def blocks_of(lines):
    """Kind and lines of each event, from the roles of the lines."""
    roles, blocks, i = roles_of(lines), [], 0
    while i < len(lines):
        start, i = i, i + 1
        if roles[start] == "card":
            while i < len(lines) and roles[i - 1] != "card_end":
                i += 1
        if roles[start] in ("quick", "card") and i < len(lines) and roles[i] == "results":
            i += 1
        if roles[start] in ("quick", "card", "open"):
            blocks.append((roles[start], "\n".join(lines[start:i])))
    return blocks


def test_lines_and_events(case):
    parsed, _, model = case
    _same(tables.log_lines(parsed), [(path, no, i, line) for path, no, _, m in model for i, line in enumerate(m["lines"])])
    _same(tables.log_events(parsed), [(path, no, i, *block) for path, no, _, m in model for i, block in enumerate(blocks_of(m["lines"]))])


def test_time_fields(case):
    parsed, nested, model = case
    status = lambda raw, ts: "missing" if not raw else "ok" if ts else "invalid"
    _same(tables.normalize_timestamps(parsed), [(path, no, event, place, raw, ts, status(raw, ts))
                                                for path, no, _, m in model for place, event, raw, ts in m["times"]])
    _same(tables.impute_open_times(nested), [(path, no, o["event_no"], m["start_ts"], o["ts"], o["ts_imputed"])
                                             for path, no, _, m in model for o in m["opens"]])


def test_card_parameters(case):
    _, nested, model = case
    _same(tables.card_params(nested), [(path, no, c["event_no"], c["search_id"], field, i, value) for path, no, _, m in model
                                       for c in m["cards"] for field, values in c["params"].items() for i, value in enumerate(values)])


def test_results_of_both_kinds(case):
    _, nested, model = case
    _same(tables.search_results(nested), [(path, no, s["event_no"], kind, s["search_id"], i, doc) for path, no, _, m in model
                                          for kind, name in (("quick", "quick"), ("card", "cards")) for s in m[name] for i, doc in enumerate(s["results"])])


@pytest.mark.parametrize("make,kind", [(tables.link_quick_opens, "quick"), (tables.link_card_opens, "cards")])
def test_links_keep_searches_without_opens(case, make, kind):
    _, nested, model = case
    nothing = [{"event_no": None, "ts": None, "doc_id": None}]
    _same(make(nested), [(path, no, s["event_no"], s["search_id"], o["event_no"], o["ts"], o["doc_id"])
                         for path, no, _, m in model for s in m[kind] for o in s["doc_opens"] or nothing])
