"""Reports on search servers and on what result lists show agree with brute force over the line-by-line parser model."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sessionlens.operators import serving
from sessionlens.plans import analytics
from tests.log_model import jsplit, sessions_of, strict_time


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, data_dir):
    tables = os.path.join(data_dir, request.param)
    return tables, sessions_of(os.path.join(tables, "log_files.parquet"))


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def _normal(query):
    return " ".join(unicodedata.normalize("NFKC", query).lower().split())


def _answered(model):
    return [(server, _normal(q["query"]), list(dict.fromkeys(q["results"])), {o["doc_id"] for o in q["doc_opens"]})
            for _, _, server, m in model for q in m["quick"] if q["results"] and _normal(q["query"])]


def test_relevance_of_documents(spark, case):
    tables, model = case
    want = defaultdict(lambda: [0, 0, 0])
    for _, query, docs, opened in _answered(model):
        hits = [i for i, d in enumerate(docs) if d in opened]
        for i, doc in enumerate(docs[:hits[-1] + 1] if hits else docs):
            counts = want[query, doc]
            counts[0] += 1
            counts[1] += doc in opened
            counts[2] += bool(hits) and i == hits[-1]
    assert _rows(analytics.query_doc_relevance(spark, tables)) == sorted(((*k, *v, round(v[2] / v[0], 9)) for k, v in want.items()), key=repr)


def test_repealed_documents(spark, case):
    tables, model = case
    shown = Counter(d for *_, m in model for s in m["quick"] + m["cards"] for d in set(s["results"]))
    opened = Counter(o["doc_id"] for *_, m in model for o in m["opens"])
    catalog = pq.read_table(os.path.join(tables, "doc_catalog.parquet")).to_pylist()
    want = [(d, c["title"], shown[d], opened[d]) for c in catalog for d in [c["doc_id"]] if c["in_force"] is False and shown[d] + opened[d]]
    assert _rows(analytics.repealed_doc_exposure(spark, tables)) == sorted(want, key=repr)


def busiest(sessions):
    """For each server and day the most sessions open at a start, by comparing every start with every session."""
    peaks = {}
    for server, start, _ in sessions:
        n = sum(s == server and a <= start <= b for s, a, b in sessions)
        key, found = (server, start.date()), (-n, start)
        peaks[key] = min(peaks.get(key, found), found)
    return sorted(((*k, -n, at) for k, (n, at) in peaks.items()), key=repr)


def test_concurrent_sessions_of_the_logs(spark, case):
    tables, model = case
    sessions = []
    for _, _, server, m in model:
        ends = [strict_time(t[1]) for t in map(jsplit, m["lines"]) if t[0].startswith("SESSION_END") and len(t) > 1]
        times = [e["ts"] for e in m["quick"] + m["cards"] + m["opens"]]
        if m["start_ts"]:
            sessions.append((server, m["start_ts"], max(t for t in [m["start_ts"], *[e for e in ends if e][-1:], *times] if t)))
    assert _rows(analytics.concurrent_sessions(spark, tables)) == busiest(sessions)


def test_concurrent_sessions_across_days(spark):
    hour = lambda h: h if h is None else dt.datetime(2020, 5, 1) + dt.timedelta(hours=h)
    rows = [("a", 1, 60, None), ("a", 2, 3, 2), ("a", 3, None, None), ("a", 3, 1, None), ("a", 30, 20, 31), ("a", 60, None, 61), ("a", 61, 61, 61),
            ("b", 30, 40, None), ("b", None, 40, 50), ("b", 100, None, 90)]
    table = spark.createDataFrame([(s, *map(hour, times)) for s, *times in rows],
                                  "server string, start_ts timestamp_ntz, end_ts timestamp_ntz, last_event_ts timestamp_ntz")
    sessions = [(s, hour(a), hour(max(a, b or 0, c or 0))) for s, a, b, c in rows if a is not None]
    assert _rows(serving.concurrent_sessions(table)) == busiest(sessions)


def test_card_searches_without_an_end(spark, case):
    tables, model = case
    want = defaultdict(lambda: [0, 0, 0])
    for _, _, server, m in model:
        inside, starts = False, []
        for line in m["lines"]:
            if line.startswith("CARD_SEARCH_START"):
                if inside:
                    starts[-1] += 1
                else:
                    inside = True
                    starts.append(0)
            elif line.startswith("CARD_SEARCH_END"):
                inside = False
        for card, swallowed in zip(m["cards"], starts, strict=True):
            counts = want[server, card["ts"] and card["ts"].date()]
            counts[0] += 1
            counts[1] += not card["terminated"]
            counts[2] += swallowed
    assert _rows(analytics.card_search_terminations(spark, tables)) == sorted(
        ((*k, n, u, round(u / n, 9), swallowed) for k, (n, u, swallowed) in want.items()), key=repr)


def agreement(searches):
    by_query, found = defaultdict(list), defaultdict(list)
    for server, query, docs in searches:
        by_query[query].append((server, set(docs)))
    for answers in by_query.values():
        for server, docs in answers:
            others = [d for s, d in answers if s != server]
            if others:
                found[server].append(len(docs & set().union(*others)) / len(docs))
    return sorted(((s, len(v), v.count(0), round(sum(v) / len(v), 9)) for s, v in found.items()), key=repr)


def test_agreement_of_servers(spark, case):
    tables, model = case
    assert _rows(analytics.server_result_agreement(spark, tables)) == agreement([s[:3] for s in _answered(model)])


def test_agreement_on_few_documents(spark):
    searches = [(s, q, sorted(d)) for s, q, d in [("a", "x", "123"), ("b", "x", "3"), ("b", "x", "4"), ("b", "x", "4"), ("c", "y", "1"), ("c", "y", "1"),
                                                 ("a", "z", "12"), ("b", "z", "12"), ("c", "z", "19")]]
    lists = [(s, q, list(d), n) for (s, q, d), n in Counter((s, q, tuple(d)) for s, q, d in searches).items()]
    table = spark.createDataFrame(lists, "server string, query string, docs array<string>, n bigint")
    assert _rows(serving.server_result_agreement(table)) == agreement(searches)
