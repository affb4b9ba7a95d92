"""Completions, unanswered queries and repaired card searches agree with brute force."""

import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sessionlens.operators.parse import build_sessions, parse_records
from sessionlens.plans import analytics, jobs
from sessionlens.scratch import read_version
from tests.log_model import current_files, parse_session, records_of, sessions_of

EVENTS = ("QS", "CARD_SEARCH_START", "DOC_OPEN", "SESSION_END")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _normal(text):
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


def _completed(counts):
    by_start = defaultdict(list)
    for query, n in counts.items():
        for end in range(1, len(query) + 1):
            if n > 1:
                by_start[query[:end]].append((-n, query))
    return sorted((start, rank, query, -n) for start, found in by_start.items() for rank, (n, query) in enumerate(sorted(found)[:10], 1))


def test_completions_of_the_logs(spark, tables, scratch):
    model = sessions_of(os.path.join(tables, "log_files.parquet"))
    counts = Counter(q for *_, m in model for q in {_normal(s["query"]) for s in m["quick"]} if q)
    first = sorted(map(tuple, jobs.query_completions(spark, tables, scratch).collect()))
    assert first == _completed(counts)
    jobs.query_completions(spark, tables, scratch)
    assert sorted(map(tuple, read_version(spark, f"{scratch}/completions").collect())) == first


def _words(text):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in _normal(text))
    return frozenset(kept.split())


def test_unanswered_queries(spark, tables):
    model = sessions_of(os.path.join(tables, "log_files.parquet"))
    empty = Counter(_normal(q["query"]) for *_, m in model for q in m["quick"] if not q["results"] and q["search_id"] != "NO_ID")
    titles = [_words(c["title"]) for c in pq.read_table(os.path.join(tables, "doc_catalog.parquet")).to_pylist() if c["title"] is not None]
    want = sorted((q, n, sum(_words(q) <= t for t in titles)) for q, n in empty.items() if _words(q))
    assert want and sorted(map(tuple, analytics.unanswered_queries(spark, tables).collect())) == want


def _repaired(lines):
    """The lines with an end for each card search that lost its own, and whether there was one."""
    out, at, lost = [], 0, False
    while at < len(lines):
        out.append(lines[at])
        at += 1
        if out[-1].startswith("CARD_SEARCH_START"):
            inside = []
            while at < len(lines) and not lines[at].startswith((*EVENTS, "CARD_SEARCH_END")):
                inside.append(lines[at])
                at += 1
            out += [line for line in inside if line.startswith("$")]
            if at == len(lines) or not lines[at].startswith("CARD_SEARCH_END"):
                lost = True
                out += ["CARD_SEARCH_END", *[line for line in inside if not line.startswith(("$", "CARD", "DOC", "SESSION"))][:1]]
    return out, lost


def _counts(text):
    before = parse_session(text)
    lines, lost = _repaired(before["lines"])
    m = parse_session("\n".join(lines))
    links = lambda kind: sum(len(s["doc_opens"]) for s in m[kind])
    return lost, (m["n_events"] - before["n_events"], len(m["quick"]), len(m["cards"]), len(m["opens"]), links("quick"), links("cards"))


def test_repaired_cards_of_the_logs(spark, tables, scratch):
    want, n = [], 0
    for file in current_files(os.path.join(tables, "log_files.parquet")):
        for number, text in enumerate(records_of(file["content"])):
            n += 1
            lost, counts = _counts(text)
            if lost:
                want.append((file["path"], number, *counts))
    assert sorted(map(tuple, jobs.repair_unended_cards(spark, tables, scratch).collect())) == sorted(want)
    assert read_version(spark, f"{scratch}/sessions").count() == n


def test_repaired_cards_in_any_order_of_lines(spark):
    """Sessions made up of random lines, most of them out of place."""
    rnd = random.Random(2)
    lines = ["CARD_SEARCH_START 01.02.2020_10:00:00", "CARD_SEARCH_START", "CARD_SEARCH_END ", "CARD", "$0 a", "$1", "7 A_1 A_2", "8 B_1", "DOC_OPEN 7 A_1",
             "DOC_OPEN 8 B_1", "DOC", "QS 01.02.2020_10:00:00 {a}", "QS", "SESSION_END 1", "SESSION"]
    texts = ["\n".join(rnd.choices(lines, k=rnd.randint(1, 14))) for _ in range(800)] + ["CARD_SEARCH_START\n" + "$0 a\n" * 50_000]
    records = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in build_sessions(parse_records(records, repair_cards=True), keep=("id",)).collect():
        lost, want = _counts(texts[row.id])
        links = lambda searches: sum(len(s.doc_opens) for s in searches)
        assert lost == any(not c.terminated for c in row.card_searches), re.sub("\n", "|", texts[row.id][:500])
        assert want[1:] == (len(row.quick_searches), len(row.card_searches), len(row.doc_opens), links(row.quick_searches), links(row.card_searches))
