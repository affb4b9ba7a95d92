"""Reports and analytics agree with brute force over the line-by-line parser model."""

import os
from collections import Counter

import pytest

from sessionlens.plans import analytics, core
from tests.log_model import sessions_of

TARGET = ("ACC_45616", "АСС_45616")  # Latin, then Cyrillic look-alike letters


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, data_dir):
    tables = os.path.join(data_dir, request.param)
    return tables, sessions_of(os.path.join(tables, "log_files.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _day(ts):
    return ts.date() if ts is not None else None


def test_session_count_and_errors(spark, case):
    tables, model = case
    assert core.session_count(spark, tables).first()[0] == len(model)
    totals = Counter()
    for *_, m in model:
        totals.update(m["errors"])
    got = dict(map(tuple, core.parse_error_report(spark, tables).collect()))
    assert got == {**{k: totals[k] for k in model[0][3]["errors"]}, "total": sum(totals.values())}


def test_daily_quick_opens_ordered(spark, case):
    tables, model = case
    want = Counter((_day(o["ts"]), o["doc_id"]) for *_, m in model for q in m["quick"] for o in q["doc_opens"])
    got = core.daily_opens_report(spark, tables).collect()
    assert sorted(((r.day, r.doc_id, r.n) for r in got), key=repr) == sorted(
        ((d, doc, n) for (d, doc), n in want.items()), key=repr)
    keys = [(r.day is not None, r.day, r.doc_id) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def test_daily_card_opens(spark, case):
    tables, model = case
    want = Counter((_day(o["ts"]), o["doc_id"]) for *_, m in model for c in m["cards"] for o in c["doc_opens"])
    assert _rows(analytics.daily_card_opens(spark, tables)) == sorted(
        ((d, doc, n) for (d, doc), n in want.items()), key=repr)


def test_card_mention_counts(spark, case):
    tables, model = case
    want = Counter()
    for *_, m in model:
        for c in m["cards"]:
            for field in ("$0", "$134"):
                for variant, spelling in zip(("latin", "cyrillic"), TARGET):
                    if any(spelling in v for v in c["params"].get(field, [])):
                        want[(field, variant)] += 1
    assert _rows(core.card_mention_counts(spark, tables)) == sorted(
        ((f, v, n) for (f, v), n in want.items()), key=repr)
    assert core.card_mention_total(spark, tables).first()[0] == sum(want.values())


def test_search_click_through(spark, case):
    tables, model = case
    acc = {}
    for *_, m in model:
        for kind, searches in (("quick", m["quick"]), ("card", m["cards"])):
            for s in searches:
                a = acc.setdefault((_day(s["ts"]), kind), [0, 0, 0])
                a[0] += 1
                a[1] += bool(s["doc_opens"])
                a[2] += not s["results"]
    got = {(r.day, r.kind): (r.n_searches, r.n_opened, r.n_empty, r.ctr)
           for r in analytics.search_click_through(spark, tables).collect()}
    assert got == {k: (a, b, c, pytest.approx(b / a)) for k, (a, b, c) in acc.items()}


def test_repeat_and_orphan_opens(spark, case):
    tables, model = case
    repeats, orphans = [], []
    for path, no, _, m in model:
        by_doc = {}
        for o in m["opens"]:
            by_doc.setdefault(o["doc_id"], []).append(o)
        repeats += [(path, no, d, len(os_), len({o["search_id"] for o in os_}))
                    for d, os_ in by_doc.items() if len(os_) >= 2]
        ids = {s["search_id"] for s in m["quick"] + m["cards"]}
        orphans += [(path, no, o["event_no"], o["ts"], o["ts_imputed"], o["search_id"], o["doc_id"])
                    for o in m["opens"] if o["search_id"] not in ids]
    assert _rows(analytics.repeat_opens(spark, tables)) == sorted(repeats, key=repr)
    assert _rows(analytics.orphan_opens(spark, tables)) == sorted(orphans, key=repr)


def test_open_result_rank(spark, case):
    tables, model = case
    want = Counter()
    for *_, m in model:
        for kind, searches in (("quick", m["quick"]), ("card", m["cards"])):
            for s in searches:
                for o in s["doc_opens"]:
                    rank = s["results"].index(o["doc_id"]) if o["doc_id"] in s["results"] else None
                    want[(kind, rank)] += 1
    assert _rows(analytics.open_result_rank(spark, tables)) == sorted(
        ((k, r, n) for (k, r), n in want.items()), key=repr)
