"""Reports on wording, showings, lines, gaps and deliveries agree with brute force over the line-by-line parser model."""

import os
import unicodedata
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sessionlens.plans import analytics, archive
from tests.log_model import EDGE, current_files, is_event_like, jsplit, parse_session, records_of, sessions_of


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, data_dir):
    tables = os.path.join(data_dir, request.param)
    return tables, sessions_of(os.path.join(tables, "log_files.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _normal(query):
    return " ".join(unicodedata.normalize("NFKC", query).lower().split())


def one_slip_apart(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def best_suggestions(counts):
    words = {q: n for q, n in counts.items() if not any(c in "0123456789" for c in q)}
    found = []
    for query, n in words.items():
        near = [(-m, other) for other, m in words.items() if m > n and one_slip_apart(query, other)]
        if near:
            found.append((query, n, min(near)[1], -min(near)[0]))
    return sorted(found, key=repr)


def test_spelling_suggestions_of_the_logs(spark, case):
    tables, model = case
    counts = Counter(_normal(q["query"]) for *_, m in model for q in m["quick"])
    del counts[""]
    assert _rows(analytics.query_spelling_suggestions(spark, tables)) == best_suggestions(counts)


def test_reformulations(spark, case):
    tables, model = case
    want = defaultdict(lambda: [0, 0])
    for *_, m in model:
        asked = [(_normal(q["query"]), bool(q["doc_opens"])) for q in m["quick"] if _normal(q["query"])]
        for (query, opened), (other, other_opened) in zip(asked, asked[1:]):
            if query != other and not opened:
                want[query, other][0] += 1
                want[query, other][1] += other_opened
    assert _rows(analytics.query_reformulations(spark, tables)) == sorted(((*k, *v) for k, v in want.items()), key=repr)


def test_opens_over_expected(spark, case):
    tables, model = case
    shown = [(kind, s["results"].index(d), d, any(o["doc_id"] == d for o in s["doc_opens"]))
             for *_, m in model for kind in ("quick", "cards") for s in m[kind] for d in set(s["results"])]
    places, opened = Counter(s[:2] for s in shown), Counter(s[:2] for s in shown if s[3])
    want = defaultdict(lambda: [0, 0, 0.0])
    for kind, position, doc, was_opened in shown:
        want[doc][0] += 1
        want[doc][1] += was_opened
        want[doc][2] += opened[kind, position] / places[kind, position]
    got = {r.doc_id: (r.n_shown, r.n_opened, r.expected, r.ratio) for r in analytics.doc_opens_over_expected(spark, tables).collect()}
    assert got == {doc: (n, k, pytest.approx(e), pytest.approx(k / e) if e else None) for doc, (n, k, e) in want.items()}


def roles_of(lines):
    """The role of each line, by walking through them with the rules of the log format."""
    roles, i = [], 0
    while i < len(lines):
        line, i = lines[i], i + 1
        if line.startswith("CARD_SEARCH_START"):
            roles.append("card")
            while i < len(lines) and not lines[i].startswith("CARD_SEARCH_END"):
                inside, i = lines[i], i + 1
                roles.append("param" if inside.startswith("$") and len(jsplit(inside, 2)) == 2 else
                             "swallowed" if inside.startswith(("QS", "CARD_SEARCH_START", "DOC_OPEN")) else
                             "session_end" if inside.startswith("SESSION_END") else "ignored")
            if i == len(lines):
                break
            roles.append("card_end")
            i += 1
        elif line.startswith("QS"):
            roles.append("quick")
        else:
            roles.append("open" if line.startswith("DOC_OPEN") else "header" if i == 1 else "session_end" if line.startswith("SESSION_END") else "ignored")
            continue
        if i < len(lines) and not is_event_like(lines[i]):
            roles.append("results")
            i += 1
    return roles


def test_every_line_has_one_role(spark, case):
    tables, model = case
    lines, sessions = Counter(), Counter()
    for _, _, server, m in model:
        found = Counter(roles_of(m["lines"]))
        assert found.total() == len(m["lines"])
        lines.update({(server, role): n for role, n in found.items()})
        sessions.update((server, role) for role in found)
    assert _rows(analytics.log_line_accounting(spark, tables)) == sorted(((*k, n, sessions[k]) for k, n in lines.items()), key=repr)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_session_gaps(spark, case, zone):
    tables, model = case
    gaps, sessions = Counter(), Counter()
    for _, _, server, m in model:
        times = sorted(e["ts"] for e in m["quick"] + m["cards"] + [o for o in m["opens"] if not o["ts_imputed"]] if e["ts"])
        found = Counter(int((b - a).total_seconds() // 60) for a, b in zip(times, times[1:]))
        gaps.update({(server, gap): n for gap, n in found.items()})
        sessions.update((server, gap) for gap in found)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _rows(analytics.session_gaps(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sorted(((*k, n, sessions[k]) for k, n in gaps.items()), key=repr)


def test_daily_opens_at_the_end_of_every_date(spark, case):
    tables, _ = case
    files = sorted(pq.read_table(os.path.join(tables, "log_files.parquet")).to_pylist(), key=lambda f: (f["landed_at"], f["file_id"]))
    dates = sorted({f["landed_at"].date() for f in files})
    current, before, want, at = {}, Counter(), [], 0
    for date in dates:
        while at < len(files) and files[at]["landed_at"].date() == date:
            found = [parse_session(record) for record in records_of(files[at]["content"])]
            current[files[at]["path"]] = Counter(o["ts"] and o["ts"].date() for m in found for q in m["quick"] for o in q["doc_opens"])
            at += 1
        now = Counter()
        for counts in current.values():
            now.update(counts)
        want += [(day, date, now[day]) for day in now.keys() | before.keys() if now[day] != before[day]]
        before = now
    got = _rows(analytics.daily_opens_completeness(spark, tables))
    assert got == sorted(((*row, before[row[0]]) for row in want), key=repr)


def test_feed_files(spark, case):
    tables, _ = case
    first = {}
    for r in pq.read_table(os.path.join(tables, "log_feed.parquet")).to_pylist():
        if r["feed_offset"] not in first or r["received_at"] < first[r["feed_offset"]]["received_at"]:
            first[r["feed_offset"]] = r
    numbers, ended = defaultdict(set), set()
    for r in first.values():
        if r["line_no"] >= 0:
            numbers[r["file_name"]].add(r["line_no"])
            if r["line"].lstrip(EDGE).startswith("SESSION_END"):
                ended.add(r["file_name"])
    assert _rows(analytics.feed_file_completeness(spark, tables)) == sorted(
        ((name, len(found), max(found), max(found) + 1 - len(found), name in ended) for name, found in numbers.items()), key=repr)


def test_archive_holds_every_session_once(spark, case, scratch):
    tables, model = case
    contents = archive.compact_log_archive(spark, tables, scratch)
    want, paths = defaultdict(lambda: [0, 0]), defaultdict(set)
    files = current_files(os.path.join(tables, "log_files.parquet"))
    texts = {(f["path"], no): record for f in files for no, record in enumerate(records_of(f["content"]))}
    for path, no, server, m in model:
        month = m["start_ts"] and m["start_ts"].date().replace(day=1)
        paths[server, month].add(path)
        want[server, month][0] += 1
        want[server, month][1] += len(texts[path, no].encode())
    assert _rows(contents) == sorted(((*k, len(paths[k]), *v) for k, v in want.items()), key=repr)
    read = archive.read_archive(spark, scratch)
    assert {(r.path, r.session_no): r.text for r in read.collect()} == texts
    assert _rows(archive.compact_log_archive(spark, tables, scratch)) == _rows(contents)
    assert archive.read_archive(spark, scratch).count() == len(model)
    for changed in (read.filter("session_no > 0"), read.union(read.limit(1)), read.withColumn("path", read.path.substr(2, 99))):
        with pytest.raises(ValueError, match="lost, repeated or changed"):
            archive.check_same_records(read, changed)


def test_hourly_activity(spark, case):
    tables, model = case
    want = [(hour, *(sum(e["ts"] is not None and e["ts"].hour == hour for *_, m in model for e in m[kind]) for kind in ("quick", "cards", "opens")))
            for hour in range(24)]
    assert sorted(map(tuple, analytics.hourly_activity(spark, tables).collect())) == want


def test_both_search_kinds_are_parsed_in_one_scan(spark, case):
    tables, _ = case
    for query in (analytics.search_click_through, analytics.open_result_rank, analytics.result_list_stats, analytics.hourly_activity):
        plan = query(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("posexplode") == 1, query.__name__
