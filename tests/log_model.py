"""A plain-Python, line-by-line model of the session-log rules, used only as a test oracle.

It walks each record with a cursor, the way the log format is defined, and shares no code with
the Spark implementation (which matches whole blocks with one regular expression).
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

import pyarrow.parquet as pq

EDGE = "".join(chr(i) for i in range(0x21))
JAVA_WS = re.compile(r"[ \t\n\x0b\f\r]+")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def jsplit(s, limit=0):
    if limit:
        return JAVA_WS.split(s, maxsplit=limit - 1)
    return JAVA_WS.split(s)


def _build(y, mo, d, h, mi, s, wd=None):
    if not (1 <= y <= 9999 and 1 <= mo <= 12 and 1 <= d <= 31 and 0 <= mi <= 59 and 0 <= s <= 59):
        return None
    if not (0 <= h <= 23 or (h == 24 and mi == 0 and s == 0)):
        return None
    d = min(d, calendar.monthrange(y, mo)[1])
    date = dt.date(y, mo, d)
    if wd is not None and DAYS[date.weekday()] != wd:
        return None
    if h == 24:
        return dt.datetime(y, mo, d) + dt.timedelta(days=1)
    return dt.datetime(y, mo, d, h, mi, s)


def strict_time(t):
    m = re.fullmatch(r"(\d\d)\.(\d\d)\.(\d{4})_(\d\d):(\d\d):(\d\d)", t, flags=re.ASCII)
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    return _build(y, mo, d, h, mi, s)


def search_time(t):
    m = re.fullmatch(r"([A-Za-z]{3}),_(\d{1,19})_([A-Za-z]{3})_(\d{4})_(\d\d):(\d\d):(\d\d)_([+-])(\d\d)(\d\d)", t,
                     flags=re.ASCII)
    if m and m.group(1) in DAYS and m.group(3) in MONTHS:
        oh, om = int(m.group(9)), int(m.group(10))
        if om <= 59 and oh * 3600 + om * 60 <= 18 * 3600:
            r = _build(int(m.group(4)), MONTHS.index(m.group(3)) + 1, int(m.group(2)), int(m.group(5)),
                       int(m.group(6)), int(m.group(7)), wd=m.group(1))
            if r is not None:
                return r
    m = re.fullmatch(r"(\d{1,19})\.(\d\d)\.(\d{4})_(\d\d):(\d\d):(\d\d)", t, flags=re.ASCII)
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    return _build(y, mo, d, h, mi, s)


def is_event_like(line):
    return line.startswith(("QS", "CARD", "DOC", "SESSION"))


def parse_session(text):
    """Parse one record; returns a dict with the session's fields, links and error counts."""
    lines = [ln.strip(EDGE) for ln in text.split("\n")]
    lines = [ln for ln in lines if ln]
    err = dict.fromkeys(["session_bad_date", "quick_bad_date", "quick_missing_results", "quick_truncated",
                         "card_bad_date", "card_truncated", "open_bad_date", "open_bad_format"], 0)
    start = strict_time(lines[0]) if lines else None
    if start is None:
        err["session_bad_date"] += 1
    quick, cards, opens, times = [], [], [], []
    times.append(("header", None, lines[0] if lines else "", start))
    i, ev = 0, 0
    n_events = 0
    while i < len(lines):
        line = lines[i]
        if line.startswith("QS"):
            no = ev
            ev += 1
            n_events += 1
            i += 1
            a, b = line.find("{"), line.rfind("}")
            has_next = i < len(lines) and not is_event_like(lines[i])
            if a < 0 or b < 0 or b < a:
                err["quick_truncated"] += 1
                if has_next:
                    i += 1
                continue
            raw = line[2:a].strip(EDGE)
            ts = search_time(raw) if raw else None
            if raw and ts is None:
                err["quick_bad_date"] += 1
            times.append(("quick", no, raw, ts))
            if has_next:
                toks = jsplit(lines[i])
                i += 1
                sid, res = toks[0], toks[1:]
            else:
                err["quick_missing_results"] += 1
                sid, res = "NO_ID", []
            quick.append(dict(event_no=no, ts=ts, search_id=sid, query=line[a + 1:b], results=res))
        elif line.startswith("CARD_SEARCH_START"):
            no = ev
            ev += 1
            n_events += 1
            parts = jsplit(line)
            raw = parts[1] if len(parts) > 1 else ""
            ts = search_time(raw) if raw else None
            if raw and ts is None:
                err["card_bad_date"] += 1
            times.append(("card", no, raw, ts))
            i += 1
            params, sid, res, term = {}, "NO_ID", [], False
            while i < len(lines):
                ln = lines[i]
                i += 1
                if ln.startswith("CARD_SEARCH_END"):
                    term = True
                    if i < len(lines) and not is_event_like(lines[i]):
                        toks = jsplit(lines[i])
                        i += 1
                        sid, res = toks[0], toks[1:]
                    break
                if ln.startswith("$"):
                    kv = jsplit(ln, 2)
                    if len(kv) == 2:
                        params.setdefault(kv[0], []).append(kv[1])
            cards.append(dict(event_no=no, ts=ts, search_id=sid, params=params, results=res, terminated=term))
        elif line.startswith("DOC_OPEN"):
            no = ev
            ev += 1
            n_events += 1
            i += 1
            toks = jsplit(line)
            if len(toks) >= 4:
                ts = strict_time(toks[1])
                times.append(("open", no, toks[1], ts))
                if ts is None:
                    err["open_bad_date"] += 1
                else:
                    opens.append(dict(event_no=no, ts=ts, ts_imputed=False, search_id=toks[2], doc_id=toks[3]))
            elif len(toks) == 3:
                opens.append(dict(event_no=no, ts=start, ts_imputed=True, search_id=toks[1], doc_id=toks[2]))
            else:
                err["open_bad_format"] += 1
        else:
            i += 1
    for s in quick + cards:
        s["doc_opens"] = [o for o in opens if o["search_id"] == s["search_id"]]
    return dict(lines=lines, start_ts=start, quick=quick, cards=cards, opens=opens, errors=err,
                n_events=n_events, times=times)


def current_files(path):
    t = pq.read_table(path).to_pylist()
    best = {}
    for r in t:
        k = r["path"]
        if k not in best or (r["landed_at"], r["file_id"]) > (best[k]["landed_at"], best[k]["file_id"]):
            best[k] = r
    return list(best.values())


def records_of(content: bytes):
    text = content.decode("cp1251", errors="replace")
    return [r for r in text.split("SESSION_START") if r.strip(EDGE)]


def sessions_of(path):
    """All parsed sessions of the current deliveries: list of (path, session_no, server, parsed)."""
    out = []
    for f in current_files(path):
        for no, rec in enumerate(records_of(f["content"])):
            out.append((f["path"], no, f["server"], parse_session(rec)))
    return out
