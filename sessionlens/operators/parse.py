"""Parse session records into typed, linked, nested session rows.

A session is one row. Lines, event blocks, searches, opens, links and error counts are array
expressions on that row, so parsing needs no shuffle, does not depend on file order, and never
groups rows: every step is a narrow projection that Spark pipelines with the file scan.

Rules, in log order:

* Lines: split on ``\\n``, strip characters up to U+0020 from both ends, drop empty lines.
* Header: the whole of line 0 must be a ``dd.MM.yyyy_HH:mm:ss`` time, else the session has a bad
  header (kept, start time null). Line 0 is still dispatched as an event.
* Dispatch by case-sensitive prefix: ``QS`` quick search, ``CARD_SEARCH_START`` card search,
  ``DOC_OPEN`` document open; any other line is skipped.
* A quick search takes the next line as its results line unless that line starts with ``QS``,
  ``CARD``, ``DOC`` or ``SESSION``. A card search runs to the first line starting with
  ``CARD_SEARCH_END`` (swallowing any events inside) or to the record's end, then takes a results
  line by the same test.
* Opens link to every search of the same session with an equal search id, whatever the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import java_trim, whitespace_tokens
from ..functions.timestamps import let, parse_padded_time, parse_search_time, time_status

NO_ID = "NO_ID"

# One match per event block over the cleaned lines joined by "\n". In UNIX_LINES mode only "\n"
# ends a line. A card runs lazily to the first line starting with CARD_SEARCH_END or to the end of
# the text; searches take one following line as results unless it looks like an event.
EVENT_BLOCK_PATTERN = (
    r"(?dm)^(?:CARD_SEARCH_START(?s:.*?)(?:\nCARD_SEARCH_END.*(?:\n(?!QS|CARD|DOC|SESSION).+)?|\z)"
    r"|QS.*(?:\n(?!QS|CARD|DOC|SESSION).+)?"
    r"|DOC_OPEN.*)"
)

# The same blocks, but a card without an end of its own stops before the next event or the session's end.
_CARD_STOP = r"QS|CARD_SEARCH_START|DOC_OPEN|SESSION_END|CARD_SEARCH_END"
REPAIRED_BLOCK_PATTERN = EVENT_BLOCK_PATTERN.replace(
    r"(?:\nCARD_SEARCH_END.*(?:\n(?!QS|CARD|DOC|SESSION).+)?|\z)",
    rf"(?=\n(?:{_CARD_STOP})|\z)(?:\nCARD_SEARCH_END.*(?:\n(?!QS|CARD|DOC|SESSION).+)?)?")

ERROR_KINDS = [
    "session_bad_date",
    "quick_bad_date",
    "quick_missing_results",
    "quick_truncated",
    "card_bad_date",
    "card_truncated",
    "open_bad_date",
    "open_bad_format",
]


def clean_lines(text: Column) -> Column:
    """Ordered, trimmed, non-empty lines of a record."""
    return F.filter(F.transform(F.split(text, "\n", -1), java_trim), lambda line: line != "")


def event_blocks(lines: Column, pattern: str = EVENT_BLOCK_PATTERN) -> Column:
    """``array<struct<event_no, kind, block>>``: the event blocks of a record, in log order."""
    blocks = F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(pattern), 0)
    return F.transform(blocks, lambda b, i: F.struct(
        i.cast("int").alias("event_no"),
        F.when(b.startswith("QS"), "quick").when(b.startswith("CARD_SEARCH_START"), "card")
        .otherwise("open").alias("kind"),
        b.alias("block")))


def _results_fields(rline: Column) -> tuple[Column, Column]:
    """Search id and ordered results from a results line; NO_ID and empty without one."""
    toks = whitespace_tokens(rline)
    search_id = F.coalesce(F.get(toks, 0), F.lit(NO_ID))
    results = F.coalesce(F.filter(toks, lambda _, i: i > 0), F.array().cast("array<string>"))
    return search_id, results


def _quick_parse(events: Column) -> Column:
    """Every quick block, kept or not: braces, time text, query, results."""
    blocks = F.filter(events, lambda e: e["kind"] == "quick")
    split = F.transform(blocks, lambda e: F.struct(
        e["event_no"].alias("event_no"),
        F.substring_index(e["block"], "\n", 1).alias("line"),
        F.when(F.instr(e["block"], "\n") > 0, F.substring_index(e["block"], "\n", -1)).alias("rline")))
    braces = F.transform(split, lambda q: F.struct(
        q["event_no"].alias("event_no"), q["line"].alias("line"), q["rline"].alias("rline"),
        F.instr(q["line"], "{").alias("open_at"),
        F.when(F.instr(F.reverse(q["line"]), "}") > 0,
               F.length(q["line"]) - F.instr(F.reverse(q["line"]), "}") + 1).otherwise(0).alias("close_at")))

    def fields(q: Column) -> Column:
        kept = (q["open_at"] > 0) & (q["close_at"] > q["open_at"])
        search_id, results = _results_fields(q["rline"])
        return F.struct(
            q["event_no"].alias("event_no"),
            kept.alias("kept"),
            F.when(kept, java_trim(F.substring(q["line"], F.lit(3), q["open_at"] - 3))).alias("ts_raw"),
            F.when(kept, F.substring(q["line"], q["open_at"] + 1, q["close_at"] - q["open_at"] - 1)).alias("query"),
            q["rline"].isNotNull().alias("has_results"),
            search_id.alias("search_id"),
            results.alias("results"),
            q["line"].alias("line"))

    def timed(q: Column) -> Column:
        ts = F.when(q["kept"] & (q["ts_raw"] != ""), parse_search_time(q["ts_raw"]))
        return q.withField("ts", ts)

    with_ts = F.transform(F.transform(braces, fields), timed)
    return F.transform(with_ts, lambda q: q.withField("ts_status", time_status(q["ts_raw"], q["ts"])))


def _card_parse(events: Column, repair: bool = False) -> Column:
    """Every card block: time, parameter multimap, results line, termination.

    With ``repair``, a card without an end takes the first line inside it that can be a results line.
    """
    end = "CARD_SEARCH_END"
    blocks = F.filter(events, lambda e: e["kind"] == "card")
    split = F.transform(blocks, lambda e: F.struct(
        e["event_no"].alias("event_no"), F.split(e["block"], "\n", -1).alias("cl"),
        F.substring_index(e["block"], "\n", 1).alias("line")))

    def shape(c: Column) -> Column:
        n = F.size(c["cl"])
        end_last = (n >= 2) & F.coalesce(F.element_at(c["cl"], -1).startswith(end), F.lit(False))
        end_second = (n >= 3) & F.coalesce(F.get(c["cl"], n - 2).startswith(end), F.lit(False))
        body_end = F.when(end_last, n - 1).when(end_second, n - 2).otherwise(n)
        rline = F.when(end_second, F.element_at(c["cl"], -1))
        if repair:
            inside = F.filter(c["cl"], lambda line, i: (i > 0) & ~line.rlike(r"^(?:\$|CARD|DOC|SESSION)"))
            rline = rline.when(~end_last, F.get(inside, 0))
        return F.struct(
            c["event_no"].alias("event_no"),
            c["line"].alias("line"),
            F.coalesce(F.get(whitespace_tokens(F.get(c["cl"], 0)), 1), F.lit("")).alias("ts_raw"),
            (end_last | end_second).alias("terminated"),
            rline.alias("rline"),
            F.filter(c["cl"], lambda _, i: (i > 0) & (i < body_end)).alias("body"))

    def fields(c: Column) -> Column:
        kvs = F.filter(F.transform(F.filter(c["body"], lambda l: l.startswith("$")),
                                   lambda l: whitespace_tokens(l, 2)),
                       lambda kv: F.size(kv) == 2)
        keys = F.array_distinct(F.transform(kvs, lambda kv: F.get(kv, 0)))
        params = F.map_from_arrays(
            keys, F.transform(keys, lambda k: F.transform(F.filter(kvs, lambda kv: F.get(kv, 0) == k),
                                                          lambda kv: F.get(kv, 1))))
        search_id, results = _results_fields(c["rline"])
        ts = F.when(c["ts_raw"] != "", parse_search_time(c["ts_raw"]))
        return F.struct(
            c["event_no"].alias("event_no"),
            c["ts_raw"].alias("ts_raw"),
            ts.alias("ts"),
            search_id.alias("search_id"),
            params.alias("params"),
            results.alias("results"),
            c["terminated"].alias("terminated"),
            c["line"].alias("line"))

    with_ts = F.transform(F.transform(split, shape), fields)
    return F.transform(with_ts, lambda c: c.withField("ts_status", time_status(c["ts_raw"], c["ts"])))


def _open_parse(events: Column, start_ts: Column) -> Column:
    """Every open block: token count decides the time, search id and document."""
    blocks = F.filter(events, lambda e: e["kind"] == "open")
    toks = F.transform(blocks, lambda e: F.struct(
        e["event_no"].alias("event_no"), e["block"].alias("line"), whitespace_tokens(e["block"]).alias("t")))

    def fields(o: Column) -> Column:
        t = o["t"]
        n = F.size(t)
        return F.struct(
            o["event_no"].alias("event_no"),
            o["line"].alias("line"),
            n.alias("n_tokens"),
            F.when(n >= 4, F.get(t, 1)).alias("ts_raw"),
            F.when(n >= 4, F.get(t, 2)).when(n == 3, F.get(t, 1)).alias("search_id"),
            F.when(n >= 4, F.get(t, 3)).when(n == 3, F.get(t, 2)).alias("doc_id"))

    def timed(o: Column) -> Column:
        own = F.when(o["n_tokens"] >= 4, parse_padded_time(o["ts_raw"]))
        return F.struct(
            o["event_no"].alias("event_no"),
            o["line"].alias("line"),
            o["n_tokens"].alias("n_tokens"),
            o["ts_raw"].alias("ts_raw"),
            own.alias("own_ts"),
            F.when(o["n_tokens"] == 3, start_ts).otherwise(own).alias("ts"),
            (o["n_tokens"] == 3).alias("ts_imputed"),
            (((o["n_tokens"] >= 4) & own.isNotNull()) | (o["n_tokens"] == 3)).alias("kept"),
            o["search_id"].alias("search_id"),
            o["doc_id"].alias("doc_id"))

    return F.transform(F.transform(toks, fields), timed)


def parse_records(records: DataFrame, repair_cards: bool = False) -> DataFrame:
    """Add the parsed arrays to session records (``text`` column), keeping every other column.

    A card search that lost its end line swallows the events after it. With ``repair_cards`` it stops before the next event
    instead, which is then read as usual.

    Added: ``lines``, ``start_ts``, ``bad_header``, ``events`` and the unfiltered ``quick_all``,
    ``card_all`` and ``open_all`` arrays that also hold malformed entries for error reporting.
    """
    df = records.withColumn("lines", clean_lines(F.col("text")))
    df = df.withColumn("header_raw", F.get(F.col("lines"), 0))
    df = df.withColumn("start_ts", parse_padded_time(F.col("header_raw")))
    df = df.withColumn("bad_header", F.col("start_ts").isNull())
    df = df.withColumn("events", event_blocks(F.col("lines"), REPAIRED_BLOCK_PATTERN if repair_cards else EVENT_BLOCK_PATTERN))
    return (df.withColumn("quick_all", _quick_parse(F.col("events")))
              .withColumn("card_all", _card_parse(F.col("events"), repair_cards))
              .withColumn("open_all", let(F.col("start_ts"), lambda st: _open_parse(F.col("events"), st))))


def _count(arr: str, pred) -> Column:
    return F.size(F.filter(F.col(arr), pred)).cast("bigint")


def error_counts() -> Column:
    """Per-session struct of the eight parse-error counters, computed from the parsed arrays."""
    return F.struct(
        F.col("bad_header").cast("bigint").alias("session_bad_date"),
        _count("quick_all", lambda q: q["kept"] & (q["ts_status"] == "invalid")).alias("quick_bad_date"),
        _count("quick_all", lambda q: q["kept"] & ~q["has_results"]).alias("quick_missing_results"),
        _count("quick_all", lambda q: ~q["kept"]).alias("quick_truncated"),
        _count("card_all", lambda c: c["ts_status"] == "invalid").alias("card_bad_date"),
        F.lit(0).cast("bigint").alias("card_truncated"),
        _count("open_all", lambda o: (o["n_tokens"] >= 4) & o["own_ts"].isNull()).alias("open_bad_date"),
        _count("open_all", lambda o: o["n_tokens"] < 3).alias("open_bad_format"),
    )


def _open_struct(o: Column) -> Column:
    return F.struct(o["event_no"].alias("event_no"), o["ts"].alias("ts"), o["ts_imputed"].alias("ts_imputed"),
                    o["search_id"].alias("search_id"), o["doc_id"].alias("doc_id"))


def linked_opens(search_id: Column, opens: Column) -> Column:
    """Opens of the same session whose search id equals ``search_id`` as text (NO_ID included)."""
    return F.filter(opens, lambda o: o["search_id"] == search_id)


def build_sessions(parsed: DataFrame, keep: tuple[str, ...] = ("path", "server", "file_id", "session_no")) -> DataFrame:
    """One nested row per session: start, linked quick and card searches, all kept opens, errors.

    Linking is row-local: each search gets the session's opens with an equal search id. This is the
    equi-join of searches and opens on (session, search id) without a shuffle. The kept opens are
    bound once per row (``let``) so the open parse is not repeated for every search.
    """
    def link(opens: Column) -> Column:
        quick = F.transform(F.filter(F.col("quick_all"), lambda q: q["kept"]), lambda q: F.struct(
            q["event_no"].alias("event_no"), q["ts"].alias("ts"), q["ts_raw"].alias("ts_raw"),
            q["ts_status"].alias("ts_status"), q["search_id"].alias("search_id"), q["query"].alias("query"),
            q["results"].alias("results"), q["has_results"].alias("has_results"),
            linked_opens(q["search_id"], opens).alias("doc_opens")))
        card = F.transform(F.col("card_all"), lambda c: F.struct(
            c["event_no"].alias("event_no"), c["ts"].alias("ts"), c["ts_raw"].alias("ts_raw"),
            c["ts_status"].alias("ts_status"), c["search_id"].alias("search_id"), c["params"].alias("params"),
            c["results"].alias("results"), c["terminated"].alias("terminated"),
            linked_opens(c["search_id"], opens).alias("doc_opens")))
        return F.struct(quick.alias("quick_searches"), card.alias("card_searches"), opens.alias("doc_opens"))

    kept_opens = F.transform(F.filter(F.col("open_all"), lambda o: o["kept"]), _open_struct)
    nested = parsed.select(*keep, "start_ts", "bad_header", F.size("events").alias("n_events"),
                           let(kept_opens, link).alias("nested"), error_counts().alias("errors"))
    return nested.select(*keep, "start_ts", "bad_header", "n_events", "nested.quick_searches",
                         "nested.card_searches", "nested.doc_opens", "errors")
