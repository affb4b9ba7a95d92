"""Flat tables exploded from parsed records or nested sessions.

Every function is a narrow projection with a generator (``posexplode``/``inline``): no shuffle.
Key columns ``path`` and ``session_no`` identify a session; ``event_no`` a block within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import time_status

SESSION_KEY = ("path", "session_no")


def unnest(df: DataFrame, keep, array, kind: str = "inline", names=None, present: str | None = None) -> DataFrame:
    """Explode ``array`` next to the ``keep`` columns, dropping rows of empty arrays.

    The outer generators are used and their padding rows filtered afterwards: a plain generator
    makes the optimizer add a ``size(array) > 0`` filter below it, which copies the whole
    array-building expression into that filter and computes it twice.
    """
    gen = {"inline": F.inline_outer, "posexplode": F.posexplode_outer, "explode": F.explode_outer}[kind]
    out = gen(array) if names is None else gen(array).alias(*names)
    rows = df.select(*keep, out)
    if present is None:
        present = rows.columns[len(keep)]
    return rows.filter(F.col(present).isNotNull())


def log_lines(parsed: DataFrame) -> DataFrame:
    """Ordered, trimmed, non-empty lines: path, session_no, line_no, line."""
    return unnest(parsed, SESSION_KEY, "lines", "posexplode", ("line_no", "line"))


def log_events(parsed: DataFrame) -> DataFrame:
    """Typed event blocks in log order: path, session_no, event_no, kind, block."""
    return unnest(parsed, SESSION_KEY, "events")


def session_starts(parsed: DataFrame) -> DataFrame:
    """Start time per session and whether its header failed to parse."""
    return parsed.select(*SESSION_KEY, "start_ts", "bad_header")


def quick_searches(sessions: DataFrame) -> DataFrame:
    """One row per kept quick search: time, search id, query and ordered results."""
    return (unnest(sessions, SESSION_KEY, "quick_searches")
            .select(*SESSION_KEY, "event_no", "ts", "search_id", "query", "results"))


def card_searches(sessions: DataFrame) -> DataFrame:
    """One row per card search: time, parameter multimap, search id, results, terminated."""
    return (unnest(sessions, SESSION_KEY, "card_searches")
            .select(*SESSION_KEY, "event_no", "ts", "search_id", "params", "results", "terminated"))


def card_params(sessions: DataFrame) -> DataFrame:
    """One row per card parameter value, repeats kept in order: field, value_no, value."""
    cards = unnest(sessions, SESSION_KEY, "card_searches")
    fields = unnest(cards, (*SESSION_KEY, "event_no", "search_id"), "params", "explode", ("field", "values"))
    return unnest(fields, (*SESSION_KEY, "event_no", "search_id", "field"), "values", "posexplode",
                  ("value_no", "value"))


def all_searches(sessions: DataFrame, keep=SESSION_KEY) -> DataFrame:
    """One row per search of either ``kind``: its event_no, ts, search_id, results and linked doc_opens.

    Both kinds are joined inside the session's row and unnested together, so the logs are read and parsed once.
    """
    fields = ("event_no", "ts", "search_id", "results", "doc_opens")
    of_kind = lambda column, kind: F.transform(column, lambda s: F.struct(F.lit(kind).alias("kind"), *[s[f].alias(f) for f in fields]))
    return unnest(sessions, keep, F.concat(of_kind("quick_searches", "quick"), of_kind("card_searches", "card")), present="kind")


def search_results(sessions: DataFrame) -> DataFrame:
    """One row per result document of either search kind, in result order."""
    return unnest(all_searches(sessions), (*SESSION_KEY, "event_no", "kind", "search_id"), "results", "posexplode", ("result_no", "doc_id"))


def doc_opens(sessions: DataFrame) -> DataFrame:
    """One row per kept document open; opens with no time carry the session start."""
    return unnest(sessions, SESSION_KEY, "doc_opens").select(
        *SESSION_KEY, "event_no", "ts", "ts_imputed", "search_id", "doc_id")


def impute_open_times(sessions: DataFrame) -> DataFrame:
    """Kept opens with their session's start time; three-token opens take it as their time."""
    return unnest(sessions, (*SESSION_KEY, "start_ts"), "doc_opens").select(
        *SESSION_KEY, "event_no", "start_ts", "ts", "ts_imputed")


def normalize_timestamps(parsed: DataFrame) -> DataFrame:
    """Every time field of the logs with its reading: place, raw text, ts and ok/missing/invalid.

    Places: the header (line 0), kept quick searches, cards, and opens with four or more tokens.
    """
    header = F.array(F.struct(
        F.lit(None).cast("int").alias("event_no"), F.lit("header").alias("place"),
        F.coalesce(F.col("header_raw"), F.lit("")).alias("raw"), F.col("start_ts").alias("ts")))
    quick = F.transform(F.filter("quick_all", lambda q: q["kept"]), lambda q: F.struct(
        q["event_no"].alias("event_no"), F.lit("quick").alias("place"), q["ts_raw"].alias("raw"), q["ts"].alias("ts")))
    card = F.transform("card_all", lambda c: F.struct(
        c["event_no"].alias("event_no"), F.lit("card").alias("place"), c["ts_raw"].alias("raw"), c["ts"].alias("ts")))
    opened = F.transform(F.filter("open_all", lambda o: o["n_tokens"] >= 4), lambda o: F.struct(
        o["event_no"].alias("event_no"), F.lit("open").alias("place"), o["ts_raw"].alias("raw"),
        o["own_ts"].alias("ts")))
    rows = unnest(parsed, SESSION_KEY, F.concat(header, quick, card, opened), present="place")
    return rows.select(*SESSION_KEY, "event_no", "place", "raw", "ts",
                       time_status(F.col("raw"), F.col("ts")).alias("ts_status"))


def _links(sessions: DataFrame, col: str) -> DataFrame:
    s = unnest(sessions, SESSION_KEY, col)
    return s.select(*SESSION_KEY, "event_no", "search_id", F.explode_outer("doc_opens").alias("o")).select(
        *SESSION_KEY, "event_no", "search_id", F.col("o.event_no").alias("open_event_no"),
        F.col("o.ts").alias("open_ts"), F.col("o.doc_id").alias("doc_id"))


def link_quick_opens(sessions: DataFrame) -> DataFrame:
    """One row per (quick search, linked open); a search without opens keeps one row of nulls."""
    return _links(sessions, "quick_searches")


def link_card_opens(sessions: DataFrame) -> DataFrame:
    """One row per (card search, linked open); a card without opens keeps one row of nulls."""
    return _links(sessions, "card_searches")
