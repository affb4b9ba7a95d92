"""Analyses of searches and opens built on the nested sessions table.

Inputs are the nested sessions (see ``parse.build_sessions``), the flat tables derived from them,
and the document catalogue. Wherever a popular document or day could concentrate rows, counting
happens before any join, so joins see one row per key and Spark's map-side partial aggregation
absorbs the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import canonical_doc_id, normalize_query
from . import tables
from .stats import exact_percentiles, pivot_percentiles, top_k_per_group
from .tables import SESSION_KEY, unnest

SECONDS_PER_DAY = 86400


def _month(ts) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def search_links(sessions: DataFrame) -> DataFrame:
    """Every (search, linked open) pair of both kinds, with the search's time and results.

    Columns: path, session_no, kind, event_no, search_ts, results, open_event_no, open_ts,
    open_imputed, doc_id.
    """
    searches = tables.all_searches(sessions).withColumnRenamed("ts", "search_ts")
    key = (*SESSION_KEY, "kind", "event_no", "search_ts", "results")
    return unnest(searches, key, "doc_opens", "explode", ("o",)).select(
        *key, F.col("o.event_no").alias("open_event_no"), F.col("o.ts").alias("open_ts"), F.col("o.ts_imputed").alias("open_imputed"),
        F.col("o.doc_id").alias("doc_id"))


def orphan_opens(sessions: DataFrame) -> DataFrame:
    """Kept opens whose search id equals no quick or card search id of their session."""
    ids = F.concat(F.transform("quick_searches", lambda q: q["search_id"]),
                   F.transform("card_searches", lambda c: c["search_id"]))
    orphans = F.filter("doc_opens", lambda o: ~F.array_contains(ids, o["search_id"]))
    s = sessions.select(*SESSION_KEY, orphans.alias("orphans"))
    return unnest(s, SESSION_KEY, "orphans").select(*SESSION_KEY, "event_no", "ts", "ts_imputed", "search_id", "doc_id")


def daily_card_opens(sessions: DataFrame) -> DataFrame:
    links = search_links(sessions).filter(F.col("kind") == "card")
    return links.groupBy(F.to_date("open_ts").alias("day"), "doc_id").agg(F.count("*").alias("n"))


def daily_opens_by_kind(sessions: DataFrame) -> DataFrame:
    links = search_links(sessions).select(F.to_date("open_ts").alias("day"), "doc_id", "kind")
    orphans = orphan_opens(sessions).select(F.to_date("ts").alias("day"), "doc_id", F.lit("orphan").alias("kind"))
    return links.unionByName(orphans).groupBy("day", "doc_id", "kind").agg(F.count("*").alias("n"))


def open_result_rank(sessions: DataFrame) -> DataFrame:
    """Links by the 0-based position of the opened document in the search's results (null: absent)."""
    links = search_links(sessions)
    pos = F.array_position("results", F.col("doc_id"))
    return (links.select("kind", F.when(pos > 0, pos - 1).cast("int").alias("result_no"))
            .groupBy("kind", "result_no").agg(F.count("*").alias("n")))


def all_searches(sessions: DataFrame) -> DataFrame:
    """Searches of both kinds: path, session_no, kind, event_no, ts, search_id, results, n_links."""
    return tables.all_searches(sessions).select(*SESSION_KEY, "kind", "event_no", "ts", "search_id", "results", F.size("doc_opens").alias("n_links"))


def search_click_through(sessions: DataFrame) -> DataFrame:
    s = all_searches(sessions)
    return (s.groupBy(F.to_date("ts").alias("day"), "kind")
            .agg(F.count("*").alias("n_searches"),
                 F.count(F.when(F.col("n_links") > 0, 1)).alias("n_opened"),
                 F.count(F.when(F.size("results") == 0, 1)).alias("n_empty"))
            .withColumn("ctr", F.col("n_opened") / F.col("n_searches")))


def result_list_stats(sessions: DataFrame) -> DataFrame:
    s = all_searches(sessions).withColumn("size", F.size("results"))
    return (s.groupBy(F.to_date("ts").alias("day"), "kind")
            .agg(F.count("*").alias("n_searches"), F.count(F.when(F.col("size") == 0, 1)).alias("n_empty"),
                 F.avg("size").alias("avg_size"), F.max("size").cast("int").alias("max_size")))


def hourly_activity(sessions: DataFrame) -> DataFrame:
    """Searches and opens per hour of day (0-23), every hour present."""
    hours_of = lambda events, kind: F.transform(events, lambda e: F.struct(F.hour(e["ts"]).alias("hour"), F.lit(kind).alias("k")))
    events = F.concat(hours_of("quick_searches", "q"), hours_of("card_searches", "c"), hours_of("doc_opens", "o"))
    counts = (unnest(sessions, (), events, present="hour")
              .groupBy("hour").agg(*[F.count(F.when(F.col("k") == k, 1)).alias(n)
                                     for k, n in (("q", "n_quick"), ("c", "n_card"), ("o", "n_opens"))]))
    hours = sessions.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ("n_quick", "n_card", "n_opens")])


def top_quick_queries(sessions: DataFrame, k: int = 20) -> DataFrame:
    q = tables.quick_searches(sessions).filter(F.col("ts").isNotNull()).select(
        _month("ts").alias("month"), normalize_query(F.col("query")).alias("query")).filter(F.col("query") != "")
    counts = q.groupBy("month", "query").agg(F.count("*").alias("n"))
    top = top_k_per_group(counts, ["month"], [F.desc("n"), F.asc("query")], k, spread=F.col("query"))
    return top.select("month", F.col("rank").cast("int"), "query", "n")


def top_opened_docs_daily(sessions: DataFrame, k: int = 10) -> DataFrame:
    counts = tables.doc_opens(sessions).groupBy(F.to_date("ts").alias("day"), "doc_id").agg(F.count("*").alias("n"))
    top = top_k_per_group(counts, ["day"], [F.desc("n"), F.asc("doc_id")], k, spread=F.col("doc_id"))
    return top.select("day", F.col("rank").cast("int"), "doc_id", "n")


def doc_open_totals(sessions: DataFrame) -> DataFrame:
    o = tables.doc_opens(sessions)
    return o.groupBy("doc_id").agg(
        F.count("*").alias("n_opens"),
        F.count_distinct("path", "session_no").alias("n_sessions"),
        F.count_distinct(F.to_date("ts")).alias("n_days"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def query_doc_pairs(sessions: DataFrame) -> DataFrame:
    q = unnest(sessions, SESSION_KEY, "quick_searches").select(
        *SESSION_KEY, normalize_query(F.col("query")).alias("query"), "doc_opens").filter(F.col("query") != "")
    links = unnest(q, (*SESSION_KEY, "query"), "doc_opens", "explode", ("o",)).select(
        *SESSION_KEY, "query", F.col("o.doc_id").alias("doc_id"))
    return links.groupBy("query", "doc_id").agg(F.count("*").alias("n"),
                                                F.count_distinct("path", "session_no").alias("n_sessions"))


def link_latencies(sessions: DataFrame) -> DataFrame:
    """Seconds from search to linked open, for links where both times are known and not imputed."""
    links = search_links(sessions).filter(
        F.col("search_ts").isNotNull() & F.col("open_ts").isNotNull() & ~F.col("open_imputed"))
    return links.select("kind", F.timestamp_diff("SECOND", "search_ts", "open_ts").alias("latency_s"))


def search_to_open_latency(sessions: DataFrame) -> DataFrame:
    lat = link_latencies(sessions)
    basic = lat.groupBy("kind").agg(F.count("*").alias("n"),
                                    F.count(F.when(F.col("latency_s") < 0, 1)).alias("n_negative"),
                                    F.min("latency_s").alias("min_s"), F.max("latency_s").alias("max_s"))
    pct = pivot_percentiles(exact_percentiles(lat, ["kind"], "latency_s", [50, 90]), ["kind"],
                            {50: "p50_s", 90: "p90_s"})
    return basic.join(pct, "kind").select("kind", "n", "n_negative", "min_s", "p50_s", "p90_s", "max_s")


def approx_open_latency_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with a mergeable sketch; rank error at most 1/accuracy."""
    lat = link_latencies(sessions)
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("kind").agg(F.count("*").alias("n"), q.alias("q")).select(
        "kind", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50_s", "p90_s", "p99_s"])])


def approx_distinct_docs_daily(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct documents opened per day."""
    o = tables.doc_opens(sessions)
    return o.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("doc_id", rsd).cast("double").alias("n_docs"))


def approx_top_opened_docs(sessions: DataFrame, share: float = 0.005) -> DataFrame:
    """Documents holding at least ``share`` of all opens.

    Counting per document combines map-side, so it stays one partial row per task and document;
    the returned count is the exact one, which meets any over-estimate bound.
    """
    counts = tables.doc_opens(sessions).groupBy("doc_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select("doc_id", F.col("n").cast("double").alias("n_est"))


def session_summary(parsed: DataFrame, keep: tuple[str, ...] = SESSION_KEY) -> DataFrame:
    """Per session: start, last valid SESSION_END time, last event time, event count, duration.

    Computed in one pass over the parsed records: the end time is read from the lines and carried
    next to the nested session, so no join is needed.
    """
    from ..functions.text import whitespace_tokens
    from ..functions.timestamps import parse_padded_time
    from .parse import build_sessions
    ends = F.filter(F.transform(F.filter("lines", lambda l: l.startswith("SESSION_END")),
                                lambda l: parse_padded_time(F.get(whitespace_tokens(l), 1))),
                    lambda t: t.isNotNull())
    with_end = parsed.withColumn("end_ts", F.try_element_at(ends, F.lit(-1)))
    s = build_sessions(with_end, keep=(*keep, "end_ts"))
    times = F.concat(F.transform("quick_searches", lambda q: q["ts"]), F.transform("card_searches", lambda c: c["ts"]),
                     F.transform("doc_opens", lambda o: o["ts"]))
    return s.select(*keep, "start_ts", "end_ts", F.array_max(times).alias("last_event_ts"),
                    F.col("n_events").cast("int"), F.timestamp_diff("SECOND", "start_ts", "end_ts").alias("duration_s"))


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.count("*").alias("n_sessions"),
        F.count(F.when(F.size("quick_searches") + F.size("card_searches") > 0, 1)).alias("n_searching"),
        F.count(F.when(F.size("doc_opens") > 0, 1)).alias("n_opening"))


def session_errors(sessions: DataFrame) -> F.Column:
    from .parse import ERROR_KINDS
    return sum((F.col(f"errors.{k}") for k in ERROR_KINDS[1:]), F.col(f"errors.{ERROR_KINDS[0]}"))


def server_quality(current_files: DataFrame, sessions: DataFrame) -> DataFrame:
    files = current_files.groupBy("server").agg(F.count("*").alias("n_files"))
    per = sessions.groupBy("server").agg(F.count("*").alias("n_sessions"),
                                         F.sum(session_errors(sessions)).alias("n_errors"))
    out = files.join(per, "server", "left").select(
        "server", "n_files", F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"))
    return out.withColumn("error_rate", F.when(F.col("n_sessions") > 0, F.col("n_errors") / F.col("n_sessions")))


def repeat_opens(sessions: DataFrame) -> DataFrame:
    o = tables.doc_opens(sessions)
    return (o.groupBy(*SESSION_KEY, "doc_id").agg(F.count("*").alias("n_opens"),
                                                  F.count_distinct("search_id").alias("n_searches"))
            .filter(F.col("n_opens") >= 2))


def opens_by_collection(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly opens per catalogue collection; documents missing from the catalogue apart.

    Opens are first counted per (month, document), so the catalogue join sees one row per key
    whatever the popularity of a document.
    """
    per_doc = (tables.doc_opens(sessions).filter(F.col("ts").isNotNull())
               .groupBy(_month("ts").alias("month"), "doc_id").agg(F.count("*").alias("n")))
    cat = catalog.select("doc_id", "collection")
    joined = per_doc.join(cat, "doc_id", "left").withColumn(
        "collection", F.coalesce("collection", F.lit("uncatalogued")))
    return joined.groupBy("month", "collection").agg(F.sum("n").cast("bigint").alias("n_opens"),
                                                     F.count("*").alias("n_docs"))


def unknown_doc_opens(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    per_doc = tables.doc_opens(sessions).groupBy("doc_id").agg(
        F.count("*").alias("n_opens"), F.count_distinct("path", "session_no").alias("n_sessions"))
    return per_doc.join(catalog.select("doc_id"), "doc_id", "left_anti")


def never_opened_docs(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    opened = tables.doc_opens(sessions).select("doc_id").distinct()
    return catalog.join(opened, "doc_id", "left_anti").select("doc_id", "collection", "title")


def card_field_usage(params: DataFrame) -> DataFrame:
    return params.groupBy("field").agg(
        F.count_distinct("path", "session_no", "event_no").alias("n_cards"),
        F.count("*").alias("n_values"),
        F.count_distinct("value").alias("n_distinct_values"))


def card_param_top_values(params: DataFrame, k: int = 10) -> DataFrame:
    per_card = params.select("path", "session_no", "event_no", "field", "value").distinct()
    counts = per_card.groupBy("field", "value").agg(F.count("*").alias("n"))
    top = top_k_per_group(counts, ["field"], [F.desc("n"), F.asc("value")], k, spread=F.col("value"))
    return top.select("field", F.col("rank").cast("int"), "value", "n")


def lookalike_doc_requests(params: DataFrame, catalog: DataFrame) -> DataFrame:
    """``$0`` values that name a catalogued document only after trimming and mapping Cyrillic
    look-alike letters to Latin ones."""
    v = params.filter(F.col("field") == "$0").select("path", "session_no", "event_no", "value",
                                                     canonical_doc_id(F.col("value")).alias("doc_id"))
    # A value equal to its canonical form cannot differ from the catalogue id it equals.
    v = v.filter(F.col("doc_id") != F.col("value"))
    hits = v.join(catalog.select("doc_id"), "doc_id", "left_semi")
    return hits.groupBy("doc_id").agg(F.count_distinct("path", "session_no", "event_no").alias("n_cards"),
                                      F.count_distinct("value").alias("n_spellings"))


def card_mentions_monthly(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(_month("ts").alias("month"), "field", "variant").agg(F.count("*").alias("n"))


def card_request_hits(sessions: DataFrame) -> DataFrame:
    cards = unnest(sessions, SESSION_KEY, "card_searches").select(
        "ts", F.coalesce(F.col("params")["$0"], F.array().cast("array<string>")).alias("asked"), "results",
        F.transform("doc_opens", lambda o: o["doc_id"]).alias("opened")).filter(F.size("asked") > 0)
    found = F.exists("asked", lambda a: F.array_contains("results", a))
    opened = F.exists("asked", lambda a: F.array_contains("opened", a))
    return cards.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_cards"), F.count(F.when(found, 1)).alias("n_found"),
        F.count(F.when(opened, 1)).alias("n_opened"))


def identical_sessions(records: DataFrame) -> DataFrame:
    """Groups of records with the same text, keyed by a SHA-256 digest so texts are not shuffled."""
    r = records.select("path", "session_no", F.sha2(F.encode("text", "UTF-8"), 256).alias("digest"))
    g = r.groupBy("digest").agg(F.count("*").alias("n_copies"), F.count_distinct("path").alias("n_paths"),
                                F.min(F.struct("path", "session_no")).alias("first"))
    return g.filter(F.col("n_copies") >= 2).select("first.path", "first.session_no", "n_copies", "n_paths")


def landing_lag(files_with_starts: DataFrame) -> DataFrame:
    """Per server: how late files land after the latest session start they hold."""
    lag = files_with_starts.select("server", F.timestamp_diff("SECOND", "max_start", "landed_at").alias("lag_s"))
    basic = lag.groupBy("server").agg(F.count("*").alias("n_files"), F.max("lag_s").alias("max_s"),
                                      F.count(F.when(F.col("lag_s") > SECONDS_PER_DAY, 1)).alias("n_over_day"))
    pct = pivot_percentiles(exact_percentiles(lag, ["server"], "lag_s", [50, 99]), ["server"],
                            {50: "p50_s", 99: "p99_s"})
    return basic.join(pct, "server").select("server", "n_files", "p50_s", "p99_s", "max_s", "n_over_day")


def feed_late_lines(feed: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per server and day of writing: lines, late lines (by first arrival), re-sent offsets, worst lag.

    A line is its ``feed_offset``; its first arrival decides its lag. Late means a lag strictly
    above ``late_after_s`` seconds, compared exactly (the times carry microseconds); the worst lag
    is reported in whole seconds, truncated.
    """
    first = feed.groupBy("feed_offset").agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("copies"),
        F.min_by(F.struct("server", "logged_at"), "received_at").alias("line"))
    lag = F.timestamp_diff("SECOND", "line.logged_at", "received_at")
    late = F.col("received_at") > F.col("line.logged_at") + F.make_dt_interval(secs=F.lit(late_after_s))
    return first.groupBy(F.col("line.server").alias("server"), F.to_date("line.logged_at").alias("day")).agg(
        F.count("*").alias("n_lines"), F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("n_repeated"), F.max(lag).alias("max_lag_s"))


def duplicate_deliveries(files: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Paths delivered more than once: copies, distinct contents, landing span, current delivery.

    Contents are compared by SHA-256 digest, computed only for the repeated paths.
    """
    meta = files.select("path", "file_id", "landed_at")
    per_path = meta.groupBy("path").agg(
        F.count("*").alias("n_deliveries"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"), F.max(F.struct("landed_at", "file_id")).alias("cur")
    ).filter(F.col("n_deliveries") >= 2)
    paths = per_path.select("path")
    if paths.count() <= broadcast_rows:
        paths = F.broadcast(paths)
    digests = files.join(paths, "path", "left_semi").select("path", F.sha2("content", 256).alias("digest"))
    n_contents = digests.groupBy("path").agg(F.count_distinct("digest").alias("n_contents"))
    return per_path.join(n_contents, "path").select(
        "path", "n_deliveries", "n_contents", "first_landed_at", "last_landed_at",
        F.col("cur.file_id").alias("current_file_id"))
