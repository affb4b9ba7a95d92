"""How the search servers do: sessions open at once, searches cut off in the logs, and results that other servers do not give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_query
from .tables import unnest


def concurrent_sessions(summaries: DataFrame) -> DataFrame:
    """Per server and day of session starts: the most sessions open at the same time, and when that was first so.

    ``summaries`` has ``server``, ``start_ts``, ``end_ts`` and ``last_event_ts`` for each session. A session is open from its start to
    the later of the other two, both ends included, or at its start only if neither is later; without a start it does not count.

    Starts and ends are first counted per second, the resolution of the logs. So a running sum over a day has at most 86,400 rows,
    and one over days has a row per day, however many sessions a server has.
    """
    change = lambda at, started, ended: F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(ended).alias("ended"))
    closed = F.greatest("start_ts", "end_ts", "last_event_ts")
    known = summaries.filter(F.col("start_ts").isNotNull())
    moments = (unnest(known, ("server",), F.array(change(F.col("start_ts"), 1, 0), change(closed, 0, 1)))
               .groupBy("server", "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
               .withColumn("day", F.to_date("at")))
    in_day = Window.partitionBy("server", "day").orderBy("at")
    so_far = moments.select("server", "day", "at", "started", (
        F.sum(F.col("started") - F.col("ended")).over(in_day) + F.col("ended")).alias("open"))
    days = moments.groupBy("server", "day").agg(F.sum(F.col("started") - F.col("ended")).alias("change"))
    earlier = Window.partitionBy("server").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("server", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    counts = so_far.filter("started > 0").join(carried, ["server", "day"])
    best = F.min(F.struct((-F.col("open") - F.col("carried")).alias("less"), F.col("at")))
    return counts.groupBy("server", "day").agg(best.alias("best")).select(
        "server", "day", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_at"))


def card_search_terminations(parsed: DataFrame) -> DataFrame:
    """Card searches without an end line, per server and day of the search (null: no valid time).

    ``n_swallowed`` counts the card searches that began inside another one, because that had lost its end line; they are no searches
    of their own in any other report.
    """
    blocks = F.filter("events", lambda e: e["kind"] == "card")
    cards = F.zip_with("card_all", blocks, lambda card, event: F.struct(
        F.to_date(card["ts"]).alias("day"), card["terminated"].alias("terminated"),
        (F.size(F.split(event["block"], "\nCARD_SEARCH_START", -1)) - 1).alias("swallowed")))
    return (unnest(parsed, ("server",), cards, present="terminated").groupBy("server", "day")
            .agg(F.count("*").alias("n_cards"), F.count_if(~F.col("terminated")).alias("n_unterminated"), F.sum("swallowed").alias("n_swallowed"))
            .select("server", "day", "n_cards", "n_unterminated", (F.col("n_unterminated") / F.col("n_cards")).alias("share"), "n_swallowed"))


def result_lists(sessions: DataFrame) -> DataFrame:
    """Distinct sets of results that each server gave for each normalized query, with the number ``n`` of such searches."""
    searches = unnest(sessions, ("server",), "quick_searches").filter(F.size("results") > 0)
    return (searches.select("server", normalize_query(F.col("query")).alias("query"), F.sort_array(F.array_distinct("results")).alias("docs"))
            .filter("query != ''").groupBy("server", "query", "docs").agg(F.count("*").alias("n")))


def server_result_agreement(lists: DataFrame) -> DataFrame:
    """How far each server's results agree with those of the other servers for the same query.

    ``lists`` comes from :func:`result_lists`; it is used more than once, so callers keep it in a table. Only queries that several
    servers answered take part. The agreement of a search is the share of its documents that another server also gave for the query.
    """
    on_several = F.min("server") != F.max("server")
    compared = lists.groupBy("query").agg(on_several.alias("several")).filter("several").select("query")
    rows = lists.join(compared, "query", "left_semi").select(
        "server", "query", "n", F.xxhash64("docs").alias("list"), F.size("docs").alias("size"), F.explode("docs").alias("doc_id"))
    shared = rows.groupBy("query", "doc_id").agg(on_several.alias("shared"))
    each = (rows.join(shared, ["query", "doc_id"]).groupBy("server", "query", "list", "size", "n")
            .agg((F.count_if("shared") / F.col("size")).alias("agreement")))
    return each.groupBy("server").agg(
        F.sum("n").alias("n_searches"), F.sum(F.when(F.col("agreement") == 0, F.col("n")).otherwise(0)).alias("n_disjoint"),
        (F.sum(F.col("n") * F.col("agreement")) / F.sum("n")).alias("avg_agreement"))
