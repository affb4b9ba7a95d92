"""The batch reports: card mentions of a target document, daily quick-search opens, session count and
parse-error report.

Aggregations are plain ``groupBy``/``agg``, so Spark combines map-side before the shuffle; a hot
document or day costs one partial row per task, not one task holding a third of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .parse import ERROR_KINDS
from .tables import unnest

# The document that the card-mention report looks for, in its two spellings: Latin, and with the
# Cyrillic look-alike letters U+0410 U+0421 U+0421.
TARGET_VARIANTS = (("latin", "ACC_45616"), ("cyrillic", "АСС_45616"))
TARGET_FIELDS = ("$0", "$134")


def card_mentions(sessions: DataFrame, variants=TARGET_VARIANTS, fields=TARGET_FIELDS) -> DataFrame:
    """One row per card, field and spelling where some value of that field contains the spelling.

    Matching is a case-sensitive substring test on card parameter values only; repeats within a
    card count once. One card can therefore give up to ``len(fields) * len(variants)`` rows.
    """
    cards = unnest(sessions, ("path", "session_no"), "card_searches")
    by_field = unnest(cards, ("path", "session_no", "event_no", "search_id", "ts"), "params", "explode",
                      ("field", "values")).filter(F.col("field").isin(*fields))
    spellings = F.array(*[F.struct(F.lit(n).alias("variant"), F.lit(s).alias("text")) for n, s in variants])
    hits = F.transform(F.filter(spellings, lambda v: F.exists("values", lambda x: x.contains(v["text"]))),
                       lambda v: v["variant"])
    return unnest(by_field, ("path", "session_no", "event_no", "search_id", "field", "ts"), hits, "explode",
                  ("variant",)).select("path", "session_no", "event_no", "search_id", "field", "variant", "ts")


def card_mention_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per field and spelling; combinations without a mention give no row."""
    return mentions.groupBy("field", "variant").agg(F.count("*").alias("n"))


def card_mention_total(counts: DataFrame) -> DataFrame:
    """One row: the sum of the mention counts, 0 when nothing matched."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


def quick_links(sessions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every (quick search, linked open) pair with the open's day (null for a null imputed time) and the ``keep`` columns."""
    q = unnest(sessions, keep, "quick_searches", "explode", ("q",))
    return unnest(q, keep, "q.doc_opens", "explode", ("o",)).select(
        *keep, F.to_date("o.ts").alias("day"), F.col("o.doc_id").alias("doc_id"))


def daily_quick_opens(sessions: DataFrame) -> DataFrame:
    """Quick-search links per day and document; an open linked to two quick searches counts twice."""
    return quick_links(sessions).groupBy("day", "doc_id").agg(F.count("*").alias("n"))


def daily_opens_report(daily: DataFrame) -> DataFrame:
    """The daily counts, all rows, by day (null first) then document id by code point."""
    return daily.orderBy(F.asc_nulls_first("day"), F.asc("doc_id"))


def session_count(sessions: DataFrame) -> DataFrame:
    """One row: the number of session records, bad headers and empty sessions included."""
    return sessions.agg(F.count("*").cast("bigint").alias("n"))


def error_totals(sessions: DataFrame) -> DataFrame:
    """One row with the eight error counters summed over sessions (zeros when there are none)."""
    return sessions.agg(*[F.coalesce(F.sum(f"errors.{k}"), F.lit(0)).cast("bigint").alias(k) for k in ERROR_KINDS])


def parse_error_report(sessions: DataFrame) -> DataFrame:
    """Nine rows: each error kind with its count, and ``total``."""
    totals = error_totals(sessions)
    total = sum((F.col(k) for k in ERROR_KINDS[1:]), F.col(ERROR_KINDS[0]))
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("n")) for k in ERROR_KINDS],
                   F.struct(F.lit("total").alias("kind"), total.alias("n")))
    return totals.select(F.inline(rows))
