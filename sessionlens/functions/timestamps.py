"""Wall-clock timestamp parsing for the log's time formats, as built-in column expressions.

The logs write times in three shapes. Headers and document opens use ``dd.MM.yyyy_HH:mm:ss`` only.
Searches use ``EEE,_d_MMM_yyyy_HH:mm:ss_Z`` (English names) and fall back to ``d.MM.yyyy_HH:mm:ss``.

Reading follows the smart resolution of the JDK's date-time parser, which the log producer relies on:

* names are case-sensitive and the weekday must agree with the date;
* a day of month past the month's end but at most 31 becomes the month's last day;
* ``24:00:00`` is midnight of the following day;
* a zone offset must be well formed and within +-18:00, and is then ignored (wall-clock time).

Spark's own pattern parser rejects ``EEE`` and lenient days, so the fields are taken apart with an
anchored regular expression and validated and assembled with arithmetic. Every result is
``timestamp_ntz``; the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English short month and weekday names, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAYS_FROM_SUNDAY = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

_CLOCK = r"(\d{2}):(\d{2}):(\d{2})"
PADDED_PATTERN = r"^(\d{2})\.(\d{2})\.(\d{4})_" + _CLOCK + r"\z"
UNPADDED_PATTERN = r"^(\d{1,19})\.(\d{2})\.(\d{4})_" + _CLOCK + r"\z"
ENGLISH_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun),_(\d{1,19})_(" + "|".join(MONTHS) + r")_(\d{4})_"
    + _CLOCK + r"_([+-])(\d{2})(\d{2})\z"
)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; the result of ``body`` is returned.

    Expressions inside array lambdas are not deduplicated by the optimizer, so a value used many
    times (a split timestamp, say) is bound once through a one-element ``transform``.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _assemble(year: Column, month: Column, day: Column, hour: Column, minute: Column,
              second: Column, weekday: Column | None = None, extra_ok: Column | None = None) -> Column:
    """Validate the fields, clamp the day, roll 24:00:00 and build a timestamp_ntz (null if invalid)."""
    valid = (
        year.between(1, 9999)
        & month.between(1, 12)
        & day.between(1, 31)
        & minute.between(0, 59)
        & second.between(0, 59)
        & (hour.between(0, 23) | ((hour == 24) & (minute == 0) & (second == 0)))
    )
    if extra_ok is not None:
        valid = valid & extra_ok

    def build(first_of_month: Column) -> Column:
        clamped_day = F.least(day, F.dayofmonth(F.last_day(first_of_month)))
        ok = valid
        if weekday is not None:
            date = F.date_add(first_of_month, (clamped_day - 1).cast("int"))
            names = F.array(*[F.lit(w) for w in WEEKDAYS_FROM_SUNDAY])
            ok = ok & (F.element_at(names, F.dayofweek(date)) == weekday)
        base = F.try_make_timestamp_ntz(year, month, clamped_day, F.when(hour == 24, 0).otherwise(hour), minute, second)
        return F.when(ok, F.when(hour == 24, base + F.expr("INTERVAL 1 DAY")).otherwise(base))

    first = F.to_date(F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    return F.when(valid, let(first, build))


def _numeric_time(raw: Column, pattern: str) -> Column:
    """Shared reader of the two numeric forms: day, month, year, hour, minute, second."""
    def from_parts(p: Column) -> Column:
        fields = F.struct(*[F.get(p, i).try_cast("bigint").alias(n) for i, n in enumerate(["d", "mo", "y", "h", "mi", "s"])])
        return let(fields, lambda f: _assemble(f["y"], f["mo"], f["d"], f["h"], f["mi"], f["s"]))
    return F.when(raw.rlike(pattern), let(F.split(raw, "[._:]"), from_parts))


def parse_padded_time(raw: Column) -> Column:
    """``dd.MM.yyyy_HH:mm:ss`` as used by session headers and document opens."""
    return _numeric_time(raw, PADDED_PATTERN)


def parse_unpadded_time(raw: Column) -> Column:
    """``d.MM.yyyy_HH:mm:ss``: a day of one or more digits."""
    return _numeric_time(raw, UNPADDED_PATTERN)


def parse_english_time(raw: Column) -> Column:
    """``EEE,_d_MMM_yyyy_HH:mm:ss_Z`` in English; the offset is checked, then dropped."""
    months = F.array(*[F.lit(m) for m in MONTHS])

    def from_parts(p: Column) -> Column:
        fields = F.struct(
            F.get(p, 0).alias("wd"), F.get(p, 1).try_cast("bigint").alias("d"), F.array_position(months, F.get(p, 2)).alias("mo"),
            F.get(p, 3).try_cast("bigint").alias("y"), F.get(p, 4).try_cast("bigint").alias("h"),
            F.get(p, 5).try_cast("bigint").alias("mi"), F.get(p, 6).try_cast("bigint").alias("s"),
            F.substring(F.get(p, 7), 2, 2).try_cast("bigint").alias("oh"), F.substring(F.get(p, 7), 4, 2).try_cast("bigint").alias("om"))

        def check(f: Column) -> Column:
            offset_ok = (f["om"] <= 59) & (f["oh"] * 3600 + f["om"] * 60 <= 18 * 3600)
            return _assemble(f["y"], f["mo"], f["d"], f["h"], f["mi"], f["s"], weekday=f["wd"], extra_ok=offset_ok)
        return let(fields, check)
    return F.when(raw.rlike(ENGLISH_PATTERN), let(F.split(raw, "[,_:]+"), from_parts))


def parse_search_time(raw: Column) -> Column:
    """Search times: the English form first, then ``d.MM.yyyy_HH:mm:ss``."""
    return F.coalesce(parse_english_time(raw), parse_unpadded_time(raw))


def time_status(raw: Column, ts: Column) -> Column:
    """``missing`` for empty or absent text, ``ok`` when it parsed, else ``invalid``."""
    return (F.when(raw.isNull() | (raw == ""), F.lit("missing"))
            .when(ts.isNotNull(), F.lit("ok"))
            .otherwise(F.lit("invalid")))
