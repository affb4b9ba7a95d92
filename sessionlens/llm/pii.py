"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is column expressions. ``split`` and ``regexp_extract_all`` cut a text at the same matches, so
the running sum of their lengths gives each match's place. The patterns are written so that no match
backtracks over a long run and none recurses, whatever the text: quantifiers are possessive where nothing
that follows could need a shorter run, and a run is only tried from its first character.

Positions count characters (code points) from 0, ends are exclusive. Defined results: a null text counts
as empty and has no spans; equal texts have equal spans. The first four kinds are always reported when they
pass their validator. Bank account numbers (``iban``) and access tokens (``secret``) are found besides, if their
score reaches ``MIN_SCORE``: a checksum is enough for that, while a token also needs a word such as "password" nearby.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2
MIN_SCORE = 0.6


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always(match: Column) -> Column:
    return F.lit(True)


def _is_address(match: Column) -> Column:
    """Each of the four parts is at most 255, leading zeros aside."""
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _passes_luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum ends in 0: from the right, every second digit counts double."""
    digits = F.reverse(_digits(match))
    places = F.filter(F.sequence(F.lit(1), F.lit(19)), lambda i: i <= F.length(digits))
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
    total = F.aggregate(places, F.lit(0), lambda acc, i: acc + F.when(digit(i) > 9, digit(i) - 9).otherwise(digit(i)))
    return F.length(digits).between(16, 19) & (total % 10 == 0)


def _passes_mod97(match: Column) -> Column:
    """An account number with its first four characters moved to the end is 1 modulo 97 (A is 10, Z is 35)."""
    code = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))
    value = lambda i: F.conv(F.substring(turned, i, F.lit(1)), 36, 10).cast("int")
    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0),
                       lambda acc, i: (acc * F.when(value(i) > 9, 100).otherwise(10) + value(i)) % 97)
    return F.length(code).between(15, 34) & (rest == 1)


def _is_mixed(match: Column) -> Column:
    """Letters and digits both, as in generated tokens and unlike in words."""
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, validator, score of a valid match, and words that support it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.8,
         "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.5, "ip|address|host|server|login|client"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, 0.7, "card|visa|credit|debit|payment|mastercard|amex"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, "phone|tel|call|mobile|fax|cell"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _passes_mod97, 0.8,
         "iban|account|bank|transfer|konto"),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,128}+(?![A-Za-z0-9_-])", _is_mixed, 0.45,
         "token|secret|passw(?:or)?d|credential|bearer|api.?key"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, even where lambdas use it for every item."""
    return F.get(F.transform(F.array(value), result), 0)


def _matches(text: Column, kind: Kind) -> Column:
    """Every match of the pattern, left to right, with the text around it up to its neighbours; the last item is only text."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return _let(F.split(text, kind.pattern, -1), lambda pieces: F.arrays_zip(
        pieces.alias("before"), found.alias("found"), F.slice(pieces, 2, F.size(pieces)).alias("after")))


def _score(match: Column, kind: Kind) -> Column:
    """How surely a valid match is personal: more with a fitting word close by, on either side."""
    around = F.concat(F.right(match["before"], F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(match["after"], F.lit(CONTEXT_CHARS)))
    return F.lit(kind.score) + F.when(F.lower(around).rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)


def _accepted(match: Column, kind: Kind) -> Column:
    valid = match["found"].isNotNull() & kind.valid(match["found"])
    return valid if kind.name in BASE_KINDS else valid & (_score(match, kind) >= MIN_SCORE)


def _placed(matches: Column, kind: Kind) -> Column:
    """Accepted matches as structs of start, value and score.

    Appending copies an array, so places are first counted inside blocks of about the cube root of all matches, and then
    the blocks are put one after the other: ``n`` matches cost about ``n ** (4 / 3)`` copied items.
    """
    empty = F.array().cast("array<struct<start:bigint,value:string,score:double>>")
    block = lambda items: F.aggregate(
        items, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("out")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["before"]) + F.coalesce(F.length(m["found"]), F.lit(0))).cast("bigint").alias("at"),
            F.when(_accepted(m, kind), F.array_append(acc["out"], F.struct(
                (acc["at"] + F.length(m["before"])).cast("bigint").alias("start"), m["found"].alias("value"),
                _score(m, kind).alias("score")))).otherwise(acc["out"]).alias("out")))
    width = F.ceil(F.cbrt(F.size(matches))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(matches), width), lambda first: block(F.slice(matches, first, width)))
    starts = lambda done: F.aggregate(
        done, F.array(F.lit(0).cast("bigint")), lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + b["at"]))
    moved = lambda b, by: F.transform(b["out"], lambda s: F.struct((s["start"] + by).alias("start"), s["value"].alias("value"), s["score"].alias("score")))
    return _let(blocks, lambda done: F.flatten(F.zip_with(
        done, F.slice(starts(done), 1, F.size(done)), moved)))


def _spans(text: Column, kind: Kind) -> Column:
    """Accepted matches as structs of kind, start, end, value and score, by start."""
    return F.transform(_let(_matches(text, kind), lambda matches: _placed(matches, kind)), lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"),
        s["value"].alias("value"), s["score"].alias("score")))


def find_personal_data(docs: DataFrame, text_col: str = "text", found_col: str = "personal_data") -> DataFrame:
    """``docs`` with all spans of each whole text, by kind in the order of ``KINDS`` and then by start.

    A span is a struct of ``kind``, ``start``, ``end``, ``value`` and ``score`` (0 to 1: how surely it is personal).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(found_col, F.concat(*[_spans(text, kind) for kind in KINDS]))


def _marked(text: Column, kind: Kind) -> Column:
    """The text with accepted matches of one kind replaced by its name in angle brackets."""
    shown = lambda m: F.when(_accepted(m, kind), f"<{kind.name.upper()}>").otherwise(F.coalesce(m["found"], F.lit("")))
    return F.array_join(F.transform(_matches(text, kind), lambda m: F.concat(m["before"], shown(m))), "")


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data replaced by its kind, such as ``<EMAIL>``; null stays null.

    Kinds whose matches may contain those of others go first.
    """
    by_name = {kind.name: kind for kind in KINDS}
    for name in ("email", "iban", "secret", "phone", "card", "ip"):
        docs = docs.withColumn(text_col, _marked(F.col(text_col), by_name[name]))
    return docs


def summarize_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text for every document.

    ``spans`` lists ``kind:start:end``, comma-joined; ``base_sha256`` is the hex SHA-256 of the same list
    with the base kinds only. ``scores`` has the score of each of ``spans``, in the same order.
    """
    found = find_personal_data(docs.select(F.col(id_col), F.col(text_col)), text_col, "found")
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(id_col, *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("found")).alias("spans"), F.transform("found", lambda s: s["score"]).alias("scores"))
