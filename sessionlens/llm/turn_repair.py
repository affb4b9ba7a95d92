"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant turn. Every
conversation is edited into that form at least cost: each turn is kept, given another role or deleted, and empty turns may
be inserted. The letters of the edits, in order, are the audit of the repair.

The choice is a shortest path over (turns read, role of the last turn). A path has one integer as its weight: the high
digits add up the costs, and the low digits, one of fixed width for each letter, spell the audit from its first letter on,
with zeros after its end. The smallest integer is then the cheapest repair, and among equally cheap ones the audit that
comes first in ASCII order. Two equally cheap paths to one place are never a prefix of each other, as each further letter
would be an insertion that costs something, so whatever follows keeps their order.

Defined results: turns without a number come first; turns with the same number are ordered by role, then text. A null text
counts as empty, a null role as a role without a name. Blank turns and repeated ones (same role and text as an earlier turn)
are always deleted. Other columns of the input are ignored. One conversation is one row of the result, so its turns have to
fit into a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

#: Letters of the audit in ASCII order; a letter's digit is its place here plus one.
LETTERS = "DIKR"
DIGIT_BITS = 3
#: After so many turns the letters that all paths share are settled, which keeps the integers short.
WINDOW = 32

#: The role initials that may follow each last role, and those a conversation may end with ("" is its start).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_EDITS = pa.struct([*((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                    ("kept", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])


def _insertions(last: str) -> Iterable[tuple[str, str, int]]:
    """Letter, new last role and cost of each empty turn that can follow ``last``."""
    return [("I", role, INSERT_COST) for role in FOLLOWS[last] if role in ROLES]


def _edits(last: str, initial: str, fault: str) -> Iterable[tuple[str, str, int]]:
    """Letter, new last role and cost of each way to treat one turn after ``last``."""
    edits = [("D", last, DELETE_COST)]
    if fault in (BLANK, DUPLICATE):
        return edits
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial and initial in FOLLOWS[last]:
        edits.append(("K", initial, extra))
    return edits + [("R", role, REROLE_COST + extra) for role in FOLLOWS[last] if role in ROLES]


def cheapest_audit(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and its audit for turns given as (role initial, fault)."""
    settled, paths = "", {"": (0, "")}  # last role: cost and unsettled letters
    for start in range(0, len(turns) + 1, WINDOW):
        window = turns[start:start + WINDOW]
        width = DIGIT_BITS * (2 * len(window) + 1 + max(len(letters) for _, letters in paths.values()))

        def weight(cost: int, letter: str, place: int) -> int:
            return (cost << width) + (LETTERS.index(letter) + 1 << width - DIGIT_BITS * (place + 1))

        def extended(best: dict, moves, stay: bool = False) -> dict:
            found = dict(best) if stay else {}
            for last, (total, n) in best.items():
                for letter, role, cost in moves(last):
                    path = total + weight(cost, letter, n), n + 1
                    found[role] = min(found.get(role, path), path)
            return found

        best = {last: ((cost << width) + sum(weight(0, letter, i) for i, letter in enumerate(letters)), len(letters))
                for last, (cost, letters) in paths.items()}
        for initial, fault in window:
            best = extended(extended(best, _insertions, stay=True), lambda last: _edits(last, initial, fault))
        if start + WINDOW > len(turns):
            best = extended(best, _insertions, stay=True)
            best = {"": min(best[last] for last in FINAL if last in best)}
        digit = lambda total, i: total >> width - DIGIT_BITS * (i + 1) & (1 << DIGIT_BITS) - 1
        paths = {last: (total >> width, "".join(LETTERS[digit(total, i) - 1] for i in range(n))) for last, (total, n) in best.items()}
        shared = commonprefix([letters for _, letters in paths.values()])
        settled += shared
        paths = {last: (cost, letters[len(shared):]) for last, (cost, letters) in paths.items()}
    return paths[""][0], settled


def _repair(turns: list[dict]) -> dict:
    """Faults, cost, audit and remaining turns of one conversation; a place of -1 is an inserted turn."""
    seen, marked = set(), []
    for turn in turns:
        fault = DUPLICATE if turn["fault"] != BLANK and turn["digest"] in seen else turn["fault"]
        seen.add(turn["digest"])
        marked.append((turn["role"][:1], fault))
    cost, audit = cheapest_audit(marked)
    kept, place, last = [], 0, ""
    for letter in audit:
        if letter != "D":
            last = marked[place][0] if letter == "K" else next(role for role in FOLLOWS[last] if role in ROLES)
            kept.append({"place": -1 if letter == "I" else place, "role": turns[place]["role"] if letter == "K" else ROLES[last]})
        place += letter != "I"
    faults = [fault for _, fault in marked]
    return {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marked, marked[1:])),
            "cost": cost, "audit": audit, "kept": kept}


@F.arrow_udf(from_arrow_type(_EDITS))
def _repairs(conversations: pa.Array) -> pa.Array:
    return pa.array((_repair(turns.as_py()) for turns in conversations), _EDITS)


def _fault(text: Column) -> Column:
    """What a text shows by itself; repeated turns are told apart later."""
    return (F.when(~text.rlike(WORD_CHARACTER), BLANK)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_col``, ``turn``, ``role``, ``text``) with its repair.

    Returns ``conv_col``; ``gaps``, the turn numbers missing between the first and the last; the turns that are ``blank``,
    ``duplicate`` or ``truncated``, each counted for its first fault; ``illegal``, the neighbouring turns whose roles do not
    follow each other; the least ``cost``; the ``audit``, a letter per edit (D delete, I insert, K keep, R give another role);
    and ``turns``, the repaired conversation as an array of (role, text).
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv_col)).agg(
        F.sort_array(F.collect_list(row)).alias("found"), F.min("turn").alias("first"), F.max("turn").alias("last"))
    marked = F.transform("found", lambda t: F.struct(
        t["role"].alias("role"), _fault(t["text"]).alias("fault"),
        F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])).alias("digest")))
    distinct = F.size(F.array_distinct(F.filter(F.transform("found", lambda t: t["turn"]), F.isnotnull)))
    repaired = grouped.withColumn("repair", _repairs(marked))
    return repaired.select(
        conv_col, F.coalesce(F.col("last") - F.col("first") + 1 - distinct, F.lit(0)).cast("bigint").alias("gaps"),
        *[f"repair.{name}" for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
        F.transform("repair.kept", lambda k: F.struct(
            k["role"].alias("role"), F.coalesce(F.get("found.text", k["place"]), F.lit("")).alias("text"))).alias("turns"))
